"""Select the study cohort and assign each patient a disease and diagnosis date.

Selection depends on two facts per patient: the *index row* (the earliest valid outcome row) and
the *first visit*. Both are min aggregates, so they combine map-side regardless of how many rows
a patient has, and merging late-arriving records is order-independent and idempotent.

A patient is *assigned* if the flags of the index row sum to 1, and *eligible* if they were also
diagnosed strictly after their first visit. There is no fallback to later outcome rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions import labels
from prodrome.operators.cleaning import (
    clean_outcomes,
    get_file_order_columns,
    filter_valid_rows,
)
from prodrome.spec import FIBROSIS_STUDY, StudySpec

ASSIGNMENT_COLUMNS = ("eid", "diagnosis_event_dt", "disease", "class_id")
COHORT_COLUMNS = (*ASSIGNMENT_COLUMNS, "first_raw_event_dt")


def get_index_candidates(
    outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return valid outcome rows as ``(eid, index_row)``; the minimum struct per patient is the index row.

    Date ties are broken by delivery order. If the table has no file order columns, they are broken
    by the flag values, so the result never depends on partitioning.
    """
    cleaned = clean_outcomes(outcomes, spec)
    return cleaned.select(
        "eid",
        F.struct("event_dt", *get_file_order_columns(cleaned), *spec.flags).alias(
            "index_row"
        ),
    )


def get_index_rows(outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Return each patient's earliest outcome row with ``positive_count``. Tied rows are not merged."""
    index_rows = (
        get_index_candidates(outcomes, spec)
        .groupBy("eid")
        .agg(F.min("index_row").alias("index_row"))
    )
    return index_rows.select("eid", "index_row.*").withColumn(
        "positive_count", labels.sum_flags(spec)
    )


def with_diagnosis(
    index_rows: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Derive diagnosis columns from index rows. ``disease`` and ``class_id`` are null for unassigned patients."""
    return (
        index_rows.withColumnRenamed("event_dt", "diagnosis_event_dt")
        .withColumn("disease", labels.single_disease(spec))
        .withColumn("class_id", labels.class_id(F.col("disease"), spec))
    )


def has_single_disease() -> Column:
    """Return whether the disease flags of an index row sum to 1."""
    return F.col("positive_count") == 1


def assign_disease(outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Return the assigned patients with their diagnosis date, disease, class ID and index row flags."""
    assigned = get_index_rows(outcomes, spec).filter(has_single_disease())
    return with_diagnosis(assigned, spec).select(*ASSIGNMENT_COLUMNS, *spec.flags)


def get_first_visits(visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Return each patient's earliest valid visit date and valid visit count. Only the key columns are read."""
    by_patient = filter_valid_rows(visits, spec).groupBy("eid")
    return by_patient.agg(
        F.min("event_dt").alias("first_raw_event_dt"), F.count("*").alias("n_visits")
    )


def has_history() -> Column:
    """Return whether a patient has a visit strictly before diagnosis; false if they have no visits."""
    return F.col("first_raw_event_dt").isNotNull() & (
        F.col("first_raw_event_dt") < F.col("diagnosis_event_dt")
    )


def join_assigned_with_first_visit(
    outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Left join assigned patients to their first visit and add the ``eligible`` flag.

    Both sides of the join have one row per patient and are already partitioned by patient.
    """
    joined = assign_disease(outcomes, spec).join(
        get_first_visits(visits, spec), "eid", "left"
    )
    return joined.select(*COHORT_COLUMNS, *spec.flags, has_history().alias("eligible"))


def build_eligible_cohort(
    outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return the assigned patients with at least one visit before diagnosis."""
    return (
        join_assigned_with_first_visit(outcomes, visits, spec)
        .filter("eligible")
        .drop("eligible")
    )


def build_patient_facts(
    outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return ``(eid, index_row, first_raw_event_dt)`` for every patient with a valid row in either table."""
    index_rows = (
        get_index_candidates(outcomes, spec)
        .groupBy("eid")
        .agg(F.min("index_row").alias("index_row"))
    )
    return index_rows.join(
        get_first_visits(visits, spec).drop("n_visits"), "eid", "full"
    )


def merge_facts(existing_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Merge two tables of patient facts, keeping the earliest values. Either table may lack one fact column."""
    grouped = existing_facts.unionByName(new_facts, allowMissingColumns=True).groupBy(
        "eid"
    )
    return grouped.agg(
        F.min("index_row").alias("index_row"),
        F.min("first_raw_event_dt").alias("first_raw_event_dt"),
    )


def compute_dispositions(
    facts: DataFrame,
    spec: StudySpec = FIBROSIS_STUDY,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply the eligibility rules to patient facts. ``status`` is ``eligible`` or names the first failed rule."""
    diagnosed = with_diagnosis(
        facts.select("eid", "index_row.*", "first_raw_event_dt", *extra_columns), spec
    )
    diagnosis_dt = F.col("diagnosis_event_dt")
    first_visit_dt = F.col("first_raw_event_dt")
    n_diseases = labels.sum_flags(spec)
    status = (
        F.when(diagnosis_dt.isNull(), "no_outcome")
        .when(n_diseases < 1, "no_disease")
        .when(n_diseases > 1, "ambiguous")
        .when(first_visit_dt.isNull(), "no_visits")
        .when(diagnosis_dt < first_visit_dt, "before_first_visit")
        .when(diagnosis_dt == first_visit_dt, "at_first_visit")
        .otherwise("eligible")
    )
    status_columns = n_diseases.alias("positive_count"), status.alias("status")
    return diagnosed.select(
        *COHORT_COLUMNS, *spec.flags, *status_columns, *extra_columns
    )


def build_cohort_from_facts(
    facts: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Build the same cohort as `build_eligible_cohort` from stored patient facts instead of source records."""
    return (
        compute_dispositions(facts, spec)
        .filter(F.col("status") == "eligible")
        .select(*COHORT_COLUMNS, *spec.flags)
    )
