"""Queries that run individual steps of the dataset jobs on a directory of study tables.

Each shows the effect of one rule, to help trace why a patient or visit was included, excluded or labelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions import labels, parsing
from prodrome.layout import KEYS, VisitLayout
from prodrome.operators import cleaning, cohort, datasets, summaries
from prodrome.operators.datasets import (
    CASE_CONTROL_COLUMNS,
    CONTROL,
    X_ROW,
    Y_ROW,
    has_record_type,
)
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import short_form
from prodrome.sources.tables import StudyTables


def id_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each outcome row's join key to its exact string representation."""
    return StudyTables(spark, data_dir).outcomes.select(
        "row_seq", parsing.normalize_patient_id(F.col("eid")).alias("eid")
    )


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw date string and parsed date, which is null if the string is invalid."""
    raw_date = F.col("event_dt")
    visits = StudyTables(spark, data_dir).visits
    return visits.select(
        "eid",
        raw_date.alias("raw_text"),
        parsing.parse_date(raw_date).alias("event_dt"),
    )


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the disease flags to integers for all outcome rows, including invalid rows."""
    return _load_outcome_flags(StudyTables(spark, data_dir)).drop(*KEYS)


def positive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the disease flags in each outcome row."""
    tables = StudyTables(spark, data_dir)
    flag_sum = labels.sum_flags(tables.spec)
    return _load_outcome_flags(tables).select(
        "row_seq", flag_sum.alias("positive_count")
    )


def argmax_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease with the largest flag value in each outcome row."""
    tables = StudyTables(spark, data_dir)
    return _load_outcome_flags(tables).select(
        "row_seq", labels.leading_disease(tables.spec).alias("disease")
    )


def encode_class_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each disease's fixed class ID to the output of `argmax_disease`."""
    tables = StudyTables(spark, data_dir)
    return argmax_disease(spark, data_dir).withColumn(
        "class_id", labels.class_id(F.col("disease"), tables.spec)
    )


def drop_invalid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of visits that have both a patient ID and a valid date."""
    tables = StudyTables(spark, data_dir)
    return cleaning.filter_valid_rows(tables.visits, tables.spec).select(*KEYS)


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the target code columns and summarize each visit with `short_form`."""
    tables = StudyTables(spark, data_dir)
    return short_form(cleaning.drop_leakage_columns(tables.visits, tables.spec), *KEYS)


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patient IDs in the visit table."""
    return summaries.get_distinct_patients(StudyTables(spark, data_dir).visits)


def outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcome rows and patients that remain after cleaning."""
    tables = StudyTables(spark, data_dir)
    return summaries.profile_outcomes(tables.outcomes, tables.spec)


def earliest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's index row (earliest outcome), regardless of its flags."""
    tables = StudyTables(spark, data_dir)
    return cohort.get_index_rows(tables.outcomes, tables.spec)


def single_disease_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index rows whose flags sum to 1."""
    return earliest_outcome(spark, data_dir).filter(cohort.has_single_disease())


def sorted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assigned patients per disease, sorted by disease name."""
    tables = StudyTables(spark, data_dir)
    assigned_patients = cohort.assign_disease(tables.outcomes, tables.spec)
    return (
        assigned_patients.groupBy("disease")
        .agg(F.count("*").alias("n_patients"))
        .orderBy("disease")
    )


def join_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each assigned patient to their first visit date, which is null if they have no visits."""
    tables = StudyTables(spark, data_dir)
    return cohort.join_assigned_with_first_visit(
        tables.outcomes, tables.visits, tables.spec
    ).select(*cohort.COHORT_COLUMNS)


def prior_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `join_first_visit` to patients whose first visit strictly precedes their diagnosis."""
    return join_first_visit(spark, data_dir).filter(cohort.has_history())


def cohort_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort lookup table that is joined to the visits."""
    return _build_cohort_lookup(StudyTables(spark, data_dir)).table


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid visits for patients in the cohort, regardless of date."""
    tables = StudyTables(spark, data_dir)
    return _build_cohort_lookup(tables).attach(_load_visit_codes(tables), "left_semi")


def attach_cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits from `cohort_semi_join` with each patient's label and dates."""
    tables = StudyTables(spark, data_dir)
    return (
        _build_cohort_lookup(tables)
        .attach(_load_visit_codes(tables))
        .drop(*tables.spec.flags)
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort visits on or before each patient's diagnosis day, with their record type."""
    tables = StudyTables(spark, data_dir)
    labelled_visits = datasets.point_in_time_join(
        _load_visit_codes(tables), _build_cohort_lookup(tables)
    )
    return labelled_visits.select(*KEYS, "diagnosis_event_dt", "record_type", "codes")


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-diagnosis visits used as model input."""
    return point_in_time_join(spark, data_dir).filter(has_record_type(X_ROW))


def diagnosis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits on the diagnosis day. A patient may have zero or more."""
    return point_in_time_join(spark, data_dir).filter(has_record_type(Y_ROW))


def union_xy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of both history and diagnosis rows from a single scan, keeping duplicates."""
    return multiclass_layout(spark, data_dir).select(*KEYS, "record_type")


def multiclass_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiclass dataset with all columns, as passed to the writer."""
    tables = StudyTables(spark, data_dir)
    return datasets.multiclass_rows(
        tables.visits, _build_cohort_lookup(tables), tables.spec
    )


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the multiclass job's input and output."""
    tables = StudyTables(spark, data_dir)
    run_metrics = summaries.multiclass_run_report(
        tables.outcomes, tables.visits, tables.spec
    )
    return run_metrics.select(
        "visit_rows_scanned", "output_rows", "columns_removed", "columns_kept"
    )


def binary_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case/control datasets with all columns, as passed to the writer."""
    tables = StudyTables(spark, data_dir)
    roles = Lookup.build(
        datasets.build_patient_roles(tables.outcomes, tables.visits, tables.spec)
    )
    return datasets.build_case_control_rows(tables.visits, roles, tables.spec)


def binary_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case/control datasets without writing them, applying `short_form` before exploding by target."""
    tables = StudyTables(spark, data_dir)
    roles = Lookup.build(
        datasets.build_patient_roles(tables.outcomes, tables.visits, tables.spec)
    )
    visits = datasets.visits_with_roles(tables.visits, roles, tables.spec)
    return datasets.route_to_targets(
        short_form(visits, *KEYS, *datasets.ROLE_COLUMNS), tables.spec
    )


def union_cases_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and labels of both case and control rows from a single scan, keeping duplicates."""
    return binary_layout(spark, data_dir).select(*CASE_CONTROL_COLUMNS)


def control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target disease, return the keys of all visits by patients assigned to a different disease."""
    return union_cases_controls(spark, data_dir).filter(has_record_type(CONTROL))


def _load_outcome_flags(tables: StudyTables) -> DataFrame:
    return cleaning.cast_disease_flags(tables.outcomes, tables.spec)


def _build_cohort_lookup(tables: StudyTables) -> Lookup:
    return Lookup.build(
        cohort.build_eligible_cohort(tables.outcomes, tables.visits, tables.spec)
    )


def _load_visit_codes(tables: StudyTables) -> DataFrame:
    codes = VisitLayout(tables.visits.columns, tables.spec).kept.listed()
    return cleaning.filter_valid_rows(tables.visits, tables.spec).select(
        *KEYS, codes.alias("codes")
    )
