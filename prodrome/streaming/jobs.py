"""Streaming jobs. Each takes input streams and a `StreamStore`, and returns the stored result.

They share their operators with the batch jobs, so both produce the same rows. Stateful jobs
keep one small, fixed-size state row per patient, partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.layout import KEYS, PROVENANCE
from prodrome.operators import cohort, datasets
from prodrome.operators.cleaning import (
    get_file_order_columns,
    is_valid,
    filter_valid_rows,
    with_typed_keys,
)
from prodrome.operators.enrichment import enrich, build_static_lookup
from prodrome.sources.versioned import TOMBSTONE_COLUMN
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.streaming.store import StreamStore


def track_first_visits(
    arriving_visits: DataFrame, store: StreamStore, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Upsert each patient's first visit date and visit count."""
    return store.upsert(cohort.get_first_visits(arriving_visits, spec))


def track_assignments(
    arriving_outcomes: DataFrame, store: StreamStore, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Upsert disease assignments. An out-of-order row may relabel, delete or restore a patient."""
    patients = cohort.with_diagnosis(
        cohort.get_index_rows(arriving_outcomes, spec), spec
    )
    tombstone = (~cohort.has_single_disease()).alias(TOMBSTONE_COLUMN)
    return store.upsert(
        patients.select(
            *cohort.ASSIGNMENT_COLUMNS, *get_file_order_columns(patients), tombstone
        )
    )


def track_cohort(
    arriving_outcomes: DataFrame,
    arriving_visits: DataFrame,
    store: StreamStore,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Incrementally update the eligible cohort from two independent streams.

    The streams feed a single aggregation because a stream-stream join would need unbounded state.
    """
    visit_dates = filter_valid_rows(arriving_visits, spec).select(
        "eid", F.col("event_dt").alias("first_raw_event_dt")
    )
    facts = cohort.merge_facts(
        cohort.get_index_candidates(arriving_outcomes, spec), visit_dates
    )
    # A patient without an outcome was never in the cohort, so no tombstone is needed.
    patients = cohort.compute_dispositions(facts, spec).filter(
        F.col("status") != "no_outcome"
    )
    return store.upsert(
        patients.select(
            *cohort.COHORT_COLUMNS,
            (F.col("status") != "eligible").alias(TOMBSTONE_COLUMN),
        )
    )


def append_multiclass_rows(
    arriving_visits: DataFrame,
    outcomes: DataFrame,
    visits: DataFrame,
    store: StreamStore,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Label incoming visits against a cohort snapshot and append them to the multiclass dataset."""
    cohort_snapshot = store.frozen(cohort.build_eligible_cohort(outcomes, visits, spec))
    return store.append(
        arriving_visits,
        lambda batch_df: datasets.multiclass_rows(batch_df, cohort_snapshot, spec),
    )


def append_case_control_rows(
    arriving_visits: DataFrame,
    outcomes: DataFrame,
    visits: DataFrame,
    store: StreamStore,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Append incoming visits to the case/control datasets, using a snapshot of patient roles."""
    roles_snapshot = store.frozen(datasets.build_patient_roles(outcomes, visits, spec))
    return store.append(
        arriving_visits,
        lambda batch_df: datasets.build_case_control_rows(
            batch_df, roles_snapshot, spec
        ),
        ["target"],
        len(spec.diseases),
    )


def append_enriched_visits(
    arriving_visits: DataFrame,
    static_df: DataFrame,
    store: StreamStore,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Clean incoming visits, join the output of `select_static_features` and append them to the enriched visit store."""
    static_lookup = build_static_lookup(static_df)
    return store.append(
        filter_valid_rows(arriving_visits.drop(*PROVENANCE), spec),
        lambda batch_df: enrich(batch_df, static_lookup),
    )


def track_deliveries(
    arriving_visits: DataFrame,
    outcomes: DataFrame,
    visits: DataFrame,
    store: StreamStore,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Count, per ``batch_no``, the rows scanned and retained, and the late rows that make the cohort snapshot stale.

    A stale row precedes both the diagnosis and the snapshot's first visit: it would change that date or make the patient eligible.
    """
    assigned_df = cohort.join_assigned_with_first_visit(outcomes, visits, spec)
    cohort_snapshot = store.frozen(
        assigned_df.select(
            "eid", "diagnosis_event_dt", "first_raw_event_dt", "eligible"
        )
    )
    first_visit = F.col("first_raw_event_dt")
    is_earliest = first_visit.isNull() | (F.col("event_dt") < first_visit)

    def count_delivery_rows(batch_df: DataFrame) -> DataFrame:
        deliveries = cohort_snapshot.attach(batch_df, "left").groupBy("batch_no")
        return deliveries.agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid()).alias("n_valid"),
            F.count_if(F.col("eligible") & datasets.is_before_diagnosis()).alias(
                "n_x_rows"
            ),
            F.count_if(F.col("eligible") & datasets.is_on_diagnosis_day()).alias(
                "n_y_rows"
            ),
            F.count_if(is_earliest & datasets.is_before_diagnosis()).alias(
                "n_stale_rows"
            ),
        )

    return store.add_up(
        with_typed_keys(arriving_visits.select("batch_no", *KEYS), spec),
        count_delivery_rows,
        "batch_no",
    )
