"""Compute the per-patient statistics that dataset jobs need in one column-pruned scan of both inputs.

The cohort, the row counts used to salt hot join keys, and all reports derive from these statistics, so
the wide visits table is scanned only once more and the output is never re-read for row counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from prodrome.functions.parsing import (
    OTHER_DATE_FORMATS,
    parse_date,
    normalize_patient_id,
)
from prodrome.layout import KEYS
from prodrome.operators.cleaning import (
    parse_event_time,
    get_file_order_columns,
    cast_disease_flags,
)
from prodrome.operators.cohort import COHORT_COLUMNS, compute_dispositions
from prodrome.operators.datasets import (
    ROLE_COLUMNS,
    is_before_diagnosis,
    is_on_diagnosis_day,
)
from prodrome.operators.joins import Lookup
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import materialize

MULTICLASS = "multiclass"
CASE_CONTROL = "case_control"
KEY_ERRORS = ("no_eid", "other_date_form", "bad_date")


def classify_key_error(parsed_date: Column) -> Column:
    """Return a raw row's `KEY_ERRORS` value given its `parse_event_time` result, or null if the row is valid."""
    fallback_date = parse_date(F.col("event_dt").cast("string"), OTHER_DATE_FORMATS)
    return (
        F.when(_id_or_null().isNull(), "no_eid")
        .when(parsed_date.isNotNull(), None)
        .when(fallback_date.isNotNull(), "other_date_form")
        .otherwise("bad_date")
    )


def id_has_line_break() -> Column:
    """Return whether the patient ID contains a line break and would span multiple CSV lines."""
    return F.col("eid").rlike(r"[\r\n]")


@dataclass(frozen=True)
class Census:
    """Materialized `compute_dispositions` output for every ID in either input, with missing IDs grouped under null.

    Holds per-patient counts of valid rows (``n_outcomes``, ``n_visits``), visits before and on
    the index date (``n_x``, ``n_y``), and invalid rows (``<table>_<error>``).
    Global totals are collected as observed metrics during the write, so they need no extra scan.
    """

    table: DataFrame
    spec: StudySpec
    n_case_rows: int
    n_assigned_visits: int
    n_ambiguous: int
    single_line_ids: bool

    @classmethod
    def take(
        cls, outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
    ) -> Census:
        outcome_stats = _aggregate_outcomes(outcomes, spec)
        index_dates = outcome_stats.select(
            "eid", F.col("index_row.event_dt").alias("diagnosis_event_dt")
        )
        facts = outcome_stats.join(
            _aggregate_visits(visits, index_dates, spec), "eid", "full"
        )
        count_columns = [name for name, dtype in facts.dtypes if dtype == "bigint"]
        patients = compute_dispositions(
            facts.fillna(0, count_columns), spec, count_columns
        )
        observation = Observation()
        table = materialize(
            patients.observe(observation, *_total_aggregates()), "census"
        )
        return cls(table, spec, **observation.get)

    def assigned(self) -> DataFrame:
        """Return the assigned patients with an ``eligible`` flag."""
        return self.table.filter(F.col("disease").isNotNull()).withColumn(
            "eligible", F.col("status") == "eligible"
        )

    def cohort(self) -> Lookup:
        """Return a lookup of eligible patients to join to visits."""
        return self._lookup(
            self.assigned().filter("eligible").select(*COHORT_COLUMNS, *self.spec.flags)
        )

    def roles(self) -> Lookup:
        """Return a lookup of assigned patients and their case/control role columns to join to visits."""
        return self._lookup(self.assigned().select("eid", *ROLE_COLUMNS))

    def n_dataset_rows(self, job: str) -> int:
        """Return the total number of rows a job writes across all its datasets."""
        n_control_copies = len(self.spec.diseases) - 1 if job == CASE_CONTROL else 0
        return self.n_case_rows + n_control_copies * self.n_assigned_visits

    def row_fates(self) -> DataFrame:
        """Count rows and patients by ``job``, ``source_table`` and ``fate``. Each input row is counted once per job."""
        n_outcomes = F.col("n_outcomes")
        n_visits = F.col("n_visits")
        status = F.col("status")
        is_assigned = F.col("disease").isNotNull()
        n_case_rows = F.col("n_x") + F.col("n_y")
        outcome_counts = [
            (F.lit("not_index_row"), n_outcomes - 1),
            (
                F.when(is_assigned, "used").otherwise("unassigned"),
                F.least(n_outcomes, F.lit(1)),
            ),
        ]
        exclusion_reason = F.when(status == "no_outcome", "no_outcome").when(
            ~is_assigned, "unassigned"
        )
        valid_row_counts = {
            (MULTICLASS, "outcomes"): outcome_counts,
            (CASE_CONTROL, "outcomes"): outcome_counts,
            (CASE_CONTROL, "visits"): [(exclusion_reason.otherwise("used"), n_visits)],
            (MULTICLASS, "visits"): [
                (
                    exclusion_reason.otherwise("no_history"),
                    F.when(status != "eligible", n_visits),
                ),
                (
                    F.lit("after_diagnosis"),
                    F.when(status == "eligible", n_visits - n_case_rows),
                ),
                (F.lit("used"), F.when(status == "eligible", n_case_rows)),
            ],
        }
        count_structs = [
            F.struct(
                F.lit(job).alias("job"),
                F.lit(table).alias("source_table"),
                category.alias("fate"),
                n.alias("n"),
            )
            for (job, table), counts in valid_row_counts.items()
            for category, n in [
                *counts,
                *((F.lit(error), F.col(f"{table}_{error}")) for error in KEY_ERRORS),
            ]
        ]
        nonzero_counts = self.table.select(
            "eid", F.inline(F.array(*count_structs))
        ).filter(F.col("n") > 0)
        grouped = nonzero_counts.groupBy("job", "source_table", "fate")
        return grouped.agg(
            F.sum("n").alias("n_rows"), F.count("eid").alias("n_patients")
        )

    def _lookup(self, patients: DataFrame) -> Lookup:
        key_counts = self.table.filter(F.col("n_visits") > 0).select(
            "eid", F.col("n_visits").alias("_n_rows")
        )
        return replace(Lookup.of_stored(patients), demand=key_counts)


def _total_aggregates() -> list[Column]:
    def sum_if(n_rows: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n_rows)), F.lit(0))

    return [
        sum_if(F.col("n_x") + F.col("n_y"), F.col("status") == "eligible").alias(
            "n_case_rows"
        ),
        sum_if(F.col("n_visits"), F.col("disease").isNotNull()).alias(
            "n_assigned_visits"
        ),
        F.count_if(F.col("status") == "ambiguous").alias("n_ambiguous"),
        (F.count_if(id_has_line_break()) == 0).alias("single_line_ids"),
    ]


def _id_or_null() -> Column:
    return F.nullif(normalize_patient_id(F.col("eid")), F.lit(""))


def _validate_keys(df: DataFrame, spec: StudySpec) -> DataFrame:
    """Cast the keys and add the ``fault`` error column. The date is parsed once and is null for invalid rows."""
    parsed_date = F.col("parsed_date")
    parsed_df = df.withColumn(
        "parsed_date", F.when(_id_or_null().isNotNull(), parse_event_time(df, spec))
    )
    return parsed_df.withColumns(
        {
            "eid": _id_or_null(),
            "event_dt": parsed_date,
            "fault": classify_key_error(parsed_date),
        }
    )


def _row_count_aggregates(table: str, n_rows: Column) -> list[Column]:
    aliases = {
        None: f"n_{table}",
        **{error: f"{table}_{error}" for error in KEY_ERRORS},
    }
    return [
        F.sum(F.when(F.col("fault").eqNullSafe(error), n_rows)).alias(name)
        for error, name in aliases.items()
    ]


def _aggregate_outcomes(outcomes: DataFrame, spec: StudySpec) -> DataFrame:
    df = _validate_keys(cast_disease_flags(outcomes, spec), spec)
    candidate = F.when(
        F.col("fault").isNull(),
        F.struct("event_dt", *get_file_order_columns(df), *spec.flags),
    )
    return df.groupBy("eid").agg(
        F.min(candidate).alias("index_row"),
        *_row_count_aggregates("outcomes", F.lit(1)),
    )


def _aggregate_visits(
    visits: DataFrame, index_dates: DataFrame, spec: StudySpec
) -> DataFrame:
    """Aggregate visits per patient, pre-aggregating so the index date join sees one row per patient and date."""
    daily_counts = (
        _validate_keys(visits.select(*KEYS), spec)
        .groupBy(*KEYS, "fault")
        .agg(F.count("*").alias("n"))
    )
    by_patient = daily_counts.join(index_dates, "eid", "left").groupBy("eid")
    return by_patient.agg(
        F.min("event_dt").alias("first_raw_event_dt"),
        F.sum(F.when(is_before_diagnosis(), F.col("n"))).alias("n_x"),
        F.sum(F.when(is_on_diagnosis_day(), F.col("n"))).alias("n_y"),
        *_row_count_aggregates("visits", F.col("n")),
    )
