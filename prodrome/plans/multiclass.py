"""Build the multiclass dataset: every eligible patient's visits up to their first diagnosis."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prodrome.layout import VisitLayout
from prodrome.operators.census import MULTICLASS, Census
from prodrome.operators.datasets import multiclass_rows
from prodrome.operators.summaries import (
    count_patients_by_class,
    aggregate_record_type_counts,
)
from prodrome.plans.writing import report_row_dispositions, write_labelled_visits
from prodrome.reporting import report
from prodrome.session import run_actions_concurrently
from prodrome.sources.tables import read_inputs
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import leaving_no_scratch, require_disjoint_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MulticlassRun:
    """The written dataset and report tables from a multiclass run."""

    dataset: DataFrame
    patients_per_disease: DataFrame
    record_types: DataFrame
    row_fates: DataFrame


@leaving_no_scratch
def build_multiclass(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> MulticlassRun:
    """Build the multiclass dataset from the outcome and visit tables and write it as CSV.

    Visits are scanned twice: first the two key columns for the cohort and reports, then all columns.
    """
    require_disjoint_paths(spark, output, outcomes, visits)
    return write_multiclass(*read_inputs(spark, outcomes, visits, spec), output, spec)


def write_multiclass(
    outcomes: DataFrame,
    visits: DataFrame,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
    census: Census | None = None,
) -> MulticlassRun:
    """Like `build_multiclass`, but takes DataFrames and an optional precomputed ``census``."""
    census = census or Census.take(outcomes, visits, spec)
    cohort = census.cohort()
    n_rows = census.n_dataset_rows(MULTICLASS)
    dataset, reports = run_actions_concurrently(
        visits.sparkSession,
        lambda: write_labelled_visits(
            visits,
            cohort,
            multiclass_rows,
            output,
            spec,
            n_rows=n_rows,
            single_line_ids=census.single_line_ids,
        ),
        lambda: report_multiclass(census),
    )
    layout = VisitLayout(visits.columns, spec)
    log.info(
        "Kept %d features and removed the target codes [%s]",
        len(layout.features),
        ",".join(layout.leaking.codes),
    )
    return MulticlassRun(dataset, *reports)


def report_multiclass(census: Census) -> list[DataFrame]:
    """Report patient counts by disease, dataset row counts by record type, and input row dispositions."""
    reports = run_actions_concurrently(
        census.table.sparkSession,
        lambda: report(
            "Patients per disease",
            count_patients_by_class(census.assigned(), census.spec).drop("row_no"),
        ),
        lambda: report(
            "Multiclass dataset",
            aggregate_record_type_counts(census.assigned().filter("eligible")),
        ),
        lambda: report_row_dispositions(census, MULTICLASS),
    )
    if not any(row["n_eligible"] for row in reports[0].collect()):
        log.warning("No patient is eligible, so the multiclass dataset has no rows")
    return reports
