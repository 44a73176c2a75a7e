"""Jobs that build case/control datasets and label tables, with one binary classification task per disease."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.layout import require_columns
from prodrome.operators import datasets
from prodrome.operators.census import CASE_CONTROL, Census
from prodrome.operators.cohort import ASSIGNMENT_COLUMNS, assign_disease
from prodrome.plans.writing import report_row_dispositions, write_labelled_visits
from prodrome.quality.datasets import (
    summarize_case_control,
    validate_case_control_summary,
    find_label_overlap,
)
from prodrome.reporting import materialize_summary, report
from prodrome.session import map_concurrently, run_actions_concurrently
from prodrome.sources import csv_files
from prodrome.sources.tables import read_inputs, read_outcomes
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import (
    exists,
    join_path,
    leaving_no_scratch,
    materialize,
    require_disjoint_paths,
    write_table,
)

log = logging.getLogger(__name__)

LABEL_OVERLAP_DIR = "_both_labels"


@dataclass(frozen=True)
class CaseControlRun:
    """The written case/control datasets and their validation results."""

    datasets: DataFrame
    validation: DataFrame


@leaving_no_scratch
def build_case_control(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> CaseControlRun:
    """Write one case/control dataset per disease as CSV to ``output/target=<disease>``, and validate them.

    Validation reads the written files back. Failed checks are reported rather than raised.
    """
    require_disjoint_paths(spark, output, outcomes, visits)
    written_df = write_case_control(
        *read_inputs(spark, outcomes, visits, spec), output, spec
    )
    return CaseControlRun(
        written_df, validate_written_datasets(written_df, output, spec)
    )


def write_case_control(
    outcomes: DataFrame,
    visits: DataFrame,
    output: str,
    spec: StudySpec,
    census: Census | None = None,
) -> DataFrame:
    """Write all case/control datasets in a single scan of the visits and return the written rows.

    Pass ``census`` to reuse a `Census` already computed from the same outcomes and visits.
    """
    census = census or Census.take(outcomes, visits, spec)
    roles = census.roles()
    n_rows = census.n_dataset_rows(CASE_CONTROL)
    written_df, _ = run_actions_concurrently(
        visits.sparkSession,
        lambda: write_labelled_visits(
            visits,
            roles,
            datasets.visits_with_roles,
            output,
            spec,
            spec.names,
            n_rows,
            census.single_line_ids,
        ),
        lambda: report_case_control_inputs(census),
    )
    return written_df


def report_case_control_inputs(census: Census) -> None:
    """Report input row dispositions, and warn about patients whose earliest outcome flags multiple diseases."""
    report_row_dispositions(census, CASE_CONTROL)
    if census.n_ambiguous:
        log.warning(
            "Skipped %d patients whose earliest outcome row marks several diseases",
            census.n_ambiguous,
        )


def report_datasets(summary: DataFrame) -> DataFrame:
    """Report a summary of the case/control datasets, and warn if any are empty."""
    report_df = report("Case/control datasets", summary)
    if empty_datasets := [
        row["disease"] for row in report_df.collect() if not row["n_total_rows"]
    ]:
        log.warning("These datasets have no rows: %s", ", ".join(empty_datasets))
    return report_df


def validate_written_datasets(
    written_df: DataFrame, output: str, spec: StudySpec, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate the written rows and each part file's header, and compute totals for ``sum_columns``."""
    spark = written_df.sparkSession
    summary, parts_by_header = run_actions_concurrently(
        spark,
        lambda: materialize_summary(
            summarize_case_control(written_df, spec, sum_columns)
        ),
        lambda: csv_files.group_parts_by_header(spark, output, "record_type"),
    )
    return _report_validation_results(summary, parts_by_header, spec, sum_columns)


def audit_case_control(
    spark: SparkSession, folder: str, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Validate existing case/control datasets, which may have been appended to since they were written.

    Each part file is read with its own header. All patients with both labels are written to ``<folder>/_both_labels``.
    """
    parts_by_header = csv_files.group_parts_by_header(spark, folder, "record_type")
    for header, paths in parts_by_header.items():
        require_columns(header, datasets.CASE_CONTROL_COLUMNS[1:], min(paths))
    written_df = csv_files.read_parts(spark, folder, parts_by_header)
    validation_df = _report_validation_results(
        summarize_case_control(written_df, spec), parts_by_header, spec
    )
    n_both_labels = sum(row["n_both_labels"] for row in validation_df.collect())
    overlap_path = join_path(folder, LABEL_OVERLAP_DIR)
    if n_both_labels or exists(spark, overlap_path):
        write_table(find_label_overlap(written_df), overlap_path)
    if n_both_labels:
        log.warning(
            "%d patients have both labels in a dataset; they are listed in %s",
            n_both_labels,
            overlap_path,
        )
    return validation_df


def _report_validation_results(
    summary: DataFrame,
    parts_by_header: dict[tuple[str, ...], list[str]],
    spec: StudySpec,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    def get_column_names(target: str) -> list[str]:
        headers = (
            header
            for header, paths in parts_by_header.items()
            if any(f"/target={target}/" in path for path in paths)
        )
        return sorted({name.upper() for header in headers for name in header})

    return report_datasets(
        validate_case_control_summary(
            summary,
            {name: get_column_names(name) for name in spec.names},
            spec,
            sum_columns,
        )
    )


@leaving_no_scratch
def build_label_tables(
    spark: SparkSession, outcomes: str, output: str, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Write one CSV table per disease, ``eid, event_dt, <disease>``, that labels every assigned patient."""
    require_disjoint_paths(spark, output, outcomes)
    return write_label_tables(read_outcomes(spark, outcomes, spec), output, spec)


def write_label_tables(
    outcomes: DataFrame, output: str, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Write the label tables from an outcomes DataFrame and return the written rows. See `build_label_tables`."""
    assigned_patients = materialize(
        assign_disease(outcomes, spec).select(*ASSIGNMENT_COLUMNS), "assigned"
    )
    labels = datasets.label_tables(assigned_patients, spec)

    def write_target_labels(target: str) -> None:
        target_labels = labels.filter(F.col("target") == target).select(
            "eid", "event_dt", F.col("y_label").alias(target)
        )
        csv_files.write_csv(target_labels, csv_files.target_folder(output, target))

    spark = outcomes.sparkSession
    map_concurrently(spark, write_target_labels, spec.names)
    return csv_files.read_written_csv(spark, output, labels.schema).filter(
        F.col("target").isin(spec.names)
    )
