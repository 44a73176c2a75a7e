"""Shared helpers for the dataset jobs: writing labelled visits and reporting input row dispositions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prodrome.functions.parsing import OTHER_DATE_FORMATS
from prodrome.layout import VisitLayout
from prodrome.operators.census import KEY_ERRORS, Census, id_has_line_break
from prodrome.operators.datasets import route_to_targets
from prodrome.operators.joins import Lookup, RowReducer
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.reporting import report
from prodrome.sources import csv_files
from prodrome.spec import StudySpec

log = logging.getLogger(__name__)

LabelFn = Callable[[DataFrame, Lookup, StudySpec, RowReducer | None], DataFrame]


def write_labelled_visits(
    visits: DataFrame,
    patients: Lookup,
    label_fn: LabelFn,
    output_path: str,
    spec: StudySpec,
    targets: Sequence[str] = (),
    n_rows: int = 0,
    single_line_ids: bool = False,
) -> DataFrame:
    """Join visits to patients with ``label_fn``, write them as CSV, and return a DataFrame over the output.

    Features are serialized to a single CSV string before visits are shuffled or replicated across targets,
    since the string is much smaller than the separate columns. This is skipped if values may contain line breaks.
    See `write_csv` for ``targets`` and ``n_rows``. Set ``single_line_ids`` to skip checking IDs for line breaks.
    """
    features = VisitLayout(visits.columns, spec).features

    def route_if_needed(df: DataFrame) -> DataFrame:
        return route_to_targets(df, spec) if targets else df

    def serialize_features(df: DataFrame) -> DataFrame:
        partitioned_df = (
            repartition_for_parallelism(df, visits) if patients.fits() else df
        )
        return partitioned_df.select(
            *sorted(set(df.columns) - set(features)), csv_files.to_csv_text(features)
        )

    def has_multiline_ids() -> bool:
        return not (
            single_line_ids or patients.table.filter(id_has_line_break()).isEmpty()
        )

    if (
        not features
        or csv_files.may_contain_line_breaks(visits, features)
        or has_multiline_ids()
    ):
        return csv_files.write_csv(
            route_if_needed(
                repartition_for_parallelism(
                    label_fn(visits, patients, spec, None), visits
                )
            ),
            output_path,
            targets,
            n_rows,
        )
    labelled_df = route_if_needed(label_fn(visits, patients, spec, serialize_features))
    csv_files.write_joined_csv(labelled_df, features, output_path, targets, n_rows)
    fields_by_name = {field.name: field for field in visits.schema}
    schema = StructType(
        [*labelled_df.drop("joined").schema, *map(fields_by_name.get, features)]
    )
    return csv_files.read_written_csv(visits.sparkSession, output_path, schema)


def report_row_dispositions(census: Census, job: str) -> DataFrame:
    """Report a job's input row counts by disposition, and warn about rows dropped for invalid IDs or dates."""
    dispositions_df = report(
        "Input rows", census.row_fates().filter(F.col("job") == job).drop("job")
    )
    rows = dispositions_df.collect()
    for table in ("outcomes", "visits"):
        row_counts = {
            row["fate"]: row["n_rows"] for row in rows if row["source_table"] == table
        }
        n_dropped = sum(row_counts.get(error, 0) for error in KEY_ERRORS)
        level = logging.WARNING if n_dropped else logging.INFO
        log.log(
            level,
            "Scanned %d rows of %s and lost %d to bad ids or dates",
            sum(row_counts.values()),
            table,
            n_dropped,
        )
        if "other_date_form" in row_counts:
            hint = "The study's setting extra_date_forms (%s) would keep %d of them"
            log.warning(
                hint, ", ".join(OTHER_DATE_FORMATS), row_counts["other_date_form"]
            )
    return dispositions_df
