"""CSV read and write queries over a folder of study tables. ``visit_csv`` and ``outcome_csv`` hold the raw lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.layout import KEYS
from prodrome.operators import cohort, summaries
from prodrome.operators.shaping import union_with_label
from prodrome.session import map_concurrently
from prodrome.sources.csv_files import scan_csv, write_csv
from prodrome.sources.deliveries import Delivery, stage_lines
from prodrome.sources.tables import StudyTables, read_table
from prodrome.storage import create_scratch_folder


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and report missing or duplicate columns."""
    tables = StudyTables(spark, data_dir)
    return _inspect_deliveries(
        tables, lambda delivery: delivery.header_report(tables.spec)
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered lines that fail quote-aware CSV validation and return the rejection reasons."""

    def quarantine_lines(delivery: Delivery) -> DataFrame:
        return delivery.quarantine(
            create_scratch_folder(spark, "quarantine"), honour_quotes=True
        ).drop("line_text")

    return _inspect_deliveries(StudyTables(spark, data_dir), quarantine_lines)


def trim_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and trimmed name of every column in every delivered header."""

    def explode_column_names(delivery: Delivery) -> DataFrame:
        names_df = delivery.headers.select(
            "file_name", F.posexplode(F.arrays_zip("raw_names", "names"))
        )
        return names_df.selectExpr(
            "file_name",
            "pos + 1 AS column_no",
            "col.raw_names AS raw_name",
            "col.names AS name",
        )

    return _inspect_deliveries(StudyTables(spark, data_dir), explode_column_names)


def csv_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first visit, parsing only the two key columns of the very wide visit lines."""
    tables = StudyTables(spark, data_dir)
    return cohort.get_first_visits(
        Delivery.of_visits(tables.table("visit_csv")).accepted(), tables.spec
    )


def csv_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the outcome files as string columns, skipping malformed lines."""
    tables = StudyTables(spark, data_dir)
    csv_dir = tables.unpacked("outcome_csv")
    return Delivery.of_outcomes(stage_lines(spark, csv_dir), tables.spec).table(
        tables.spec.names
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the outcome table to CSV and read it back as strings, with empty and NA cells as null."""
    return read_table(spark, _export_to_csv(StudyTables(spark, data_dir).outcomes))


def csv_scan_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the new outcomes to CSV and read them back, first checking the header for the key and flag columns."""
    tables = StudyTables(spark, data_dir)
    export_dir = _export_to_csv(tables.new_outcomes)
    return read_table(spark, export_dir, required=[*KEYS, *tables.spec.flags])


def csv_scan_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the new visits to CSV and read back the key columns without converting the other cells."""
    return scan_csv(
        spark, _export_to_csv(StudyTables(spark, data_dir).new_visits), columns=KEYS
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eligible cohort as CSV and read it back."""
    tables = StudyTables(spark, data_dir)
    eligible_df = cohort.build_eligible_cohort(
        tables.outcomes, tables.visits, tables.spec
    )
    return write_csv(eligible_df, create_scratch_folder(spark, "cohort"))


def csv_sink_per_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV dataset of patients and roles per disease and read them back."""
    tables = StudyTables(spark, data_dir)
    roles_df = summaries.assign_one_vs_rest_roles(tables.timelines)
    return write_csv(roles_df, create_scratch_folder(spark, "roles"), tables.spec.names)


def _inspect_deliveries(
    tables: StudyTables, inspect: Callable[[Delivery], DataFrame]
) -> DataFrame:
    readers = {
        "outcome_csv": partial(Delivery.of_outcomes, spec=tables.spec),
        "visit_csv": Delivery.of_visits,
    }
    results = map_concurrently(
        tables.spark, lambda name: inspect(readers[name](tables.table(name))), readers
    )
    return union_with_label(dict(zip(readers, results)))


def _export_to_csv(table: DataFrame) -> str:
    folder = create_scratch_folder(table.sparkSession, "export")
    write_csv(table, folder)
    return folder
