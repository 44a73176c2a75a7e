"""Dataset audit jobs that report excluded input rows and label leakage under alternative code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.analysis.code_lists import find_code_list_leakage
from prodrome.layout import require_columns, require_unique_columns
from prodrome.operators.census import Census, classify_key_error
from prodrome.operators.cleaning import parse_event_time
from prodrome.operators.datasets import MULTICLASS_COLUMNS
from prodrome.reporting import report
from prodrome.session import run_actions_concurrently
from prodrome.sources.csv_files import group_parts_by_header, read_parts
from prodrome.sources.tables import read_inputs, read_table
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import (
    join_path,
    leaving_no_scratch,
    require_disjoint_paths,
    write_table,
)


@leaving_no_scratch
def account_for_rows(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Report the disposition of every input row in each dataset job, and quarantine rows with an invalid ID or date.

    Quarantined rows are written in full, with their ``fate``, to Parquet tables ``outcomes`` and ``visits`` under ``output``.
    """
    require_disjoint_paths(spark, output, outcomes, visits)
    outcomes_df, visits_df = read_inputs(spark, outcomes, visits, spec)

    def quarantine_invalid_rows(df: DataFrame, table_name: str) -> None:
        require_unique_columns(
            [*df.columns, "fate"], f"the quarantine of the {table_name}"
        )
        invalid_df = df.withColumn(
            "fate", classify_key_error(parse_event_time(df, spec))
        ).filter(F.col("fate").isNotNull())
        write_table(invalid_df, join_path(output, table_name))

    return run_actions_concurrently(
        spark,
        lambda: report(
            "Input rows", Census.take(outcomes_df, visits_df, spec).row_fates()
        ),
        lambda: quarantine_invalid_rows(outcomes_df, "outcomes"),
        lambda: quarantine_invalid_rows(visits_df, "visits"),
    )[0]


def audit_code_lists(spark: SparkSession, folder: str, code_lists: str) -> DataFrame:
    """Report which features of a saved multiclass dataset would leak the label under alternative code lists.

    Each part file is read with its own header, so columns present in only one file are also checked.
    """
    code_lists_df = read_table(spark, code_lists, ["list_name", "disease", "icd_code"])
    parts_by_header = group_parts_by_header(spark, folder, "record_type")
    for header, paths in parts_by_header.items():
        require_columns(header, MULTICLASS_COLUMNS, min(paths))
    return report(
        "Revealing features",
        find_code_list_leakage(
            code_lists_df, read_parts(spark, folder, parts_by_header)
        ),
    )
