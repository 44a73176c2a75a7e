"""Assign global row numbers without moving the whole table, or all of a patient's rows, to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodrome.operators.joins import Lookup
from prodrome.storage import materialize


def with_row_number(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` in ascending order of ``sort_columns``.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. Ties are broken by input partition ID, so large groups of equal rows
    are still spread across partitions. The sorted result is materialized because range boundaries
    are sampled and would change on recomputation.
    """
    sorted_df = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*sort_columns, "_source")
        .drop("_source")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("n_rows"), F.min("_serial").alias("first_serial")
    )
    n_preceding = F.sum("n_rows").over(Window.orderBy("_range")) - F.col("n_rows")
    offsets = Lookup.build(
        stats.select(
            "_range", (n_preceding + 1 - F.col("first_serial")).alias("_shift")
        ),
        ["_range"],
    )
    numbered_df = offsets.attach(sorted_df).withColumn(
        "row_no", F.col("_serial") + F.col("_shift")
    )
    return numbered_df.drop("_range", "_serial", "_shift")


def get_top_n_rows(
    df: DataFrame, sort_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the first ``n_rows`` in ascending order, numbered by ``row_no``. Each task keeps only its local top N."""
    top_df = df.orderBy(*sort_columns).limit(n_rows)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )
