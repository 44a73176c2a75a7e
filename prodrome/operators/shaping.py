"""DataFrame reshaping helpers shared by jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.wide import finite_sql, sum_terms, string_array
from prodrome.layout import VisitLayout
from prodrome.operators.cleaning import with_numeric_features


def build_cartesian_product(
    spark: SparkSession, **axes: Sequence[str] | Sequence[int]
) -> DataFrame:
    """Build a small DataFrame with one row per combination of the given values."""
    grid = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        element_type = (
            "int"
            if isinstance(values, range)
            or any(isinstance(value, int) for value in values)
            else "string"
        )
        grid = grid.withColumn(
            name,
            F.explode(string_array(map(str, values)).cast(f"array<{element_type}>")),
        )
    return grid.drop("id")


def with_every(rows: DataFrame, **axes: Sequence[str] | Sequence[int]) -> DataFrame:
    """Append a null-padded row per combination of values, so that empty groups appear in aggregations."""
    return rows.unionByName(
        build_cartesian_product(rows.sparkSession, **axes), allowMissingColumns=True
    )


def union_with_label(
    dfs_by_label: dict[str, DataFrame], label_column: str = "source_table"
) -> DataFrame:
    """Union DataFrames by column name, adding a leading column that identifies each row's source."""
    union_df, *other_dfs = (
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df)
    return union_df


def repartition_for_parallelism(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition to the default parallelism if the source scan has at most half that many partitions.

    Indicator columns compress so well that a single small file can take minutes to process. Large
    inputs already have enough partitions and are returned unchanged to avoid a shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = (rows if source is None else source).select().rdd.getNumPartitions()
    return rows.repartition(n_cores) if 2 * n_partitions <= n_cores else rows


def short_form(
    rows: DataFrame, *leading_columns: str, with_static: bool = True
) -> DataFrame:
    """Reduce wide rows to ``leading_columns`` and a feature summary for inspection and comparison.

    ``codes`` lists the active indicators and ``odd_cells`` lists those that are neither 0 nor 1.
    ``n_static`` counts the non-missing static values. ``static_checksum`` sums their absolute
    values, weighted by column position to detect swapped columns.
    """
    layout = VisitLayout(rows.columns)
    summary_columns = [
        layout.indicators.listed().alias("codes"),
        layout.indicators.cells_other_than(0, 1).alias("odd_cells"),
    ]
    if with_static:
        static_exprs = [finite_sql(name) for name in layout.static]
        checksum_terms = [
            f"coalesce(abs({expr}) * {position}, 0D)"
            for position, expr in enumerate(static_exprs, start=1)
        ]
        summary_columns.append(
            sum_terms([f"int({expr} IS NOT NULL)" for expr in static_exprs]).alias(
                "n_static"
            )
        )
        summary_columns.append(
            sum_terms(checksum_terms).cast("double").alias("static_checksum")
        )
    return with_numeric_features(rows).select(*leading_columns, *summary_columns)
