"""Corpus table access and DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.storage import join_path

# Keep Parquet row groups small for multi-megabyte rows. Otherwise readers must buffer hundreds of rows at once.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``<corpus_dir>/<table_name>.parquet``."""
    return spark.read.parquet(join_path(corpus_dir, f"{table_name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_expr)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
