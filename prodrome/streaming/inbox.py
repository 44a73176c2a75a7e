"""Stream files from an inbox (landing) folder, or replay a stored table as a file stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.sources.csv_files import stream_csv
from prodrome.storage import count_paths, join_path, create_scratch_folder

_SMALL_FILE_THRESHOLD = 8_000


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream Parquet or well-formed CSV files as they arrive in a folder, using an explicit schema."""
    if file_format == "csv":
        return stream_csv(spark, folder, schema, files_per_batch)
    return spark.readStream.load(
        folder, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


def replay_as_stream(df: DataFrame, n_deliveries: int = 3) -> DataFrame:
    """Replay a table as several micro-batches, to backfill a streaming job from stored data."""
    spark = df.sparkSession
    inbox_dir = create_scratch_folder(spark, "inbox")
    # Aim for one file per core in each micro-batch, unless that would make the files too small.
    rows_per_batch = df.count() // n_deliveries + 1
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / _SMALL_FILE_THRESHOLD),
    )
    writer = (
        repartition_for_parallelism(df) if files_per_batch > 1 else df
    ).write.mode("append")
    writer.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(inbox_dir)
    n_files = count_paths(spark, join_path(inbox_dir, "part-*"))
    return read_inbox(spark, inbox_dir, df.schema, math.ceil(n_files / n_deliveries))
