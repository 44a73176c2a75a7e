"""Convert between text files and a table of numbered lines, ``(file_name, line_no, line_text)``.

Deliveries are archived in this format, and it is the input to all of their validation and parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodrome.operators.joins import Lookup
from prodrome.storage import exists, join_path, materialize, replacing


def read_lines(spark: SparkSession, path: str, **metrics: Column) -> DataFrame:
    """Read numbered lines from a file, a folder of files, or the volumes written by `unpack_lines`.

    Large files are split across tasks, so a line number is the line's position in its block plus
    the line counts of the preceding blocks. The text is scanned once and materialized in compressed
    form: later passes read a fraction of the bytes, and do not rely on the input splits staying the
    same after the cluster is resized. ``metrics`` are expressions over ``line_text`` that are
    evaluated in the same scan and returned as extra columns.
    """
    raw_df = (
        _read_volumes(spark, path)
        if exists(spark, join_path(path, "file_name=*"))
        else _read_plain_files(spark, path)
    )
    staged_df = materialize(
        raw_df.withColumns({"serial": F.monotonically_increasing_id(), **metrics}),
        "lines",
    )
    block_keys = ["file_name", "first_line", "block_start"]
    blocks_df = staged_df.groupBy(*block_keys).agg(
        F.count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    block_window = Window.partitionBy("file_name", "first_line").orderBy("block_start")
    start_line = (
        F.col("first_line") + F.sum("n_lines").over(block_window) - F.col("n_lines")
    )
    offsets = Lookup.build(
        blocks_df.select(
            *block_keys, (start_line - F.col("first_serial")).alias("shift")
        ),
        block_keys,
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return offsets.attach(staged_df).select("file_name", line_no, "line_text", *metrics)


def unpack_lines(
    lines_df: DataFrame, folder: str, lines_per_volume: int = 25_000
) -> None:
    """Write archived lines as text, splitting each file into chunks (volumes) that can be written in parallel.

    Null lines and gaps in the numbering are written as blank lines to preserve line numbers.
    """
    line_no = F.col("line_no")
    keys = ["file_name", "first_line"]
    chunked_df = lines_df.withColumns(
        {
            "file_name": F.url_encode("file_name"),
            "first_line": line_no - F.pmod(line_no - 1, lines_per_volume),
        }
    )
    prev_line_no = F.coalesce(
        F.lag(line_no).over(Window.partitionBy(*keys).orderBy(line_no)),
        F.col("first_line") - 1,
    )
    text = F.concat(
        F.repeat(F.lit("\n"), (line_no - prev_line_no - 1).cast("int")),
        F.coalesce("line_text", F.lit("")),
    )
    sorted_df = (
        chunked_df.withColumn("value", text)
        .sortWithinPartitions(*keys, "line_no")
        .select(*keys, "value")
    )
    replacing(sorted_df, folder).partitionBy(*keys).text(folder)


def _read_plain_files(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, recursiveFileLookup=True)
    file_names = [file.rpartition("/")[2] for file in text_df.inputFiles()]
    file_id_column = (
        "_metadata.file_name"
        if len(set(file_names)) == len(file_names)
        else "_metadata.file_path"
    )
    return text_df.select(
        F.col(file_id_column).alias("file_name"),
        F.lit(1).cast("long").alias("first_line"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def _read_volumes(spark: SparkSession, folder: str) -> DataFrame:
    text_df = spark.read.schema("value string, file_name string, first_line long").text(
        folder, lineSep="\n"
    )
    return text_df.select(
        F.coalesce(F.url_decode("file_name"), F.lit("")).alias("file_name"),
        "first_line",
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
