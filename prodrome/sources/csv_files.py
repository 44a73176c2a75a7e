"""Read and write well-formed CSV, the dataset exchange format: a single header row and RFC 4180 quoting."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from prodrome.errors import InputError
from prodrome.functions.cells import has_unclosed_quote
from prodrome.functions.wide import quoted, select_by_name, text_literal
from prodrome.layout import require_columns, require_unique_columns
from prodrome.operators.cleaning import trim_column_names
from prodrome.operators.ordering import with_row_number
from prodrome.session import setting
from prodrome.storage import exists, join_path, list_files, replacing

COMPRESSION_CONF = "spark.prodrome.csvCompression"
MULTI_LINE_CONF = "spark.prodrome.csvMultiLine"
NULL_TOKENS_CONF = "spark.prodrome.csvNullTokens"

# Spark trims whitespace on write by default, which would merge " 7" and "7" into one patient ID.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail on headers that do not match the schema and on records with the wrong number of fields.
# Spark only detects these when column pruning is disabled.
_STRICT_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}

# Metadata key for string columns that are known to contain no line breaks.
_SINGLE_LINE_KEY = "single_line"

# A sentinel that never occurs in the data, so the reader can distinguish a quoted empty string ("") from a null.
_UNUSED_NULL_TOKEN = "\x00null\x00"

# Serialized lines never contain a line feed, so using it for every special character makes the writer emit them
# verbatim. A line containing a carriage return gets surrounded by blank lines, which readers skip.
_VERBATIM_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    **dict.fromkeys(["sep", "comment", "quote", "escape"], "\n"),
    "escapeQuotes": False,
}

# About 100 MB, so that a single task can read a part file.
_CELLS_PER_FILE = 40_000_000

# Indicators are roughly 20x larger in uncompressed CSV than in Parquet, so compress outputs above about 100 MB.
_MOST_PLAIN_CELLS = 40_000_000

# Higher compression levels spend most of their time comparing runs of zeros.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Force one input partition per file, so that a scan neither splits nor combines files.
_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.minPartitionNum": str(2**31 - 1),
}


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names from the header of a CSV file, or of the first file in a directory."""
    first_line = spark.read.text(path).first()
    return next(csv.reader([first_line["value"]])) if first_line else []


def get_null_tokens(spark: SparkSession) -> list[str]:
    """Return the tokens in ``spark.prodrome.csvNullTokens``, which are read as null in addition to empty fields."""
    return [
        token for token in spark.conf.get(NULL_TOKENS_CONF, "NA").split(",") if token
    ]


def scan_csv(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    columns: Sequence[str] | None = None,
    keep_order: bool = False,
    null_tokens: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files that share a header as string columns, optionally selecting only ``columns``.

    Column names are trimmed, and missing or duplicate names raise an `InputError` up front. Empty
    fields and ``null_tokens`` (from the session config by default) are read as null. A mismatched
    header or a record with the wrong field count fails the scan, whichever columns are selected.
    Use `Delivery` to read such files.

    Quoted fields may contain line breaks, but each file is then read by a single task. A quick pre-scan
    detects them, unless ``spark.prodrome.csvMultiLine`` is set to ``true`` or ``false``.
    ``keep_order`` adds a ``row_seq`` column, if absent, ordered by file name and then by line.
    """
    raw_names = read_header_names(spark, path)
    trimmed_names = [name.strip() for name in raw_names]
    require_unique_columns(trimmed_names, path)
    require_columns(trimmed_names, [*required, *(columns or ())], path)
    if "" in trimmed_names:
        raise InputError(f"{path} has a column without a name")
    multi_line = _get_multi_line_setting(spark)
    if multi_line is None:
        multi_line = (
            spark.read.text(path).filter(has_unclosed_quote(F.col("value"))).count() > 0
        )
    tokens = get_null_tokens(spark) if null_tokens is None else null_tokens
    schema = StructType(
        [
            StructField(name, StringType(), metadata={_SINGLE_LINE_KEY: not multi_line})
            for name in raw_names
        ]
    )
    df = spark.read.options(**_build_strict_options(multi_line, tokens)).csv(
        path, schema
    )
    if keep_order and "row_seq" not in trimmed_names:
        df = _with_row_seq(df)
    df = _replace_null_tokens(trim_column_names(df), tokens[1:])
    return df if columns is None else select_by_name(df, columns)


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Streaming version of `scan_csv`. Multiline parsing is enabled unless the session config disables it."""
    tokens = get_null_tokens(spark)
    reader = spark.readStream.options(
        **_build_strict_options(_get_multi_line_setting(spark) is not False, tokens)
    )
    return _replace_null_tokens(
        reader.option("maxFilesPerTrigger", files_per_batch).csv(folder, schema),
        tokens[1:],
    )


def may_contain_line_breaks(df: DataFrame, names: Iterable[str]) -> bool:
    """Return whether any named column is a string column that is not marked as single-line in its metadata."""
    selected_names = set(names)
    string_fields = (
        field
        for field in df.schema
        if field.name in selected_names and isinstance(field.dataType, StringType)
    )
    return not all(field.metadata.get(_SINGLE_LINE_KEY) for field in string_fields)


def _get_multi_line_setting(spark: SparkSession) -> bool | None:
    choices = {"auto": None, "true": True, "false": False}
    if (conf_value := spark.conf.get(MULTI_LINE_CONF, "auto").lower()) not in choices:
        raise InputError(f"{MULTI_LINE_CONF} must be one of {', '.join(choices)}")
    return choices[conf_value]


def _build_strict_options(
    multi_line: bool, null_tokens: Sequence[str]
) -> dict[str, object]:
    """Build strict CSV reader options. Spark supports only one null token, so the first is used."""
    token = null_tokens[0] if null_tokens else _UNUSED_NULL_TOKEN
    return {
        **_STRICT_READ_OPTIONS,
        "multiLine": multi_line,
        "nullValue": token,
        "emptyValue": token,
    }


def _replace_null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    def nullify_tokens(field: StructField) -> Column:
        quoted_name = quoted(field.name)
        sql_expr = f"if(string({quoted_name}) IN ({', '.join(map(text_literal, tokens))}), NULL, {quoted_name})"
        return F.expr(sql_expr).alias(field.name, metadata=field.metadata)

    return df.select(*map(nullify_tokens, df.schema)) if tokens else df


def _with_row_seq(df: DataFrame) -> DataFrame:
    order_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    return (
        with_row_number(df.withColumns(order_columns), list(order_columns))
        .drop(*order_columns)
        .withColumnRenamed("row_no", "row_seq")
    )


def write_csv(
    df: DataFrame, path: str, targets: Sequence[str] = (), n_rows: int = 0
) -> DataFrame:
    """Overwrite ``path`` with CSV part files, each with a header, and return a DataFrame over the output.

    If ``targets`` is given, the output is partitioned by ``target`` into one dataset per disease in
    a single pass. A target with no rows gets a header-only dataset.

    ``n_rows`` is the expected row count, if known, and is used to estimate the output size. Large outputs
    are gzipped, unless ``spark.prodrome.csvCompression`` specifies another codec or ``none``.
    """
    _write(
        df,
        path,
        targets,
        {
            **_DIALECT_OPTIONS,
            **_build_part_options(df.sparkSession, n_rows, len(df.columns)),
        },
    )
    return read_written_csv(df.sparkSession, path, df.schema)


def to_csv_text(names: Sequence[str]) -> Column:
    """Serialize the named columns into one CSV string column, ``joined``, formatted exactly as in `write_csv`."""
    options = {key: str(value).lower() for key, value in _DIALECT_OPTIONS.items()}
    return F.to_csv(F.expr(f"struct({', '.join(map(quoted, names))})"), options).alias(
        "joined"
    )


def write_joined_csv(
    df: DataFrame,
    names: Sequence[str],
    path: str,
    targets: Sequence[str] = (),
    n_rows: int = 0,
) -> None:
    """Write CSV like `write_csv`, with the named columns already serialized in the last column, ``joined``.

    Copying a string is several times cheaper than serializing its values. A line feed in a value raises an error.
    """
    partition_columns = ["target"] if targets else []
    leading_columns = df.drop(*partition_columns, "joined").columns
    line = F.concat_ws(
        ",", to_csv_text(leading_columns), *(["joined"] if names else [])
    )
    validated_line = F.expr(
        "if(contains(line, '\\n'), raise_error('a value holds a line feed'), line)"
    )
    # Use the full header as the name of the single data column, so the writer emits it at the top of every part file.
    header = ",".join(_quote_if_needed(name) for name in [*leading_columns, *names])
    lines_df = df.select(*partition_columns, line.alias("line")).select(
        *partition_columns, validated_line.alias(header)
    )
    _write(
        lines_df,
        path,
        targets,
        {
            **_VERBATIM_WRITE_OPTIONS,
            **_build_part_options(
                df.sparkSession, n_rows, len(leading_columns) + len(names)
            ),
        },
    )


def _build_part_options(
    spark: SparkSession, n_rows: int, n_columns: int
) -> dict[str, object]:
    """Build the file size and compression options for an output with the given row and column counts."""
    size_options = {"maxRecordsPerFile": _CELLS_PER_FILE // n_columns}
    if (codec := spark.conf.get(COMPRESSION_CONF, "auto")).lower() != "auto":
        return {**size_options, "compression": codec}
    return {
        **size_options,
        **(
            _FAST_GZIP_OPTIONS
            if n_rows * n_columns > _MOST_PLAIN_CELLS
            else {"compression": "none"}
        ),
    }


def _quote_if_needed(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if '"' in name or "\r" in name else name


def _write(
    df: DataFrame, path: str, targets: Sequence[str], options: dict[str, object]
) -> None:
    spark = df.sparkSession
    writer = replacing(df, path).options(**options)
    if not targets:
        writer.csv(path)
        return
    # Allow a concurrent writer for every target to avoid sorting the wide rows by the partition column.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", len(targets) + 1):
        writer.partitionBy("target").csv(path)
    for target in targets:
        if not exists(spark, target_folder(path, target)):
            _write(df.drop("target").limit(0), target_folder(path, target), (), options)


def target_folder(path: str, target: str) -> str:
    """Return the partition directory for a target's dataset under ``path``."""
    return join_path(path, f"target={target}")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by this module with the given schema, preserving line breaks, whitespace and nulls."""
    df = spark.read.csv(
        path,
        schema,
        nullValue=_UNUSED_NULL_TOKEN,
        multiLine=True,
        lineSep="\n",
        **_DIALECT_OPTIONS,
    )
    return df if df.columns == schema.names else select_by_name(df, schema.names)


def group_parts_by_header(
    spark: SparkSession, folder: str, telling_name: str
) -> dict[tuple[str, ...], list[str]]:
    """Group a dataset's part files by their trimmed column names, using Spark to read every file's header.

    The header is the first line containing ``telling_name``. A file without one raises an `InputError`.
    If all files share a header, as those from a single write do, the scan stops at each file's header.
    """
    files_df = list_files(spark, folder).select(
        F.col("_metadata.file_path").alias("file"), "path"
    )
    all_paths = [row["path"] for row in files_df.select("path").collect()]
    if common_header := _find_common_header(
        spark, folder, telling_name, len(all_paths)
    ):
        groups = [(common_header, all_paths)]
    else:
        candidates_df = _find_lines_containing(spark, folder, telling_name).withColumn(
            "place", F.monotonically_increasing_id()
        )
        headers_df = candidates_df.groupBy("file").agg(
            F.min_by("value", "place").alias("header")
        )
        groups = (
            files_df.join(headers_df, "file", "left")
            .groupBy("header")
            .agg(F.collect_list("path"))
            .collect()
        )
    paths_by_header: dict[tuple[str, ...], list[str]] = {}
    for header, paths in groups:
        if header is None:
            raise InputError(
                f"{len(paths)} files, such as {min(paths)}, have no header with {telling_name}"
            )
        paths_by_header.setdefault(
            tuple(name.strip() for name in next(csv.reader([header]))), []
        ).extend(paths)
    return paths_by_header


def _find_lines_containing(spark: SparkSession, folder: str, text: str) -> DataFrame:
    lines_df = spark.read.text(folder, recursiveFileLookup=True).filter(
        F.col("_metadata.file_block_start") == 0
    )
    return lines_df.filter(F.col("value").contains(text)).select(
        F.col("_metadata.file_path").alias("file"), "value"
    )


def _find_common_header(
    spark: SparkSession, folder: str, telling_name: str, n_parts: int
) -> str | None:
    """Return the header shared by all part files, or None if scanning the start of each does not confirm one."""
    # Use a separate session so that these settings do not affect concurrent scans.
    isolated_session = spark.newSession()
    observation = Observation()
    for key, value in _TASK_PER_FILE.items():
        isolated_session.conf.set(key, value)
    metrics = F.collect_set("value").alias("headers"), F.size(
        F.collect_set("file")
    ).alias("n_parts")
    # The local limit stops each task at its first header, which is observed before the global limit keeps only one.
    _find_lines_containing(isolated_session, folder, telling_name).observe(
        observation, *metrics
    ).limit(1).count()
    headers = observation.get["headers"]
    return (
        headers[0]
        if len(headers) == 1 and observation.get["n_parts"] == n_parts
        else None
    )


def read_parts(
    spark: SparkSession, folder: str, parts: dict[tuple[str, ...], list[str]]
) -> DataFrame:
    """Read the files from `group_parts_by_header` as strings and union them by name. Missing columns are null."""
    if not parts:
        raise InputError(f"{folder} holds no dataset")
    dfs = []
    for names, paths in sorted(parts.items()):
        require_unique_columns(names, min(paths))
        reader = spark.read.options(
            basePath=folder,
            nullValue=_UNUSED_NULL_TOKEN,
            multiLine=True,
            **_DIALECT_OPTIONS,
        )
        dfs.append(
            reader.csv(
                paths, StructType([StructField(name, StringType()) for name in names])
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
