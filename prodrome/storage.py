"""Shared scratch storage and file system operations that the DataFrame API does not provide.

All access goes through the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from prodrome.errors import InputError

Result = TypeVar("Result")

# Matches every top-level entry that a completed or interrupted job leaves in an output folder.
_PREVIOUS_OUTPUT_GLOB = "{part-*,target=*,file_name=*,_*,.*.crc}"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def join_path(folder: str, *names: str) -> str:
    """Join path segments with slashes, preserving a scheme such as ``s3a://``."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for a path, along with the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    Only a local session may go without the setting; it is given a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="prodrome-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    path = join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            remove_own_folder(spark, path)


def leaving_no_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap ``job(spark, ...)`` in `short_lived_scratch`. Its result must not depend on scratch data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        with short_lived_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. The caller must have created it during the current run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def replacing(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises `InputError` if the path holds anything but previous output."""
    spark = rows.sparkSession
    file_system, hadoop_path = _resolve_path(spark, path)
    n_entries, n_outputs = (
        count_paths(spark, join_path(path, pattern))
        for pattern in ("*", _PREVIOUS_OUTPUT_GLOB)
    )
    if file_system.isFile(hadoop_path) or n_entries > n_outputs:
        raise InputError(
            f"{path} holds something other than earlier output; choose a new or empty folder"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and read it back."""
    replacing(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. Unlike a cache, this survives executor loss."""
    path = create_scratch_folder(rows.sparkSession, purpose)
    rows.write.mode("append").options(**(parquet_options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a ``with`` block. All scratch tables created in the block are deleted on exit."""
    with short_lived_scratch(rows.sparkSession):
        yield materialize(rows, purpose)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = create_scratch_folder(spark, purpose)
    with short_lived_scratch(spark):
        rows = compute()
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any path matching a Hadoop glob pattern, exists."""
    return count_paths(spark, pattern) > 0


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern, in ascending order."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, such as a marker or a model."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file written by `write_file`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_file(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_file(spark, path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of every file Spark would read under a path."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def digest(rows: DataFrame) -> str:
    """Return a short, order-independent checksum of the rows. Collisions are possible but very unlikely."""
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.expr("sum(xxhash64(to_csv(struct(*)))::decimal(38))")
    ).first()
    return f"{n_rows:x}-{int(hash_sum or 0) % 2**64:016x}"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum that changes when a file under a path is added, removed or rewritten. Reads only metadata."""
    return digest(
        list_files(spark, path).withColumn(
            "modificationTime", F.unix_millis("modificationTime")
        )
    )


def require_disjoint_paths(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise `InputError` if the output equals, contains or is inside an input, which an overwrite would corrupt."""

    def to_folder_uri(path: str) -> str:
        return join_path(_resolve_path(spark, path)[1].toString(), "")

    output_uri = to_folder_uri(output)
    for path in inputs:
        input_uri = to_folder_uri(path)
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise InputError(f"output {output} overlaps input {path}")
