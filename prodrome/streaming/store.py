"""Storage for a streaming job's output, checkpoint and initial lookup snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.wide import quoted, select_by_name
from prodrome.operators.joins import Lookup
from prodrome.session import setting
from prodrome.sources.versioned import VersionedTable
from prodrome.storage import exists, join_path, replacing, short_lived_scratch

Transform = Callable[[DataFrame], DataFrame]

# A task's open files share a write buffer the size of one default Parquet row group.
_BUFFERED_BYTES_PER_TASK = 128 * 2**20


class StreamStore:
    """The storage directory of one streaming job. A job restarted on the same directory resumes from its checkpoint.

    On restart, Spark replays the last micro-batch with the same files and batch ID. Every write
    method is idempotent, so each row is counted exactly once.

    By default a run processes all available files and returns the stored result. With an
    ``interval`` such as ``"10 minutes"`` it polls for new files until it is stopped.
    """

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        self.spark = spark
        self.path = path
        self.result_path = join_path(path, "result")
        self._trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )

    def frozen(self, df: DataFrame) -> Lookup:
        """Return a per-patient lookup snapshot, written on the first run and reused on later runs."""
        table = VersionedTable(self.spark, join_path(self.path, "frozen"))
        if table.version is None:
            table.overwrite(df)
        return Lookup.of_stored(table.read())

    def append(
        self,
        stream_df: DataFrame,
        transform: Transform,
        partition_by: Sequence[str] = (),
        n_partitions: int = 1,
    ) -> DataFrame:
        """Transform each micro-batch and append it to a Parquet table as its own partition.

        ``transform`` receives a static DataFrame, so its joins can count the batch's patients and hot keys.
        ``n_partitions`` is the number of distinct ``partition_by`` values. With a concurrent writer for
        each, a task writes rows directly instead of buffering and sorting them.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = transform(batch_df)
            batch_path = join_path(self.result_path, f"micro_batch={batch_id}")
            writer = replacing(output_df, batch_path).option(
                "parquet.block.size", _BUFFERED_BYTES_PER_TASK // n_partitions
            )
            with setting(
                output_df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                n_partitions + 1,
            ):
                writer.partitionBy(*partition_by).parquet(batch_path)

        empty_df = transform(self._no_rows(stream_df))
        self._run(stream_df, "append", write_batch)
        if not exists(self.spark, self.result_path):
            return empty_df
        return select_by_name(
            self.spark.read.schema(empty_df.schema).parquet(self.result_path),
            empty_df.columns,
        )

    def upsert(self, aggregated_df: DataFrame) -> DataFrame:
        """Upsert each patient's latest row of a streaming aggregation into a `VersionedTable`.

        Each micro-batch writes only the patients it updated.
        """
        table = VersionedTable(self.spark, self.result_path)
        self._run(aggregated_df, "update", lambda batch_df, _: table.replace(batch_df))
        if table.version is None:
            table.replace(self._no_rows(aggregated_df))
        return table.read()

    def add_up(
        self, stream_df: DataFrame, count_rows: Transform, key: str
    ) -> DataFrame:
        """Accumulate each micro-batch's counts into running totals per key in a `VersionedTable`."""
        table = VersionedTable(self.spark, self.result_path, key)

        def update_totals(batch_df: DataFrame, batch_id: int) -> None:
            # Each batch commits one version, so a batch whose version exists has already been counted.
            if table.version != batch_id:
                counts = (
                    count_rows(batch_df)
                    if batch_id == 0
                    else count_rows(batch_df).union(table.read())
                )
                totals = (
                    F.sum(name).alias(name) for name in counts.columns if name != key
                )
                table.overwrite(counts.groupBy(key).agg(*totals))

        self._run(stream_df, "append", update_totals)
        return (
            count_rows(self._no_rows(stream_df))
            if table.version is None
            else table.read()
        )

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                write_batch(batch_df, batch_id)

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_with_cleanup)
            .trigger(**self._trigger)
        )
        query = writer.option(
            "checkpointLocation", join_path(self.path, "checkpoint")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _no_rows(self, stream_df: DataFrame) -> DataFrame:
        return self.spark.range(0).selectExpr(
            *(f"NULL::{dtype} AS {quoted(name)}" for name, dtype in stream_df.dtypes)
        )
