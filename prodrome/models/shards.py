"""Partitioning, caching and distributed aggregation of training examples."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.batches import register_pickle_by_value

State = TypeVar("State")

N_SHARDS_CONF = "spark.prodrome.trainingShards"

_MIN_SHARD_SIZE = 1_000
_MAX_SHARD_SIZE = 1_000_000
_SUMS_PER_TASK = 32
_MAX_COLLECTED_BYTES = 256 * 2**20


class Shards:
    """Materialized examples, hash-partitioned by ``eid`` and cached for the duration of a ``with`` block.

    Results are always summed across all shards, so the shard count only affects rounding. The count is
    derived from the number of cores and examples unless ``spark.prodrome.trainingShards`` is set. A separate
    hash of ``eid`` assigns examples to ``n_batches`` mini-batches, stored contiguously within each shard.
    """

    def __init__(self, examples_df: DataFrame, n_examples: int, n_batches: int = 1):
        spark = examples_df.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_examples // _MIN_SHARD_SIZE
        )
        default_n_shards = max(1, parallelism, math.ceil(n_examples / _MAX_SHARD_SIZE))
        self.n_shards = int(spark.conf.get(N_SHARDS_CONF, str(default_n_shards)))
        batched_df = examples_df.withColumn(
            "batch_no", F.pmod(F.xxhash64("eid"), F.lit(n_batches))
        )
        self._rows = (
            batched_df.repartition(self.n_shards, "eid")
            .sortWithinPartitions("batch_no", "eid")
            .drop("eid")
        )

    def __enter__(self) -> Shards:
        self._rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def sum(
        self,
        map_fn: Callable[[Iterator[pa.RecordBatch], State], np.ndarray],
        state: State,
        shape: tuple[int, ...],
        batch_no: int | None = None,
    ) -> np.ndarray:
        """Sum ``map_fn(batches, state)``, a float64 array of the given shape, over all examples or one mini-batch.

        When there are many shards, their partial sums are merged by tree aggregation before being collected.
        """
        broadcast_state = self._rows.sparkSession.sparkContext.broadcast(state)
        input_df = (
            self._rows
            if batch_no is None
            else self._rows.filter(f"batch_no = {batch_no}")
        )
        sums_df = input_df.mapInArrow(
            lambda batches: _serialize_partial_sum(
                map_fn(batches, broadcast_state.value)
            ),
            "sum binary",
        )
        n_sums = self.n_shards
        bytes_per_sum = 8 * math.prod(shape)
        while n_sums > 1 and (
            n_sums > _SUMS_PER_TASK or n_sums * bytes_per_sum > _MAX_COLLECTED_BYTES
        ):
            n_sums = math.ceil(n_sums / _SUMS_PER_TASK)
            repartitioned_df = sums_df.withColumn(
                "task", F.spark_partition_id()
            ).repartition(n_sums, "task")
            sums_df = repartitioned_df.mapInArrow(
                lambda batches: _serialize_partial_sum(
                    _merge_partial_sums(batches, shape)
                ),
                "sum binary",
            )
        try:
            return _merge_partial_sums(sums_df.toArrow().to_batches(), shape)
        finally:
            broadcast_state.unpersist()


def _serialize_partial_sum(partial_sum: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"sum": pa.array([partial_sum.astype(np.float64).tobytes()], pa.binary())}
    )


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        for partial_sum in batch["sum"]:
            total += np.frombuffer(partial_sum.as_buffer()).reshape(shape)
    return total


register_pickle_by_value(__name__)
