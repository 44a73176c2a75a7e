"""Storage for a corpus as a single token id stream, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables, so Spark's commit protocol handles task retries:

- ``shards``: one row per shard, with its document ids, document lengths and serialized `Grammar`;
- ``ranges``: the stream offset at which each write task's shards start. This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodrome.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from prodrome.llm.documents import LARGE_ROW_PARQUET_OPTIONS
from prodrome.llm.grammar import Grammar
from prodrome.llm.texts import (
    BATCH_BYTES,
    WorkerCachedBroadcast,
    from_bytes,
    text_blocks,
    sanitized_text,
)
from prodrome.llm.vocabularies import ByteBpe
from prodrome.operators.joins import Lookup
from prodrome.storage import join_path

_SHARD_SCHEMA = "range_no int, start_in_range long, n_tokens long, doc_ids array<long>, lengths array<long>, grammar binary"


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. Read methods return ``ids`` as binary: little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_bytes: int = BATCH_BYTES,
    ) -> TokenStore:
        """Tokenize the documents, append ``end_id`` to each, and write them to a new directory by ascending ``doc_id``.

        A null or empty text encodes to just ``end_id``. Null ids sort first, and rows with duplicate ids
        are all kept, ordered by text hash. Each shard holds about ``shard_bytes`` of text.
        """
        spark = documents.sparkSession
        tokenizer = WorkerCachedBroadcast(spark, ByteBpe(tokenizer_path))

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_written = 0
            for block in text_blocks(batches, shard_bytes):
                ids, offsets = from_list_array(tokenizer.get().encode(block["text"]))
                stream = np.insert(ids, offsets[1:], end_id)
                yield pa.record_batch(
                    {
                        "range_no": pa.array(
                            [TaskContext.get().partitionId()], pa.int32()
                        ),
                        "start_in_range": [n_written],
                        "n_tokens": [len(stream)],
                        "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                        "lengths": to_list_array(np.diff(offsets) + 1, [0, len(block)]),
                        "grammar": [Grammar.of(stream).to_bytes()],
                    }
                )
                n_written += len(stream)

        texts = documents.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        # Salt the sort key with the input partition id to avoid skew from heavily duplicated rows.
        with_sort_keys = texts.withColumns(
            {"text_hash": F.xxhash64("text"), "source": F.spark_partition_id()}
        )
        shards = (
            with_sort_keys.orderBy("doc_id", "text_hash", "source")
            .select("doc_id", "text")
            .mapInArrow(compress, _SHARD_SCHEMA)
        )
        shards.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            join_path(path, "shards")
        )

        store = cls(spark, path)
        range_sizes = (
            store._unplaced_shards()
            .groupBy("range_no")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        range_start = F.sum("n_tokens").over(Window.orderBy("range_no")) - F.col(
            "n_tokens"
        )
        range_sizes.select("range_no", range_start.alias("range_start")).write.parquet(
            join_path(path, "ranges")
        )
        return store

    def shards(self) -> DataFrame:
        """Read the shards, each with its global stream offset in ``start``."""
        ranges = Lookup.of_stored(
            self.spark.read.parquet(join_path(self.path, "ranges")), ["range_no"]
        )
        shards_with_ranges = ranges.attach(self._unplaced_shards())
        return shards_with_ranges.withColumn(
            "start", F.col("range_start") + F.col("start_in_range")
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (the last two include the end id)."""

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, grammar in zip(*batch.columns):
                    offsets = lengths_to_offsets(lengths.values.to_numpy())
                    ids = Grammar.from_bytes(grammar.as_py()).expand()
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "start": start.as_py() + offsets[:-1],
                            "n_tokens": lengths.values,
                            "ids": from_bytes(
                                ids.view(np.uint8), offsets * ids.itemsize
                            ).cast(pa.binary()),
                        }
                    )

        shards = self.shards().select("start", "doc_ids", "lengths", "grammar")
        return shards.mapInArrow(
            decompress, "doc_id long, start long, n_tokens long, ids binary"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the stream slice ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard."""

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    slice_start = max(start, shard["start"])
                    ids = Grammar.from_bytes(shard["grammar"]).expand(
                        slice_start - shard["start"], stop - shard["start"]
                    )
                    yield pa.record_batch(
                        {"start": [slice_start], "ids": [ids.tobytes()]}
                    )

        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        matching_shards = self.shards().filter(overlaps)
        # Find the required ranges from the metadata columns, so Parquet predicate pushdown skips all other grammars.
        in_ranges = F.col("range_no").between(
            *matching_shards.agg(F.min("range_no"), F.max("range_no")).first()
        )
        return (
            matching_shards.filter(in_ranges)
            .select("start", "grammar")
            .mapInArrow(decompress, "start long, ids binary")
        )

    def _unplaced_shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(
            join_path(self.path, "shards")
        )
