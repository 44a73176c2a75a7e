"""Join a per-patient lookup table to visits, choosing a strategy based on table size and key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from prodrome.functions.wide import quoted, sum_terms
from prodrome.storage import materialize

RowReducer = Callable[[DataFrame], DataFrame]

BROADCAST_LIMIT_CONF = "spark.prodrome.broadcastLimitBytes"
ROWS_PER_SLICE_CONF = "spark.prodrome.hotKeyRowsPerSlice"

_DEFAULT_BROADCAST_LIMIT = 256 * 2**20
_DEFAULT_ROWS_PER_SLICE = 25_000
_SLICES_PER_TASK = 8
_BYTES_PER_FILTER_WORD = 64
_MAX_KEYS_PER_FILTER_WORD = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, with few rows per key, for joining to a large DataFrame.

    The join uses the first applicable strategy:

    1. Broadcast the table if it fits ``spark.prodrome.broadcastLimitBytes``, avoiding a shuffle.
    2. Broadcast the subset matching the input's keys if it fits, e.g. for one delivery against a full population.
    3. Shuffle both sides, salting hot keys to spread them across tasks. For inner and semi joins,
       a Bloom filter on the join keys drops most unmatched rows before the shuffle.

    The third strategy is always used when the session disables automatic broadcast joins.

    The last two need input row counts per key. If an earlier pass has materialized them, pass them
    as ``demand`` (the join keys and ``_n_rows``) so the input is scanned only for the join itself.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    demand: DataFrame | None = None

    @classmethod
    def build(cls, df: DataFrame, join_keys: Sequence[str] = ("eid",)) -> Lookup:
        """Materialize a DataFrame as a lookup, collecting size metrics during the write."""
        observation = Observation()
        table = materialize(df.observe(observation, *_size_aggregates(df)), "lookup")
        return cls(table, tuple(join_keys), **observation.get)

    @classmethod
    def of_stored(cls, table: DataFrame, join_keys: Sequence[str] = ("eid",)) -> Lookup:
        """Create a lookup from a table read directly from storage, computing its size without copying it."""
        return cls(
            table,
            tuple(join_keys),
            **table.agg(*_size_aggregates(table)).first().asDict(),
        )

    def attach(
        self, df: DataFrame, how: str = "inner", shrink: RowReducer | None = None
    ) -> DataFrame:
        """Join ``df`` to this table; ``how`` is inner, left, left_semi or left_anti.

        ``shrink`` is an expensive projection that reduces row size. It is applied as late as
        possible, but before the rows are shuffled.
        """
        shrink = shrink or (lambda x: x)
        if self.fits():
            return shrink(df.join(F.broadcast(self.table), list(self.keys), how))
        if self.demand is None:
            key_counts = Lookup.build(
                df.groupBy(*self.keys).agg(F.count("*").alias("_n_rows")), self.keys
            )
        else:
            key_counts = Lookup.of_stored(self.demand, self.keys)
        pruned = (
            Lookup.build(key_counts.attach(self.table, "left_semi"), self.keys)
            if key_counts.fits()
            else self
        )
        if pruned.fits():
            return pruned.attach(df, how, shrink)
        candidates = pruned.likely_matches(df) if how in ("inner", "left_semi") else df
        return pruned._attach_in_slices(shrink(candidates), key_counts.table, how)

    def fits(self, n_partitions: int = 1) -> bool:
        """Return whether the table size divided by ``n_partitions`` is below the broadcast limit."""
        return (
            self.n_bytes < _get_broadcast_limit(self.table.sparkSession) * n_partitions
        )

    def likely_matches(self, df: DataFrame) -> DataFrame:
        """Apply a Bloom filter of this table's keys to ``df`` without shuffling it. False positives may remain.

        Each key sets three bits in one word. The word count is capped so the filter can be broadcast.
        """
        n_words = min(
            self.n_rows // 4 + 1,
            _get_broadcast_limit(df.sparkSession) // _BYTES_PER_FILTER_WORD,
        )
        if self.n_rows >= n_words * _MAX_KEYS_PER_FILTER_WORD:
            return df
        word_idx = F.pmod(F.xxhash64(*self.keys), n_words)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, hash({', '.join(map(quoted, self.keys))}, {n}))"
                for n in range(3)
            )
        )
        bloom_filter = self.table.groupBy(word_idx.alias("_word_no")).agg(
            F.bit_or(mask).alias("_word")
        )
        might_contain = (F.col("_word_no") == word_idx) & (
            F.col("_word").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def _attach_in_slices(
        self, df: DataFrame, key_counts: DataFrame, how: str
    ) -> DataFrame:
        """Run a salted shuffle join, splitting each hot key into slices in proportion to its row count.

        The salt is derived from the input partition ID. This spreads even identical rows and,
        unlike a random salt, is deterministic across task retries.
        """
        conf = df.sparkSession.conf
        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        # A shuffle hash join avoids sorting the wide side, but each lookup partition must fit in memory.
        strategy = "shuffle_hash" if self.fits(n_partitions) else "merge"
        n_rows, max_key_count = (
            key_counts.agg(F.sum("_n_rows"), F.max("_n_rows")).fillna(0).first()
        )
        min_slice_size = int(
            conf.get(ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE))
        )
        slice_size = max(min_slice_size, n_rows // (n_partitions * _SLICES_PER_TASK))
        if max_key_count <= slice_size:
            return df.join(self.table.hint(strategy), list(self.keys), how)

        # Fewer than _SLICES_PER_TASK keys per task can exceed the slice size, which bounds this broadcast.
        # Hot keys are matched by hash so that skewed null keys are salted too.
        key_hash = F.xxhash64(*self.keys).alias("_key_hash")
        hot_keys = key_counts.filter(F.col("_n_rows") > slice_size).groupBy(key_hash)
        slice_counts = F.broadcast(
            hot_keys.agg(F.ceil(F.sum("_n_rows") / slice_size).alias("_n_slices"))
        )

        def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
            joined = join_side.select("*", key_hash).join(
                slice_counts, "_key_hash", "left"
            )
            return joined.withColumn("_slice", salt).drop("_key_hash", "_n_slices")

        n_slices = F.coalesce("_n_slices", F.lit(1))
        salted_df = add_salt(df, F.pmod(F.spark_partition_id(), n_slices))
        replicated_lookup = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        return salted_df.join(
            replicated_lookup.hint(strategy), [*self.keys, "_slice"], how
        ).drop("_slice")


def _get_broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT)))


def _size_aggregates(table: DataFrame) -> tuple[Column, Column]:
    """Return aggregates for the row count and a conservative estimate of the hash relation size in bytes."""
    terms = [f"{48 + 8 * len(table.schema)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(8 + octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"coalesce(16 + 32 * array_size({quoted(field.name)}), 0)")
    return F.count("*").alias("n_rows"), F.coalesce(
        F.sum(sum_terms(terms)), F.lit(0)
    ).alias("n_bytes")
