"""Exact corpus token statistics, computed from a histogram of tokenized document lengths.

The texts are scanned once and only counts are shuffled. A corpus of ``T`` tokens has at most about
``sqrt(2 T)`` distinct lengths, and suffix sums over them give the totals for any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.llm.texts import apply_text_udf
from prodrome.llm.vocabularies import ByteBpe
from prodrome.operators.joins import Lookup
from prodrome.storage import materialize

_LENGTHS_PER_BAND = 256


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths. ``table`` has one row per distinct token count (none for an empty corpus):

    - ``n_tokens``, ``n_documents``: the length and the number of documents with that length;
    - ``documents_at_least``, ``tokens_at_least``: document and token counts for documents at least this long;
    - ``total_documents``, ``total_tokens``: corpus-wide totals;
    - ``quantile``: the fraction of documents at most this long;
    - ``truncated_tokens``: the total token count after truncating every document to this length.
    """

    table: DataFrame

    @classmethod
    def of_documents(
        cls, documents: DataFrame, tokenizer_path: str | None = None
    ) -> LengthHistogram:
        """Tokenize each text without special tokens. Null or empty texts have length 0; duplicate rows are counted."""
        tokenizer = ByteBpe(tokenizer_path)
        length = apply_text_udf(
            documents.sparkSession,
            lambda texts: tokenizer.encode(texts).value_lengths(),
            "int",
        )
        return cls.of_lengths(documents.select(length.alias("n_tokens")))

    @classmethod
    def of_lengths(cls, lengths: DataFrame) -> LengthHistogram:
        """Build the histogram from an ``n_tokens`` column, treating null as 0.

        Cumulative sums are computed in two levels: within bands of adjacent lengths, and over one row per band.
        """
        length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
        counts = materialize(
            lengths.groupBy(length).agg(F.count("*").alias("documents")), "lengths"
        ).withColumns(
            {
                "tokens": F.col("n_tokens") * F.col("documents"),
                "band": F.expr(f"n_tokens div {_LENGTHS_PER_BAND}"),
            }
        )
        band_totals = counts.groupBy("band").agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        )
        descending_window = Window.orderBy(F.desc("band"))
        global_window = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        metrics = ("documents", "tokens")
        band_offsets = band_totals.select(
            "band",
            *(
                (F.sum(metric).over(descending_window) - F.col(metric)).alias(
                    f"{metric}_beyond"
                )
                for metric in metrics
            ),
            *(
                F.sum(metric).over(global_window).alias(f"total_{metric}")
                for metric in metrics
            ),
        )
        band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
        counts_with_offsets = Lookup.build(band_offsets, ["band"]).attach(counts)
        suffix_sums = counts_with_offsets.select(
            "n_tokens",
            F.col("documents").alias("n_documents"),
            *(
                (F.sum(metric).over(band_window) + F.col(f"{metric}_beyond")).alias(
                    f"{metric}_at_least"
                )
                for metric in metrics
            ),
            "total_documents",
            "total_tokens",
        )
        quantile = (_count_shorter_documents() + F.col("n_documents")) / F.col(
            "total_documents"
        )
        return cls(
            suffix_sums.withColumns(
                {
                    "quantile": quantile,
                    "truncated_tokens": _count_tokens_after_truncation(
                        F.col("n_tokens")
                    ),
                }
            )
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each probability (``share``), return the smallest ``n_tokens`` whose quantile is at least that value."""
        exploded = self.table.withColumn(
            "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
        )
        candidates = exploded.filter(F.col("quantile") >= F.col("share"))
        return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Per ``context_limit``, count retained tokens (``truncated_tokens``) and truncated documents (``documents_cut``)."""
        limit = F.col("context_limit")
        exploded = self.table.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )

        def get_first_above_limit(value: Column, default: Column) -> Column:
            return F.coalesce(
                F.min_by(value, F.when(F.col("n_tokens") > limit, F.col("n_tokens"))),
                default,
            )

        return exploded.groupBy(limit).agg(
            get_first_above_limit(
                _count_tokens_after_truncation(limit), F.max("total_tokens")
            ).alias("truncated_tokens"),
            get_first_above_limit(F.col("documents_at_least"), F.lit(0)).alias(
                "documents_cut"
            ),
        )


def _count_shorter_documents() -> Column:
    return F.col("total_documents") - F.col("documents_at_least")


def _count_tokens_after_truncation(limit: Column) -> Column:
    """Count the tokens retained at ``limit``, which must lie between the row's length and the next shorter one."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )
