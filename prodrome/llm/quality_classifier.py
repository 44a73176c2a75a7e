"""Text quality classification using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary indicators of its hashed n-grams, scaled by their log-count ratios
between the two classes. A linear hinge-loss model is fitted to the scaled vectors by dual coordinate
descent (Hsieh et al., 2008). Vectors are L2-normalised so that long texts get no extra weight.

Features include n-grams of words and of word shapes. A shape keeps case and punctuation but not spelling
(``Hello,`` becomes ``Aa,``), and a word that repeats the previous word gets a special shape. Shapes help
the model generalise to words and languages that are missing from the training data.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.batches import sigmoid
from prodrome.errors import ConvergenceError
from prodrome.llm.arrays import (
    to_list_array,
    distinct,
    from_list_array,
    combine_hashes,
    ngram_hashes,
    segment_ids,
    segment_sums,
)
from prodrome.llm.texts import (
    TokenizedTexts,
    to_byte_buffer,
    from_bytes,
    apply_text_udf,
    hash_texts,
)
from prodrome.storage import materialize, short_lived_scratch

FEATURE_BITS = 22

_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3)
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)
# Scaled so that a text on the margin boundary scores 0.95 or 0.05.
_LOGIT_PER_MARGIN = 3.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 1000


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: a log-count ratio and a weight per hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
    ) -> QualityModel:
        """Fit to the `ngram_indicators` of labelled texts. ``cost`` is the inverse regularisation strength, C."""
        neg_counts, pos_counts = counts = np.ones((2, 2**FEATURE_BITS), np.int32)
        for row, label in zip(rows, labels):
            counts[int(label), row] += 1
        # N-grams unseen in training keep a ratio of zero, so they favour neither class.
        ratios = np.zeros(2**FEATURE_BITS, np.float32)
        seen = (pos_counts > 1) | (neg_counts > 1)
        ratios[seen] = np.log(
            np.divide(pos_counts[seen], neg_counts[seen], dtype=np.float32)
            * float(neg_counts.sum() / pos_counts.sum())
        )
        vectors = [
            (row, ratios[row] / (np.linalg.norm(ratios[row]) or 1)) for row in rows
        ]
        weights, bias = dual_coordinate_descent(
            vectors, np.where(labels, 1, -1), len(ratios), cost
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, texts: pa.Array) -> pa.Array:
        features, offsets = from_list_array(ngram_indicators(texts))
        scaled = self.ratios[features]
        norms = np.sqrt(segment_sums(scaled * scaled, offsets))
        margins = (
            segment_sums(scaled * self.weights[features], offsets)
            / np.where(norms > 0, norms, 1)
            + self.bias
        )
        return pa.array(sigmoid(_LOGIT_PER_MARGIN * margins))


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-gram features of each text, in ascending order."""
    words = TokenizedTexts.split(texts)
    key_prefixes = segment_ids(words.offsets).astype(np.uint64) << FEATURE_BITS
    n_remaining = words.n_left()
    keys = []
    for token_hashes, orders in (
        (words.hashes(), _WORD_NGRAMS),
        (_shape_hashes(words), _SHAPE_NGRAMS),
    ):
        for n in orders:
            hashes = ngram_hashes(token_hashes, n) >> (64 - FEATURE_BITS)
            keys.append(
                (key_prefixes[: len(hashes)] | hashes)[n_remaining[: len(hashes)] >= n]
            )
    unique_keys = distinct(np.concatenate(keys))
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    )
    return to_list_array(
        (unique_keys & (2**FEATURE_BITS - 1)).astype(np.int32), offsets
    )


def _shape_hashes(words: TokenizedTexts) -> np.ndarray:
    data, offsets = to_byte_buffer(words.vocabulary)
    char_classes = _SHAPE_OF_BYTE[data]
    is_run_start = np.diff(char_classes, prepend=np.uint8(0)) != 0
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    shapes = from_bytes(
        char_classes[run_starts], np.searchsorted(run_starts, offsets)
    ).dictionary_encode()
    dictionary_hashes = hash_texts(shapes.dictionary)
    hashes = combine_hashes(dictionary_hashes, dictionary_hashes)[
        shapes.indices.to_numpy()
    ][words.ids]
    hashes[1:][(words.ids[1:] == words.ids[:-1]) & (words.n_left()[:-1] > 1)] = (
        np.iinfo(np.uint64).max
    )
    return hashes


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the total hinge loss.

    Each vector is a sparse (indices, values) pair with unique indices, and each label is 1 or -1.
    Raises `ConvergenceError` if the solver does not converge.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    active_rows = all_rows = range(len(vectors))
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(active_rows).tolist():
            (indices, values), label, dual = vectors[row], int(labels[row]), duals[row]
            gradient = label * (float(weights.take(indices) @ values) + bias) - 1
            duals[row] = min(max(dual - gradient / hessian_diag[row], 0.0), cost)
            if duals[row] != dual:
                max_violation = max(max_violation, abs(gradient))
                step = (duals[row] - dual) * label
                weights[indices] += step * values
                bias += step
        if max_violation > _TOLERANCE:
            # Shrink the active set to the support vectors until they converge, then recheck all rows.
            active_rows = [row for row in active_rows if duals[row] > 0]
        elif active_rows is all_rows:
            return weights, bias
        else:
            active_rows = all_rows
    raise ConvergenceError(
        f"the quality classifier did not converge in {_MAX_EPOCHS} epochs; try a lower cost"
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_indicators: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the full text of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    Training uses a sample, taken in ID hash order, of at most ``max_documents`` IDs and ``max_indicators``
    n-grams in total. Null labels and IDs with conflicting labels are ignored, and rows are deduplicated.
    With no labels, every text scores 0.5. With only one class, every text is assigned that class.
    """
    spark = documents.sparkSession
    labels_by_id = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels = labels_by_id.agg(F.avg("quality").alias("quality")).filter(
        F.col("quality").isin(0, 1)
    )
    sampled_labels = (
        consistent_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    indicators = apply_text_udf(spark, ngram_indicators, "array<int>").alias("features")
    with short_lived_scratch(spark):
        examples = materialize(
            sample.select(
                "draw", F.xxhash64("text").alias("tie"), "quality", indicators
            ),
            "sample",
        )
        sizes = (
            examples.groupBy("draw")
            .agg(F.sum(F.size("features")).alias("n"))
            .toArrow()
            .sort_by("draw")
        )
        over_limit = sizes["draw"].to_numpy()[
            np.cumsum(sizes["n"].to_numpy()) > max_indicators
        ]
        train_table = (
            examples.filter(F.col("draw") < int(over_limit[0]))
            if len(over_limit)
            else examples
        ).toArrow()
    order = np.lexsort([train_table["tie"].to_numpy(), train_table["draw"].to_numpy()])
    rows = [train_table["features"][index].values.to_numpy() for index in order]
    return QualityModel.fit(rows, train_table["quality"].to_numpy()[order] == 1, cost)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5). Requires no shuffle.

    A text with no known n-grams, such as a null or empty text, is scored by the bias alone.
    """
    scored = documents.withColumn(
        "score", apply_text_udf(documents.sparkSession, model.score, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    return documents.filter(
        apply_text_udf(documents.sparkSession, model.score, "double") >= min_score
    )
