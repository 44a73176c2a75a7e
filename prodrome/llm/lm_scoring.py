"""Score documents with an n-gram language model trained on the same corpus. The model is unpruned and distributed.

1. Tokenise the documents once and materialize them as blocks of a few megabytes.
2. For each order, hash-partition every block's distinct n-grams and their training counts into
   buckets. Each bucket sums the counts and returns the totals to the requesting blocks. An n-gram
   is shuffled only once per block, regardless of its frequency.
3. For each block, build the reachable part of the `BackoffAutomaton` and score the block's texts with it.

N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    from_list_array,
    compress_uint32,
    run_offsets,
    segment_sums,
    decompress_uint32,
)
from prodrome.llm.automaton import (
    BOUNDARY_TOKEN,
    BackoffAutomaton,
    TokenStream,
    unigram_probabilities,
)
from prodrome.llm.documents import LARGE_ROW_PARQUET_OPTIONS
from prodrome.llm.texts import (
    BATCH_BYTES,
    TokenizedTexts,
    to_byte_buffer,
    from_bytes,
    hash_texts,
    text_blocks,
    sanitized_text,
)
from prodrome.session import setting
from prodrome.storage import materialize

_BLOCK_SCHEMA = (
    "block long, n_tokens long, n_training_tokens long,"
    " doc_ids array<long>, held_out array<boolean>, tokens binary, word_hashes binary"
)
_REQUEST_SCHEMA = "bucket long, block long, hashes array<long>, counts array<int>"
# Most totals fit in one byte of `small`. The rest get a sentinel there and are stored in full in `large`.
_RESPONSE_SCHEMA = (
    "bucket long, block long, n_seen long, small binary, large array<long>"
)
_LARGE_COUNT_THRESHOLD = 255
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text has only the end token. Duplicate rows are all counted. The result has ``doc_id``,
    ``held_out`` and:

    - ``n_tokens``, ``n_known``: the text's token count, and how many of its tokens occur in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the text's log10 probability under the smoothed unigram model;
    - ``score``: its log10 probability under the full model. Both scores are 0 without training data.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitized_text().alias("text"),
    )
    blocks = materialize(
        texts.mapInArrow(
            lambda batches: _tokenise(batches, block_bytes), _BLOCK_SCHEMA
        ),
        "blocks",
        LARGE_ROW_PARQUET_OPTIONS,
    )
    total_tokens, max_block_tokens, n_train_tokens = blocks.agg(
        F.sum("n_tokens"), F.max("n_tokens"), F.sum("n_training_tokens")
    ).first()
    if total_tokens is None:
        return documents.sparkSession.createDataFrame([], _SCORE_SCHEMA)

    # Clean up each order's shuffle files before starting the next order.
    with setting(documents.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        counts_by_order = [
            _aggregate_ngram_counts(
                blocks, n, n_buckets=total_tokens // max_block_tokens
            )
            for n in range(order, 0, -1)
        ]
    vocab_size = counts_by_order[-1].agg(F.sum("n_seen")).first()[0]
    responses = reduce(DataFrame.unionByName, counts_by_order)

    def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ordered = block_responses.sort_by("bucket")
        counts = [
            _decode_response_counts(ordered.filter(pc.equal(ordered["n"], n)))
            for n in range(1, order + 1)
        ]
        return _score_block(block, counts, n_train_tokens, vocab_size)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_index, rows in enumerate(text_blocks(batches, block_bytes)):
        words = TokenizedTexts.split(pc.ascii_lower(rows["text"]))
        lengths = np.diff(words.offsets) + 1
        tokens = np.insert(words.ids + 1, words.offsets, BOUNDARY_TOKEN)
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "n_tokens": [lengths.sum()],
                "n_training_tokens": [
                    lengths[~rows["held_out"].to_numpy(zero_copy_only=False)].sum()
                ],
                "doc_ids": to_list_array(rows["doc_id"], [0, len(rows)]),
                "held_out": to_list_array(rows["held_out"], [0, len(rows)]),
                "tokens": [compress_uint32(tokens)],
                "word_hashes": [
                    np.insert(
                        hash_texts(words.vocabulary), BOUNDARY_TOKEN, GOLDEN_RATIO_64
                    ).tobytes()
                ],
            }
        )


def _decode_token_stream(block: pa.RecordBatch | pa.Table) -> TokenStream:
    return TokenStream(
        decompress_uint32(block["tokens"][0].as_py()),
        np.frombuffer(block["word_hashes"][0].as_py(), np.uint64),
    )


def _aggregate_ngram_counts(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Materialize one row per block and bucket with the global training counts of its n-grams, sorted by hash."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _build_count_requests(batch.slice(row, 1), n, n_buckets)

    requests = blocks.select("block", "held_out", "tokens", "word_hashes").mapInArrow(
        generate_requests, _REQUEST_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_count_responses, _RESPONSE_SCHEMA
    )
    return materialize(responses, "counts", LARGE_ROW_PARQUET_OPTIONS).withColumn(
        "n", F.lit(n)
    )


def _build_count_requests(
    block: pa.RecordBatch, n: int, n_buckets: int
) -> pa.RecordBatch:
    stream = _decode_token_stream(block)
    positions, hashes = stream.ngrams(n)
    is_held_out = np.repeat(
        block["held_out"][0].values.to_numpy(zero_copy_only=False),
        np.diff(stream.text_offsets()),
    )
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    held_out_hashes, held_out_counts = np.unique(
        hashes[is_held_out[positions - 1]], return_counts=True
    )
    counts[np.searchsorted(unique_hashes, held_out_hashes)] -= held_out_counts
    buckets = ((unique_hashes >> 32) * n_buckets >> 32).astype(np.int64)
    offsets = run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "hashes": to_list_array(unique_hashes.view(np.int64), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Return the total counts for one bucket's requests.

    The first row's ``n_seen`` holds the number of distinct training n-grams in the bucket.
    """
    hashes, offsets = from_list_array(requests["hashes"].combine_chunks())
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        ngram_ids, from_list_array(requests["counts"].combine_chunks())[0]
    ).astype(np.int64)
    n_seen = np.zeros(len(requests), np.int64)
    n_seen[0] = np.count_nonzero(totals)
    counts = totals[ngram_ids]
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return pa.table(
        {
            "bucket": requests["bucket"],
            "block": requests["block"],
            "n_seen": n_seen,
            "small": from_bytes(
                np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
            ).cast(pa.binary()),
            "large": to_list_array(
                counts[large_indices], np.searchsorted(large_indices, offsets)
            ),
        }
    )


def _decode_response_counts(responses: pa.Table) -> np.ndarray:
    counts = to_byte_buffer(responses["small"].combine_chunks())[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = from_list_array(
        responses["large"].combine_chunks()
    )[0]
    return counts


def _score_block(
    block: pa.Table, counts: list[np.ndarray], n_train_tokens: int, vocab_size: int
) -> pa.Table:
    stream = _decode_token_stream(block)
    automaton = BackoffAutomaton(stream, counts, n_train_tokens, vocab_size)
    offsets = stream.text_offsets()
    base_scores = np.log10(
        unigram_probabilities(automaton.word_counts, n_train_tokens, vocab_size)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(
                (automaton.word_counts > 0)[stream.tokens], offsets
            ),
            "train_tokens": np.full(len(offsets) - 1, n_train_tokens),
            "base_score": segment_sums(base_scores[stream.tokens], offsets),
            "score": segment_sums(automaton.log_probabilities(stream.tokens), offsets),
        }
    )
