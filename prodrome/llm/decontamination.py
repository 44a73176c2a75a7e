"""Detect documents that contain an exact or approximate match of a benchmark item.

A document matches an item of ``m`` words if it has a span within ``floor(max_edit_rate * m)`` word
insertions, deletions and substitutions of the item. Case, punctuation and whitespace are ignored,
and in scripts without spaces each character is a word. Every reported match is verified exactly.
Exact matches are always found, and approximate matches with at least the target recall.

CGK walks diverge over long spans, so long items are indexed as evenly sized chunks. If an item matches
within the edit rate, so does at least one chunk, and the full item is then verified around that chunk.

The benchmark is sent to the executors in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from prodrome.llm.documents import temp_column_name
from prodrome.llm.edit_search import EditIndex, infix_distances
from prodrome.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    normalize_texts,
    apply_text_udf,
    hash_texts,
    sanitized_text,
)
from prodrome.storage import materialize

_MATCHES_SCHEMA = "array<struct<edits: long, item_id: long>>"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_LONGEST_WINDOW = 62


@dataclass(frozen=True)
class MatchSettings:
    """Matching options. ``block_bytes`` limits the text per index; larger benchmarks are searched block by block."""

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate < 0.5 and 0 < self.target_recall < 1):
            raise ValueError(
                "max_edit_rate must be from 0 to below 0.5, and target_recall between 0 and 1"
            )


class BenchmarkBlock:
    """A block of benchmark items, split into chunks of at most one window, with an `EditIndex` per chunk length."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, settings: MatchSettings):
        words = _words(texts)
        self._item_ids = item_ids
        self._max_edit_rate = settings.max_edit_rate
        self._word_hashes = hash_texts(words.vocabulary)
        self._numbers = words.ids + 1
        self._item_offsets = words.offsets

        item_lengths = np.diff(words.offsets)
        n_chunks = -(-item_lengths // _LONGEST_WINDOW)
        chunk_to_item = segment_ids(lengths_to_offsets(n_chunks))
        chunk_no = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = np.append(
            words.offsets[chunk_to_item]
            + item_lengths[chunk_to_item] * chunk_no // n_chunks[chunk_to_item],
            len(words.ids),
        )
        chunk_lengths = np.diff(chunk_offsets)
        self._indexes: list[tuple[np.ndarray, EditIndex]] = []
        for length in distinct(chunk_lengths).tolist():
            chunk_indices = np.flatnonzero(chunk_lengths == length)
            chunks = self._numbers[
                chunk_offsets[chunk_indices, None] + np.arange(length)
            ]
            index = EditIndex.for_recall(
                chunks, self._max_edits(length), settings.target_recall
            )
            self._indexes.append((chunk_to_item[chunk_indices], index))

        # For each bigram, build a bitmask of the lengths of the chunks that contain it.
        bigram_starts = np.setdiff1d(np.arange(len(words.ids)), chunk_offsets - 1)
        self._pairs, bigram_ids = np.unique(
            _bigram_keys_at(self._numbers, bigram_starts), return_inverse=True
        )
        self._lengths_with_pair = np.zeros(len(self._pairs), np.int64)
        np.bitwise_or.at(
            self._lengths_with_pair,
            bigram_ids,
            1 << np.repeat(chunk_lengths, chunk_lengths)[bigram_starts],
        )

    @cached_property
    def _lookups(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(self._word_hashes), pd.Index(self._pairs)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching items for each text, with their minimum edit distances."""
        words = _words(texts)
        word_ids = (self._lookups[0].get_indexer(hash_texts(words.vocabulary)) + 1)[
            words.ids
        ]
        candidates = _merged(
            np.concatenate(
                [
                    np.empty((0, 5), np.int64),
                    *self._part_matches(word_ids, words.offsets),
                ]
            )
        )
        text_indices, item_indices, edits, first_starts, last_starts = candidates.T
        item_lengths = np.diff(self._item_offsets)[item_indices]
        for row in np.flatnonzero(item_lengths > _LONGEST_WINDOW):
            region_bounds = [
                first_starts[row] - 2 * item_lengths[row],
                last_starts[row] + 2 * item_lengths[row],
            ]
            region = word_ids[
                slice(
                    *np.clip(
                        region_bounds,
                        *words.offsets[text_indices[row] : text_indices[row] + 2],
                    )
                )
            ]
            item = self._numbers[
                slice(*self._item_offsets[item_indices[row] : item_indices[row] + 2])
            ]
            edits[row] = infix_distances(item[None], region[None])[0]
        is_match = edits <= self._max_edits(item_lengths)
        matches = to_struct_array(
            edits=edits[is_match], item_id=self._item_ids.take(item_indices[is_match])
        )
        return to_list_array(
            matches, np.searchsorted(text_indices[is_match], np.arange(len(texts) + 1))
        )

    def _part_matches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield chunk matches as rows of (text index, item index, edit distance, first start, last start)."""
        positions = np.flatnonzero((word_ids[:-1] > 0) & (word_ids[1:] > 0))
        bigram_ids = self._lookups[1].get_indexer(_bigram_keys_at(word_ids, positions))
        positions = positions[bigram_ids >= 0]
        length_masks = self._lengths_with_pair[bigram_ids[bigram_ids >= 0]]
        for chunk_to_item, index in self._indexes:
            bigram_positions = positions.compress(
                length_masks & (1 << index.items.shape[1]) != 0
            )
            starts, text_indices = _find_candidate_windows(
                bigram_positions, offsets, index
            )
            bounds = np.column_stack([offsets[text_indices], offsets[text_indices + 1]])
            for window_indices, chunk_indices, edits in (
                hits.T for hits in index.search(word_ids, starts, bounds)
            ):
                yield _merged(
                    np.column_stack(
                        [
                            text_indices[window_indices],
                            chunk_to_item[chunk_indices],
                            edits,
                            *[starts[window_indices]] * 2,
                        ]
                    )
                )

    def _max_edits(self, length: int | np.ndarray) -> np.ndarray:
        return np.int64(self._max_edit_rate * length)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of ``(edits, item_id)``, sorted by edit distance.

    The benchmark must have ``item_id`` and ``text``. Its rows are deduplicated, and items with no words
    never match. Null or empty documents are never flagged, and an empty benchmark flags nothing.
    """
    matches_col = temp_column_name()
    annotated = _with_matches(documents, matches_col, benchmark, settings)
    return annotated.withColumns(
        {"contaminated": F.size(matches_col) > 0, "matches": F.sort_array(matches_col)}
    ).drop(matches_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, leaving the rest unchanged."""
    matches_col = temp_column_name()
    return (
        _with_matches(documents, matches_col, benchmark, settings)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    documents: DataFrame,
    matches_col: str,
    benchmark: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Add matches in one pass per block, materializing between passes so no task needs more than one block."""
    match_exprs = (
        apply_text_udf(documents.sparkSession, block.matches, _MATCHES_SCHEMA)
        for block in _blocks(benchmark, settings)
    )
    annotated = documents.withColumn(matches_col, next(match_exprs))
    for match_expr in match_exprs:
        annotated = materialize(annotated, "searched").withColumn(
            matches_col, F.concat(matches_col, match_expr)
        )
    return annotated


def _blocks(benchmark: DataFrame, settings: MatchSettings) -> Iterator[BenchmarkBlock]:
    """Hash-partition the benchmark into blocks, deriving the block count from its total text size."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // settings.block_bytes + 1
    for block_no in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_no
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        yield BenchmarkBlock(
            block["item_id"].combine_chunks(), block["text"].combine_chunks(), settings
        )


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(
        pc.replace_substring_regex(normalize_texts(texts), _UNSPACED_SCRIPTS, r" \1 "),
        NOT_ALPHANUMERIC,
    )


def _bigram_keys_at(word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1]


def _find_candidate_windows(
    bigram_positions: np.ndarray, offsets: np.ndarray, index: EditIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each window that passes the bigram count filter.

    Each edit breaks at most two of an item's bigrams, which gives a lower bound on the known bigrams
    in a matching window. Windows below that bound can be pruned without losing recall.
    """
    n_bigrams = index.items.shape[1] - 1
    min_bigrams = n_bigrams - 2 * index.max_edits
    if min_bigrams > 0:
        last_positions = bigram_positions[min_bigrams - 1 :]
        n_starts = bigram_positions[: len(last_positions)] - last_positions + n_bigrams
        dense_spans = np.flatnonzero(n_starts > 0)
        starts = distinct(
            np.maximum(
                concat_ranges(
                    last_positions[dense_spans] - n_bigrams + 1, n_starts[dense_spans]
                ),
                0,
            )
        )
    else:
        starts = np.arange(offsets[-1])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(starts + n_bigrams, offsets[text_indices + 1] - 1)
    is_candidate = (
        np.searchsorted(bigram_positions, ends)
        - np.searchsorted(bigram_positions, starts)
        >= min_bigrams
    )
    return starts[is_candidate], text_indices[is_candidate]


def _merged(matches: np.ndarray) -> np.ndarray:
    """Group and sort chunk matches by (text, item), keeping the minimum edit distance and the first and last start."""
    sorted_matches = matches[np.lexsort([matches[:, 1], matches[:, 0]])]
    group_starts = run_offsets(sorted_matches[:, 0] << 32 | sorted_matches[:, 1])[:-1]
    return np.column_stack(
        [
            np.minimum.reduceat(sorted_matches[:, :-1], group_starts),
            np.maximum.reduceat(sorted_matches[:, -1], group_starts),
        ]
    )
