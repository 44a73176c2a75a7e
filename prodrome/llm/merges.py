"""Apply BPE merges to words using a priority queue of adjacent symbol pairs.

A word starts as single characters. Every adjacent pair that forms a vocabulary piece is queued by
the piece's score, with ties broken left to right. The best pair is merged and the new pairs it
forms with its neighbours are queued, until the queue is empty.

Short words are merged in vectorised batches, with each word's queue stored as a matrix row. Row scans
would take quadratic time for very long words, so those use a heap. Both paths give the same result.
"""

from __future__ import annotations

import sys
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from prodrome.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from prodrome.llm.texts import TokenizedTexts, to_byte_buffer, from_bytes

# Each word uses the smallest row width that leaves at least one trailing padding cell.
_ROW_WIDTHS = (8, 12, 16, 32, 128)
_MATRIX_CELLS = 2**17
_GAP = -1


def merge_pieces(word: str, costs: dict[str, float]) -> list[str]:
    """Return the word's symbols after applying all merges. ``costs`` maps each piece to its negated score."""
    n_chars, get_cost = len(word), costs.get
    # `ends[start]` is the end of the symbol at `start`, or 0 once it has been merged into the previous symbol.
    ends = list(range(1, n_chars + 1))
    prev_starts = list(range(-1, n_chars))
    heap = [
        (cost, start, start + 1, start + 2)
        for start in range(n_chars - 1)
        if (cost := get_cost(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := get_cost(word[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], start, end))
        if end < n_chars and (cost := get_cost(word[start : ends[end]])) is not None:
            heappush(heap, (cost, start, end, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


class MergeRules:
    """Lookup table of the symbol pairs that merge into a vocabulary piece.

    A character's symbol ID is its code point. Longer pieces get IDs above the Unicode range.
    """

    def __init__(self, costs: dict[str, float]):
        self._costs = costs
        symbol_ids = {
            piece: symbol_id
            for symbol_id, piece in enumerate(costs, sys.maxunicode + 1)
        }
        symbol_ids |= {char: ord(char) for piece in costs for char in piece}
        pair_to_piece = {
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]]: piece
            for piece in costs
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._pairs = np.fromiter(pair_to_piece, np.int64, len(pair_to_piece))
        # The last entry is a sentinel for pairs with no merge rule.
        self._merged = np.array([*map(symbol_ids.get, pair_to_piece.values()), _GAP])
        self._pair_costs = np.array([*map(costs.get, pair_to_piece.values()), np.inf])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._pairs)

    def apply(self, words: pa.LargeBinaryArray) -> TokenizedTexts:
        """Split each UTF-8 word into the same symbols that `merge_pieces` would return."""
        data, byte_offsets = to_byte_buffer(words)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        offsets = np.searchsorted(char_starts, byte_offsets)
        lengths = np.diff(offsets)

        is_symbol_start = np.zeros(len(chars), bool)
        for min_length, width in zip((0, *_ROW_WIDTHS), _ROW_WIDTHS):
            word_ids = np.flatnonzero((min_length <= lengths) & (lengths < width))
            for batch in (
                word_ids[chunk]
                for chunk in bounded_slices(
                    np.full(len(word_ids), width), _MATRIX_CELLS
                )
            ):
                positions = concat_ranges(offsets[batch], lengths[batch])
                is_filled = np.arange(width) < lengths[batch, None]
                rows = np.full(is_filled.shape, _GAP)
                rows[is_filled] = chars[positions]
                is_symbol_start[positions] = self._merge_rows(rows)[is_filled] != _GAP
        for word_id in np.flatnonzero(lengths >= _ROW_WIDTHS[-1]):
            symbol_lengths = list(
                map(len, merge_pieces(words[word_id].as_py().decode(), self._costs))
            )
            is_symbol_start[
                offsets[word_id] + lengths_to_offsets(symbol_lengths)[:-1]
            ] = True

        symbol_offsets = np.append(char_starts[is_symbol_start], len(data))
        return TokenizedTexts.of(
            from_bytes(data, symbol_offsets),
            np.searchsorted(symbol_offsets, byte_offsets),
        )

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Apply all merges to every row. Each merge overwrites the left symbol and sets the right one to `_GAP`."""
        symbols = rows.flatten()
        cells = np.arange(rows.size)
        width = rows.shape[1]
        prev_cell = np.roll(cells, 1)
        next_cell = np.roll(cells, -1)
        costs = np.full(rows.size, np.inf)
        merged = np.empty_like(symbols)

        def update_candidates(left: np.ndarray) -> None:
            pair_indices = self._index.get_indexer(
                symbols[left] << 32 | symbols[next_cell[left]]
            )
            costs[left], merged[left] = (
                self._pair_costs[pair_indices],
                self._merged[pair_indices],
            )

        update_candidates(np.flatnonzero(symbols != _GAP))
        active_rows = np.arange(len(rows))
        while len(active_rows):
            best_cells = active_rows * width + costs.reshape(rows.shape).take(
                active_rows, axis=0
            ).argmin(axis=1)
            has_pair = costs[best_cells] < np.inf
            active_rows, left = active_rows[has_pair], best_cells[has_pair]
            right = next_cell[left]
            symbols[left], symbols[right], costs[right] = merged[left], _GAP, np.inf
            next_cell[left] = next_cell[right]
            prev_cell[next_cell[left]] = left
            update_candidates(np.concatenate([prev_cell[left], left]))
        return symbols.reshape(rows.shape)
