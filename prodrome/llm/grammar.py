"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces many
pairs at once; overlaps are resolved in favour of the more frequent pair, as in sequential
replacement. The expansion length of every rule is stored, so any range of ids can be decoded
without decompressing the whole sequence.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from prodrome.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    compress_uint32,
    run_offsets,
    decompress_uint32,
)

_MAGIC = b"RPR1"
_HEADER = "<4s5I"

# A rule costs three integers to store and saves one per occurrence.
_MIN_PAIR_COUNT = 4
# Frequency threshold for the first pass, as a fraction of the sequence length. Later passes lower it.
_INITIAL_THRESHOLD_RATIO = 2**-14
_THRESHOLD_DECAY_FACTOR = 3
# Stop when a pass at the minimum threshold shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and the compressed ``sequence`` that expands to the original token ids.

    Symbols below ``n_terminals`` are token ids. Symbol ``n_terminals + r`` represents the pair
    ``left[r]``, ``right[r]`` and expands to ``lengths[r]`` ids.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        sequence = ids.astype("<u4")
        n_terminals = int(sequence.max(initial=0)) + 1
        rules = np.empty((0, 2), "<u4")
        lengths = np.ones(n_terminals, np.uint32)
        threshold = max(_MIN_PAIR_COUNT, int(len(sequence) * _INITIAL_THRESHOLD_RATIO))
        while len(sequence) > _MIN_PAIR_COUNT:
            n_before = len(sequence)
            sequence, new_rules = _replace_pairs(
                sequence, threshold, first_symbol=len(lengths)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
            )
            if (
                threshold == _MIN_PAIR_COUNT
                and n_before - len(sequence) < _MIN_GAIN * n_before
            ):
                break
            threshold = max(_MIN_PAIR_COUNT, threshold // _THRESHOLD_DECAY_FACTOR)
        return cls(
            n_terminals, rules[:, 0], rules[:, 1], lengths[n_terminals:], sequence
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        ids = np.empty(max(0, stop - start), "<u4")
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal written here is later overwritten by its leftmost token id within the range.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols[nonterminal_idx].astype(np.intp) - self.n_terminals
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + sizes.take(left)])
        return ids

    def to_bytes(self) -> bytes:
        """Serialise the grammar.

        The header is ``RPR1``, then ``n_terminals`` and the byte sizes of the four arrays as little-endian
        32-bit integers. The arrays follow in field order, each encoded with `compress_uint32`.
        """
        sections = [
            compress_uint32(values)
            for values in (self.left, self.right, self.lengths, self.sequence)
        ]
        return b"".join(
            [
                struct.pack(_HEADER, _MAGIC, self.n_terminals, *map(len, sections)),
                *sections,
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, n_terminals, *sizes = struct.unpack_from(_HEADER, data)
        offsets = struct.calcsize(_HEADER) + lengths_to_offsets(sizes)
        if magic != _MAGIC or offsets[-1] != len(data):
            raise ValueError("these bytes are not a whole grammar")
        return cls(
            n_terminals,
            *(
                decompress_uint32(data[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ),
        )


def _replace_pairs(
    sequence: np.ndarray, threshold: int, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules. Mutates ``sequence``."""
    # Read each pair of adjacent 32-bit symbols as one 64-bit integer.
    pairs = np.ndarray(
        len(sequence) - 1, "<u8", sequence, strides=sequence.strides
    ).copy()
    frequent_pairs = _find_frequent_pairs(pairs, threshold)
    ranks = _lookup_pair_ranks(pairs, frequent_pairs)
    positions = _select_replacement_positions(ranks)
    pair_ids = ranks[positions].astype(np.intp) - 1
    meets_min_count = (
        np.bincount(pair_ids, minlength=len(frequent_pairs)) >= _MIN_PAIR_COUNT
    )
    selected_idx = np.flatnonzero(meets_min_count[pair_ids])
    positions = positions[selected_idx]
    sequence[positions] = (
        first_symbol - 1 + np.cumsum(meets_min_count, dtype=np.uint32)
    )[pair_ids[selected_idx]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), frequent_pairs[meets_min_count].view(
        "<u4"
    ).reshape(-1, 2)


def _find_frequent_pairs(pairs: np.ndarray, threshold: int) -> np.ndarray:
    """Return the pairs that occur at least ``threshold`` times, in ascending order of frequency."""
    # Prefilter by hash count: it is an upper bound on the pair count and far cheaper than sorting.
    slots = _hash_to_slots(pairs, max(1, len(pairs) // threshold).bit_length() + 2)
    sorted_pairs = np.sort(
        pairs.compress((np.bincount(slots) >= threshold).take(slots))
    )
    # Drop the first `threshold - 1` entries from each run of equal pairs.
    shifted_pairs = sorted_pairs[threshold - 1 :]
    remaining_pairs = shifted_pairs.compress(
        shifted_pairs == sorted_pairs[: len(shifted_pairs)]
    )
    runs = run_offsets(remaining_pairs)
    return remaining_pairs[runs[:-1]][np.argsort(np.diff(runs), kind="stable")]


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in ``frequent_pairs``, or 0 if it is not found.

    The hash table has one entry per slot. On a collision, the less frequent pair is deferred to a later pass.
    """
    n_bits = len(frequent_pairs).bit_length() + 5
    table = np.zeros(1 << n_bits, np.int32)
    np.maximum.at(
        table,
        _hash_to_slots(frequent_pairs, n_bits),
        np.arange(1, len(frequent_pairs) + 1, dtype=np.int32),
    )
    ranks = table.take(_hash_to_slots(pairs, n_bits))
    ranks *= np.insert(frequent_pairs, 0, 0).take(ranks) == pairs
    return ranks


def _hash_to_slots(pairs: np.ndarray, n_bits: int) -> np.ndarray:
    """Hash each pair to a slot index of ``n_bits`` bits."""
    slots = pairs * GOLDEN_RATIO_64
    slots >>= 64 - n_bits
    return slots.view(np.int64)


def _select_replacement_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of pairs that outrank both overlapping neighbours.

    In a run of identical symbols, only every second pair is a candidate.
    """
    repeat_positions = np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] > 0)) + 1
    runs = run_offsets(repeat_positions - np.arange(len(repeat_positions)))
    position_in_run = np.arange(len(repeat_positions)) - np.repeat(
        runs[:-1], np.diff(runs)
    )
    padded = np.pad(ranks, 1)
    padded[repeat_positions[position_in_run % 2 == 0] + 1] = 0
    return np.flatnonzero((padded[1:-1] > padded[:-2]) & (padded[1:-1] > padded[2:]))
