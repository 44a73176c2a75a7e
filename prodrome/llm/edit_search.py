"""Search texts for word sequences within an edit distance, using CGK embedding and bit sampling.

At each step, the CGK walk (Chakraborty, Goldenberg and Koucký, 2016) emits the current word and
advances by a random bit that depends on the step and the word. Two walks misaligned by an edit tend
to resynchronise, so a small edit distance maps to a small Hamming distance. A few sampled positions
of the embedding form a hash key, and any text window that shares a key with an item is then
verified exactly. Walks and samples are added until the target recall is met.

Words are encoded as integer IDs, with 0 reserved for words that appear in no item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from prodrome.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    distinct,
    combine_hashes,
    concat_ranges,
)

_SAMPLES_PER_WALK = 8
_POSITIONS_PER_SAMPLE = 3
_MAX_WALKS = 256
# Batch size, in words, for processing windows or items.
_WORDS_PER_BATCH = 2**18


def cgk_embedding(windows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return CGK embeddings with shape (steps, walks, windows). ``seeds`` has shape (steps, walks)."""
    padded = np.pad(windows, ((0, 0), (0, len(seeds)))).astype(np.uint32)
    cursors = np.tile(np.arange(len(windows)) * padded.shape[1], (seeds.shape[1], 1))
    embeddings = np.empty((len(seeds), *cursors.shape), np.uint32)
    for step, multipliers in enumerate(seeds):
        embeddings[step] = padded.take(cursors)
        cursors += ((embeddings[step] + 1) * multipliers[:, None]) >> 31
    return embeddings


def infix_distances(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the minimum Levenshtein distance between each item and any span of the corresponding region."""
    insertion_costs = np.arange(regions.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(items), len(insertion_costs)), np.int32)
    for word in items.T:
        substitution_costs = costs[:, :-1] + (regions != word[:, None])
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
    return costs.min(axis=1)


@dataclass(frozen=True)
class EditIndex:
    """An LSH index over items with the same word count. Each row of ``items`` is one item."""

    items: np.ndarray
    max_edits: int
    n_walks: int

    @classmethod
    def for_recall(
        cls, items: np.ndarray, max_edits: int, target_recall: float
    ) -> EditIndex:
        """Build an index, doubling the walks until it meets the target recall on items with ``max_edits`` random edits.

        The sample is sized so that the target recall would allow ten misses, but at most three are accepted.
        """
        rng = np.random.default_rng(0)
        originals = items[
            rng.integers(len(items), size=round(10 / (1 - target_recall)))
        ]
        edited = np.array(
            [_apply_random_edits(item, max_edits, rng) for item in originals]
        )
        index = cls(items, max_edits, 1)
        while index.n_walks <= _MAX_WALKS:
            missed = ~(index._keys(originals) == index._keys(edited)).any(axis=1)
            if missed.sum() <= 3:
                return index
            originals, edited, index = (
                originals[missed],
                edited[missed],
                cls(items, max_edits, 2 * index.n_walks),
            )
        raise ValueError(
            f"{_MAX_WALKS} walks do not find items of {items.shape[1]} words; allow fewer edits"
        )

    def search(
        self, words: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matches for the windows at ``starts`` as rows of (window index, item index, edit distance).

        ``bounds`` has one row per window, with the start and end offsets of its text in ``words``.
        """
        length = self.items.shape[1]
        margin = 2 * self.max_edits
        for batch in bounded_slices(
            np.full(len(starts), length * self.n_walks), _WORDS_PER_BATCH
        ):
            for window_indices, item_indices in self._candidates(
                _extract_windows(words, starts[batch], length, bounds[batch])
            ):
                window_indices += batch.start
                regions = _extract_windows(
                    words,
                    starts[window_indices] - margin,
                    length + 2 * margin,
                    bounds[window_indices],
                )
                distances = infix_distances(self.items[item_indices], regions)
                yield np.column_stack([window_indices, item_indices, distances])[
                    distances <= self.max_edits
                ]

    def _candidates(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (window, item) index pairs that share a hash key, in batches of bounded size."""
        item_keys, key_to_item = self._table
        keys = self._keys(windows)
        bucket_starts = np.searchsorted(item_keys, keys)
        bucket_sizes = np.searchsorted(item_keys, keys, "right") - bucket_starts
        for batch in bounded_slices(bucket_sizes.sum(axis=1), _WORDS_PER_BATCH // 4):
            window_indices = np.repeat(
                np.arange(batch.start, batch.stop), bucket_sizes[batch].sum(axis=1)
            )
            item_indices = key_to_item[
                concat_ranges(bucket_starts[batch].ravel(), bucket_sizes[batch].ravel())
            ]
            yield np.divmod(
                distinct(window_indices * len(self.items) + item_indices),
                len(self.items),
            )

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hash keys of all items, and the item index for each key."""
        keys = self._keys(self.items)
        order = np.argsort(keys, axis=None)
        return keys.ravel()[order], (order // keys.shape[1]).astype(np.int32)

    @cached_property
    def _random_choices(self) -> tuple[np.ndarray, np.ndarray]:
        """The walk seeds, and the sampled positions with shape (walks, samples, positions).

        Each walk is seeded independently of ``n_walks``. A walk advances every other step on average,
        so covering a window takes two steps per word.
        """
        n_steps = 2 * self.items.shape[1]
        rngs = [np.random.default_rng([n_steps, walk]) for walk in range(self.n_walks)]
        seeds = np.column_stack(
            [rng.integers(2**32, size=n_steps, dtype=np.uint32) | 1 for rng in rngs]
        )
        positions = [
            rng.integers(n_steps, size=(_SAMPLES_PER_WALK, _POSITIONS_PER_SAMPLE))
            for rng in rngs
        ]
        return seeds, np.array(positions)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Return keys with shape (windows, hash tables), hashing each table's index with its sampled words."""
        seeds, positions = self._random_choices
        walk_indices = np.repeat(np.arange(self.n_walks), _SAMPLES_PER_WALK)
        keys = np.empty((len(windows), len(walk_indices)), np.uint32)
        for batch in bounded_slices(
            np.full(len(windows), windows.shape[1] * self.n_walks), 4 * _WORDS_PER_BATCH
        ):
            embeddings = cgk_embedding(windows[batch], seeds)
            hashes = (
                np.arange(len(walk_indices), dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
            )
            for steps in positions.reshape(len(walk_indices), -1).T:
                hashes = combine_hashes(hashes, embeddings[steps, walk_indices])
            keys[batch] = hashes.T >> 32
        return keys


def _extract_windows(
    words: np.ndarray, starts: np.ndarray, length: int, bounds: np.ndarray
) -> np.ndarray:
    """Extract ``length`` words from each start, zero-padding positions outside the text's bounds."""
    positions = starts[:, None] + np.arange(length)
    return np.where(
        (positions >= bounds[:, :1]) & (positions < bounds[:, 1:]),
        words.take(positions, mode="clip"),
        0,
    )


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy with random substitutions, insertions and deletions, padded or truncated to the original length."""
    words = item.tolist()
    for edit_type, relative_position in zip(
        rng.integers(3, size=n_edits).tolist(), rng.random(n_edits).tolist()
    ):
        position = int(relative_position * len(words))
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        words[position : position + n_removed] = [0] * n_added
    return (words + [0] * n_edits)[: len(item)]
