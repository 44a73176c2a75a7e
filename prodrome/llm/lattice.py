"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from prodrome.llm.arrays import lengths_to_offsets, segment_ids
from prodrome.llm.texts import to_byte_buffer


class PieceTrie:
    """A byte trie of vocabulary pieces. It must contain all 256 single bytes so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("the vocabulary must have a piece for every single byte")
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.n_pieces = len(pieces)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))
        self.piece_at[0] = -1
        self._branches = np.fromiter(transitions, np.int64, len(transitions))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._branches)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given byte, or 0 (the root) if there is no such transition."""
        return self._index.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """A segmentation lattice with a node per position in each word and an edge per matching piece.

    Nodes are ordered by position, then by word in descending order of length. This lets all words be
    processed together, one position per step, with each step reading a contiguous slice of the edges.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(words))
        self._first_node = lengths_to_offsets(
            np.cumsum(np.bincount(lengths)[::-1])[::-1]
        )
        self._last_nodes = self._first_node[lengths] + rank

        word_ids = segment_ids(offsets)
        positions = np.arange(len(data)) - offsets[word_ids]
        from_node, to_node = (
            (self._first_node[positions + step] + rank[word_ids]).astype(np.int32)
            for step in (0, 1)
        )
        has_next_byte = positions + 1 < lengths[word_ids]
        edges = []
        first_pos = np.arange(len(data))
        trie_nodes = np.zeros(len(data), np.int64)
        while len(first_pos):
            last_pos = first_pos + len(edges)
            trie_nodes = trie.step(trie_nodes, data[last_pos])
            pieces = trie.piece_at[trie_nodes]
            match_idx = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    from_node[first_pos[match_idx]],
                    to_node[last_pos[match_idx]],
                    pieces[match_idx],
                )
            )
            active_idx = np.flatnonzero((trie_nodes > 0) & has_next_byte[last_pos])
            first_pos = first_pos[active_idx]
            trie_nodes = trie_nodes[active_idx]
        sources, targets, pieces = map(np.concatenate, zip(*edges))
        # Sorting keys with the edge index packed into the low bits is much faster than a stable argsort.
        order = (
            np.sort(targets.astype(np.int64) << 32 | np.arange(len(targets)))
            & 0xFFFFFFFF
        )
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._first_edge = lengths_to_offsets(np.bincount(targets))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all segmentations.

        The input has shape (pieces, models) and the result has shape (words, models).
        """
        return self._forward(log_probabilities)[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by ``word_counts``."""
        forward = self._forward(log_probabilities)
        edge_flow = np.exp(
            forward[self._sources]
            + log_probabilities[self._pieces]
            - forward[self._targets]
        )
        node_flow = np.zeros(len(forward))
        node_flow[self._last_nodes] = word_counts
        edge_offsets = self._first_edge[self._first_node[1:]]
        for start, stop in zip(edge_offsets[-2::-1], edge_offsets[::-1]):
            edge_flow[start:stop] *= node_flow[self._targets[start:stop]]
            np.add.at(node_flow, self._sources[start:stop], edge_flow[start:stop])
        return np.bincount(self._pieces, edge_flow, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each node's forward log probability over all paths from the start of its word."""
        forward = np.zeros((self._first_node[-1], *log_probabilities.shape[1:]))
        for start, stop in zip(self._first_node[1:], self._first_node[2:]):
            edge_offsets = self._first_edge[start : stop + 1]
            edges = slice(edge_offsets[0], edge_offsets[-1])
            scores = forward.take(
                self._sources[edges], axis=0
            ) + log_probabilities.take(self._pieces[edges], axis=0)
            forward[start:stop] = np.logaddexp.reduceat(
                scores, edge_offsets[:-1] - edge_offsets[0]
            )
        return forward
