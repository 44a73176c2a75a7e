"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history observed in training is a state. Each observed n-gram is an arc from its history,
weighted by its log probability. Any other word first follows the failure arc, which drops the oldest
word of the history and adds the backoff weight. The root (the empty history) has an arc for every word.

The model interpolates each history ``h`` with its backoff history ``h'``:

    P(w | h) = (c(h w) + a(h) P(w | h')) / (c(h) + a(h))

The prior weight ``a(h)`` grows as a power of ``c(h)``, like the number of distinct words that follow
a history. This approximates Witten-Bell smoothing using only raw counts, so the successors of a
frequent word never have to be aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from prodrome.llm.arrays import ngram_hashes

BOUNDARY_TOKEN = 0
SMOOTHING_PSEUDOCOUNT = 0.1
PRIOR_SCALE, PRIOR_POWER = 16.0, 0.7

_ROOT = 0
_TOKENS_PER_LANE = 64


@dataclass(frozen=True)
class TokenStream:
    """Concatenated texts, encoded as indices into ``word_hashes``.

    `BOUNDARY_TOKEN` starts the stream and ends each text, so it is also the history of each text's first word.
    """

    tokens: np.ndarray
    word_hashes: np.ndarray

    def text_offsets(self) -> np.ndarray:
        return np.flatnonzero(self.tokens == BOUNDARY_TOKEN) + 1

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's last token position and hash. N-grams never extend into the previous text."""
        offsets = self.text_offsets()
        positions = np.arange(1, len(self.tokens))
        positions = positions[
            positions - np.repeat(offsets[:-1], np.diff(offsets)) >= n - 2
        ]
        return (
            positions,
            ngram_hashes(self.word_hashes[self.tokens], n)[positions - n + 1],
        )


def unigram_probabilities(
    counts: np.ndarray, n_tokens: int, n_types: int
) -> np.ndarray:
    """Compute unigram probabilities with additive smoothing, treating all unknown words as one extra type."""
    return (counts + SMOOTHING_PSEUDOCOUNT) / (
        n_tokens + SMOOTHING_PSEUDOCOUNT * (n_types + 1)
    )


class BackoffAutomaton:
    """The model states and arcs reachable by a single token stream. Weights are base-10 logarithms.

    ``counts[n - 1]`` holds the training count of each distinct n-gram in the stream, ordered by hash.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        n_tokens: int,
        n_types: int,
    ):
        self.order = len(counts)
        self._n_labels = len(stream.word_hashes)
        # Node 0 is the root. Every other node is an n-gram, which defines an arc and, below the highest order, a state.
        state_counts = np.zeros(1)
        probabilities = np.ones(1)
        backoff_states = np.zeros(1, np.int32)
        arcs, targets = [], []
        node_at = np.full(len(stream.tokens), _ROOT, np.int32)
        for n, ngram_counts in enumerate(counts, 1):
            is_node = ngram_counts > 0 if n > 1 else np.ones(len(ngram_counts), bool)
            next_node_at, node_positions = _assign_ngram_nodes(
                stream, n, is_node, first_node=len(state_counts)
            )
            history = node_at[node_positions - 1]
            suffix = node_at[node_positions]
            label = stream.tokens[node_positions]
            if n == 1:
                next_node_at[0] = next_node_at[-1]
                self._start = next_node_at[0] if self.order > 1 else _ROOT
                self.word_counts = ngram_counts[np.argsort(label)]
                ngram_probabilities = unigram_probabilities(
                    ngram_counts, n_tokens, n_types
                )
            else:
                prior = _prior_weight(state_counts)[history]
                ngram_probabilities = (
                    ngram_counts[is_node] + prior * probabilities[suffix]
                ) / (state_counts[history] + prior)
            arcs.append(history.astype(np.int64) * self._n_labels + label)
            targets.append(
                np.where(
                    label == BOUNDARY_TOKEN,
                    self._start,
                    next_node_at[node_positions] if n < self.order else suffix,
                )
            )
            probabilities = np.concatenate([probabilities, ngram_probabilities])
            if n < self.order:
                state_counts = np.concatenate([state_counts, ngram_counts[is_node]])
                backoff_states = np.concatenate([backoff_states, suffix])
            node_at = next_node_at
        self._arcs = pd.Index(np.concatenate(arcs))
        self._targets = np.concatenate(targets)
        self._weights = np.log10(probabilities[1:])
        self._failures = backoff_states
        self._failure_weights = -np.log10(
            1 + state_counts / _prior_weight(state_counts)
        )

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over a stream and return the log probability (path weight) of each token.

        The stream is split into vectorised lanes. A state depends on at most the last ``order - 1``
        tokens, so warming up a lane on those tokens reproduces the final state of the previous lane.
        """
        n_warmup = self.order - 1
        n_lanes = -(-len(tokens) // _TOKENS_PER_LANE)
        padded = np.pad(
            tokens,
            (n_warmup, n_lanes * _TOKENS_PER_LANE - len(tokens)),
            constant_values=BOUNDARY_TOKEN,
        )
        states = np.full(n_lanes, self._start, np.int64)
        weights = np.zeros((n_warmup + _TOKENS_PER_LANE, n_lanes))
        for step, step_weights in enumerate(weights):
            labels = padded[step::_TOKENS_PER_LANE]
            pending_lanes = np.arange(n_lanes)
            while len(pending_lanes):
                arcs = self._arcs.get_indexer(
                    states[pending_lanes] * self._n_labels + labels[pending_lanes]
                )
                matched_lanes, arcs, pending_lanes = (
                    pending_lanes[arcs >= 0],
                    arcs[arcs >= 0],
                    pending_lanes[arcs < 0],
                )
                step_weights[matched_lanes] += self._weights[arcs]
                states[matched_lanes] = self._targets[arcs]
                step_weights[pending_lanes] += self._failure_weights[
                    states[pending_lanes]
                ]
                states[pending_lanes] = self._failures[states[pending_lanes]]
        return weights[n_warmup:].T.ravel()[: len(tokens)]


def _prior_weight(counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * np.maximum(counts, 1) ** PRIOR_POWER


def _assign_ngram_nodes(
    stream: TokenStream, n: int, is_node: np.ndarray, first_node: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ID of the n-gram ending at each position (-1 if none), and one end position per node."""
    positions, hashes = stream.ngrams(n)
    ranks = np.unique(hashes, return_inverse=True)[1]
    node_at = np.full(len(stream.tokens), -1, np.int32)
    node_at[positions] = np.where(is_node, first_node - 1 + np.cumsum(is_node), -1)[
        ranks
    ]
    ngram_positions = np.empty(len(is_node), np.int64)
    ngram_positions[ranks] = positions
    return node_at, ngram_positions[is_node]
