"""Arrow batches as NumPy arrays, for the few steps that need matrix products inside a task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Rows, or ids, with equally many links; those links, a line for each; and what is at their other ends.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def register_pickle_by_value(module_name: str) -> None:
    """Ship a module's functions with the tasks that use them, so that executors need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """All rows in order, with each batch cut into equal parts of at most ``max_rows``."""
    for batch in batches:
        bounds = np.linspace(
            0, batch.num_rows, -(-batch.num_rows // max_rows) + 1
        ).astype(int)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """All rows in order, with each batch halved until a part has at most ``max_bytes`` or is one row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            yield from split_batches_by_bytes(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]], max_bytes
            )
        elif batch.num_rows:
            yield batch


class SparseBinaryMatrix:
    """Lists of ids as a sparse 0/1 matrix with a row per list. A product costs only the ids that are there.

    The other operand is a matrix, or a stack of them along leading axes.
    """

    def __init__(self, lists: pa.ListArray, n_ids: int):
        self.n_ids = n_ids
        self.ids = lists.flatten().to_numpy()
        self.lengths = lists.value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(lists)), self.lengths)
        self._known_blocks: dict[str, list[Block]] = {}

    def of_id(self, per_id: np.ndarray) -> np.ndarray:
        """For each link, the values of its id."""
        return per_id.take(self.ids, axis=-2)

    def of_row(self, per_row: np.ndarray) -> np.ndarray:
        """For each link, the values of its row."""
        return per_row.take(self.rows, axis=-2)

    def sum_by_row(self, per_link: np.ndarray) -> np.ndarray:
        return _sum_segments(per_link, self.lengths)

    def sum_by_id(self, per_link: np.ndarray) -> np.ndarray:
        return _sum_segments(
            per_link.take(self._id_order(), axis=-2),
            np.bincount(self.ids, minlength=self.n_ids),
        )

    def times(
        self, per_id: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """The matrix product. ``weights``, a column of one value per link, stand in for the ones."""
        return _sum_blocks(self._blocks("rows"), len(self.lengths), per_id, weights)

    def transposed_times(
        self, per_row: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return _sum_blocks(self._blocks("ids"), self.n_ids, per_row, weights)

    def dots(self, per_row: np.ndarray, per_id: np.ndarray) -> np.ndarray:
        """For each link, the dot product of the values of its row and of its id, as a column."""
        products = np.empty((*per_row.shape[:-2], len(self.ids), 1))
        for rows, links, ids in self._blocks("rows"):
            products[..., links, :] = (
                per_id.take(ids, axis=-2) @ per_row[..., rows, :, None]
            )
        return products

    def _id_order(self) -> np.ndarray:
        # NumPy sorts short integers in linear time.
        return np.argsort(
            self.ids.astype(np.min_scalar_type(self.n_ids)), kind="stable"
        )

    def _blocks(self, of: str) -> list[Block]:
        if of not in self._known_blocks:
            self._known_blocks[of] = (
                _blocks(self.lengths, np.arange(len(self.ids)), self.ids)
                if of == "rows"
                else _blocks(
                    np.bincount(self.ids, minlength=self.n_ids),
                    self._id_order(),
                    self.rows,
                )
            )
        return self._known_blocks[of]


def _blocks(
    lengths: np.ndarray, links: np.ndarray, far_ends: np.ndarray
) -> list[Block]:
    """Runs of links, with those of equal length as one rectangle, which NumPy adds up far faster than single runs."""
    starts, blocks = np.cumsum(lengths) - lengths, []
    for length in np.unique(lengths[lengths > 0]):
        owners = np.flatnonzero(lengths == length)
        own_links = links[starts[owners, None] + np.arange(length)]
        blocks.append((owners, own_links, far_ends[own_links]))
    return blocks


def _sum_blocks(
    blocks: list[Block], n_sums: int, values: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    if weights is not None:
        values, sums = np.ascontiguousarray(values), np.zeros(
            (*values.shape[:-2], n_sums, values.shape[-1])
        )
        for owners, links, far_ends in blocks:
            sums[..., owners, None, :] = weights.take(links, axis=-2).mT @ values.take(
                far_ends, axis=-2
            )
        return sums
    # With the stack's axes last, all values of a link lie side by side in memory.
    values = np.ascontiguousarray(np.moveaxis(values, -2, 0))
    sums = np.zeros((n_sums, *values.shape[1:]))
    for owners, _, far_ends in blocks:
        sums[owners] = np.add.reduce(values.take(far_ends.T, axis=0))
    return np.moveaxis(sums, 0, -2)


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-2], len(lengths), values.shape[-1]))
    sums[..., lengths > 0, :] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[lengths > 0], axis=-2
    )
    return sums


def to_dense_matrix(lists: pa.ListArray) -> np.ndarray:
    """One or more equally long lists of numbers as a matrix with one row per list."""
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of logits as the logarithms of probabilities that sum to 1."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


register_pickle_by_value(__name__)
