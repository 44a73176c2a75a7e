"""Exact Hamming-distance self-join of 64-bit values using tiled comparison.

The difference between two values' population counts is a lower bound on their Hamming distance.
Values are therefore tiled by population count, tile pairs whose counts differ by more than the
radius are pruned, and the remaining pairs are compared exhaustively with XOR and popcount.

A single popcount prunes only two thirds of the pairs. For larger inputs the 64 bits are split into
more parts, whose popcount differences sum to a tighter bound. This keeps the tile size roughly
constant, while the candidate tiles per tile grow only quadratically with the number of parts. The
result does not depend on the number of parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.operators.joins import Lookup
from prodrome.storage import materialize

_MAX_PARTS = 16
_COMPARISONS_PER_STEP = 2**16


def find_hamming_links(values: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that connect values within the Hamming radius.

    ``values`` must be a materialized DataFrame of distinct longs in a ``value`` column. Matching pairs
    are reduced to a spanning forest, which preserves the connected components while keeping the edge
    count low in dense clusters.
    """
    widths = _part_widths(values.count(), tile_size)
    # A cell key has one digit per part's popcount. Pad the base so that offsets cannot carry between digits.
    base = max(widths) + radius + 1
    cell_offsets = sorted(
        {
            offset
            for offset in _neighbour_cell_offsets(len(widths), radius, base)
            if offset >= 0
        }
    )

    keyed = values.select("value", _grid_cell_key(widths, base).alias("cell"))
    tile_counts = Lookup.build(
        keyed.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("n_tiles")),
        ["cell"],
    )
    by_tile = tile_counts.attach(keyed).groupBy(
        "cell", F.pmod(F.xxhash64("value"), F.col("n_tiles")).alias("tile_no")
    )
    tiles = materialize(by_tile.agg(F.collect_list("value").alias("hosts")), "tiles")

    # Pair each tile with itself, later tiles in its cell, and all tiles in neighbouring cells with a higher key.
    neighbour_cells = tiles.withColumn("step", F.explode(F.lit(cell_offsets))).select(
        (F.col("cell") + F.col("step")).alias("cell"),
        F.when(F.col("step") == 0, F.col("tile_no")).otherwise(0).alias("first_tile"),
        F.col("hosts").alias("guests"),
    )
    probes = tile_counts.attach(neighbour_cells).select(
        "cell",
        F.explode(F.sequence("first_tile", F.col("n_tiles") - 1)).alias("tile_no"),
        "guests",
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = (
                map(lambda tile: tile.values.to_numpy(), pair)
                for pair in zip(*batch.columns)
            )
            matches = [
                pairs
                for left, right in tile_pairs
                for pairs in _find_pairs_within_radius(left, right, radius)
            ]
            if matches:
                yield pa.record_batch(
                    _spanning_forest(np.concatenate(matches)), names=["node", "root"]
                )

    candidates = probes.join(tiles.hint("shuffle_hash"), ["cell", "tile_no"])
    return candidates.select("guests", "hosts").mapInArrow(
        compare_tiles, "node long, root long"
    )


def _part_widths(n_values: int, tile_size: int) -> list[int]:
    """Return the bit widths of the fewest parts for which a typical random value's cell fits in one tile."""
    for n_parts in range(1, _MAX_PARTS + 1):
        widths = [len(part) for part in np.array_split(range(64), n_parts)]
        if (
            n_values
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
            <= tile_size
        ):
            break
    return widths


def _grid_cell_key(widths: list[int], base: int) -> Column:
    cell, bit_offset = F.lit(0).cast("long"), 0
    for width in widths:
        cell = cell * base + F.bit_count(
            F.shiftrightunsigned(F.shiftleft("value", bit_offset), 64 - width)
        )
        bit_offset += width
    return cell


def _neighbour_cell_offsets(n_digits: int, radius: int, base: int) -> Iterator[int]:
    """Yield the cell key offsets whose signed digits have an L1 norm of at most ``radius``."""
    if n_digits == 0:
        yield 0
        return
    for digit in range(-radius, radius + 1):
        yield from (
            digit + base * rest
            for rest in _neighbour_cell_offsets(n_digits - 1, radius - abs(digit), base)
        )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs of unequal values within ``radius`` from two tiles, comparing in chunks that fit the CPU cache."""
    n_rows = max(1, _COMPARISONS_PER_STEP // len(right))
    for start in range(0, len(left), n_rows):
        distances = np.bitwise_count(
            (left[start : start + n_rows, None] ^ right).view(np.uint64)
        )
        match_idx = np.flatnonzero(distances <= radius)
        if len(match_idx):
            rows, columns = np.divmod(
                match_idx[distances.flat[match_idx] > 0], len(right)
            )
            yield np.column_stack([left[start + rows], right[columns]])


def _spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Return the non-root values and their roots, where a root is the minimum of its connected component."""
    values, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(values))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = roots != np.arange(len(values))
    return [values[is_non_root], values[roots[is_non_root]]]
