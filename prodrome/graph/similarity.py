"""Patient similarity graph: each patient's nearest neighbours by Jaccard similarity of history codes.

An all-pairs comparison is quadratic. Instead, patients are sorted by the hashes of their codes, as
in an LSH forest (Bawa et al., 2005), so that similar sets are close together, and are compared in
blocks. Range partitioning spreads even a very large group of identical sets across tasks.

Two exact steps support the approximate search. Quality is measured against the exact neighbours of
a sample of probe patients, and the search repeats with new hashes until it meets the target or runs
out of passes. Patients with too few neighbours are then backfilled by joining on shared codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodrome.batches import (
    SparseBinaryMatrix,
    register_pickle_by_value,
    split_batches_by_rows,
)
from prodrome.errors import ConvergenceError
from prodrome.functions.wide import string_array
from prodrome.operators.joins import Lookup
from prodrome.storage import materialize

_PAIR_SCHEMA = "eid string, neighbour_eid string, jaccard double"
_STANDARD_ERRORS = 2
_SORTS_PER_PASS = 4
_MAX_BLOCK_SIZE = 2048


def similar_patients(
    histories: DataFrame,
    n_codes: int,
    n_neighbours: int = 10,
    quality: float = 0.9,
    block_size: int = 512,
    max_passes: int = 32,
    n_probes: int = 400,
) -> DataFrame:
    """Return up to ``n_neighbours`` rows of ``(eid, neighbour_eid, jaccard)`` per ``(eid, code_ids)`` row.

    Every Jaccard index is exact and positive. A patient has fewer neighbours only if too few other
    patients share a code. ``quality`` is the target fraction of the optimal total similarity. It is
    estimated on ``n_probes`` patients sampled by hash, and the estimate must exceed the target by
    two standard errors. Raises `ConvergenceError` if the target is not met within ``max_passes``.
    """
    patients = materialize(histories.select("eid", "code_ids"), "histories").filter(
        F.size("code_ids") > 0
    )
    probes = patients.orderBy(F.xxhash64("eid"), "eid").limit(n_probes).toArrow()
    is_probe = F.array_contains(string_array(probes["eid"].to_pylist()), F.col("eid"))
    exact_totals = _sum_similarity_by_patient(
        _select_top_neighbours(
            _find_exact_probe_neighbours(patients, probes, n_codes, n_neighbours),
            n_neighbours,
        )
    )

    neighbours, lower_bound = None, 0.0
    for pass_no in range(max_passes):
        sort_ids = range(pass_no * _SORTS_PER_PASS, (pass_no + 1) * _SORTS_PER_PASS)
        candidates = _search_sorted_blocks(
            patients,
            sort_ids,
            min(block_size << pass_no, _MAX_BLOCK_SIZE),
            n_codes,
            n_neighbours,
        )
        neighbours = materialize(
            _select_top_neighbours(
                (
                    candidates
                    if neighbours is None
                    else candidates.union(_pairs(neighbours))
                ),
                n_neighbours,
            ),
            "neighbours",
        )
        lower_bound = _quality_lower_bound(
            _sum_similarity_by_patient(neighbours.filter(is_probe)), exact_totals
        )
        if lower_bound >= quality:
            return _backfill_neighbours(neighbours, patients, n_neighbours)
    raise ConvergenceError(
        f"{max_passes} passes assure only {lower_bound:.2f} of the best similarity, not {quality}"
    )


def _quality_lower_bound(
    approx_totals: dict[str, float], exact_totals: dict[str, float]
) -> float:
    """Return a lower confidence bound on the ratio of approximate to exact total similarity, based on the probes."""
    if not exact_totals:
        return 1.0
    exact, approx = np.array(
        [(total, approx_totals.get(eid, 0.0)) for eid, total in exact_totals.items()]
    ).T
    ratio = approx.sum() / exact.sum()
    return (
        ratio - _STANDARD_ERRORS * np.linalg.norm(approx - ratio * exact) / exact.sum()
    )


def _select_top_neighbours(pairs: DataFrame, n_neighbours: int) -> DataFrame:
    """Collect each patient's top candidates into an array. Groups are small: a few candidates per sort or code."""
    candidates = F.sort_array(
        F.collect_set(F.struct("jaccard", "neighbour_eid")), asc=False
    )
    non_self_pairs = pairs.filter(F.col("eid") != F.col("neighbour_eid"))
    return non_self_pairs.groupBy("eid").agg(
        F.slice(candidates, 1, n_neighbours).alias("neighbours")
    )


def _pairs(neighbours: DataFrame) -> DataFrame:
    return neighbours.select("eid", F.inline("neighbours")).select(
        "eid", "neighbour_eid", "jaccard"
    )


def _sum_similarity_by_patient(probe_neighbours: DataFrame) -> dict[str, float]:
    return dict(_pairs(probe_neighbours).groupBy("eid").sum("jaccard").collect())


def _indicator_matrix(
    patient_codes: SparseBinaryMatrix, codes: np.ndarray
) -> np.ndarray:
    """Build a dense patient-by-code indicator matrix. ``codes`` must be sorted in ascending order."""
    matrix = np.zeros((len(patient_codes.lengths), len(codes)), np.float32)
    is_selected = np.isin(patient_codes.ids, codes)
    matrix[
        patient_codes.rows[is_selected],
        np.searchsorted(codes, patient_codes.ids[is_selected]),
    ] = 1
    return matrix


def _find_nearest_neighbours(
    patients: pa.RecordBatch, candidates: pa.RecordBatch, n_codes: int, top_k: int
) -> pa.RecordBatch:
    """Find each patient's top-k candidates with a shared code, using one matrix product over the common codes."""
    patient_codes, candidate_codes = (
        SparseBinaryMatrix(batch["code_ids"], n_codes)
        for batch in (patients, candidates)
    )
    common_codes = np.intersect1d(patient_codes.ids, candidate_codes.ids)
    intersection_sizes = (
        _indicator_matrix(patient_codes, common_codes)
        @ _indicator_matrix(candidate_codes, common_codes).T
    )
    union_sizes = (
        np.add.outer(patient_codes.lengths, candidate_codes.lengths, dtype=np.float32)
        - intersection_sizes
    )
    top_k = min(top_k, candidates.num_rows)
    columns = np.argpartition(-intersection_sizes / union_sizes, top_k - 1, axis=1)[
        :, :top_k
    ].ravel()
    rows = np.repeat(np.arange(patients.num_rows), top_k)
    jaccard = (
        intersection_sizes[rows, columns].astype(np.float64)
        / union_sizes[rows, columns]
    )
    pairs = {
        "eid": patients["eid"].take(rows),
        "neighbour_eid": candidates["eid"].take(columns),
        "jaccard": jaccard,
    }
    return pa.record_batch(pairs).filter(jaccard > 0)


def _search_sorted_blocks(
    patients: DataFrame,
    sort_ids: range,
    block_size: int,
    n_codes: int,
    n_neighbours: int,
) -> DataFrame:
    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block spanning two sorts could contain the same patient twice, wasting a top-k slot on the duplicate.
        batches_by_sort = (
            batch.filter(batch["sort_no"].to_numpy() == sort_no)
            for batch in batches
            for sort_no in sort_ids
        )
        for block in split_batches_by_rows(batches_by_sort, block_size):
            yield _find_nearest_neighbours(block, block, n_codes, n_neighbours + 1)

    replicated = patients.withColumn("sort_no", F.explode(F.lit(list(sort_ids))))
    with_signatures = replicated.withColumn(
        "signature",
        F.sort_array(F.transform("code_ids", lambda code: F.hash(code, "sort_no"))),
    )
    sorted_patients = with_signatures.orderBy(
        "sort_no", "signature", F.hash("eid", "sort_no")
    ).select("sort_no", "eid", "code_ids")
    return sorted_patients.mapInArrow(search_blocks, _PAIR_SCHEMA)


def _find_exact_probe_neighbours(
    patients: DataFrame, probes: pa.Table, n_codes: int, n_neighbours: int
) -> DataFrame:
    """Find the exact nearest neighbours of each probe in a single scan."""
    probe_batches = probes.combine_chunks().to_batches()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_rows(batches, _MAX_BLOCK_SIZE):
            for batch in probe_batches:
                yield _find_nearest_neighbours(batch, block, n_codes, n_neighbours + 1)

    rank = F.row_number().over(Window.partitionBy("eid").orderBy(F.desc("jaccard")))
    return (
        patients.mapInArrow(scan_partition, _PAIR_SCHEMA)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_neighbours + 1)
    )


def _backfill_neighbours(
    neighbours: DataFrame, patients: DataFrame, n_neighbours: int
) -> DataFrame:
    """Backfill incomplete neighbour lists, using the patients with the smallest code sets for each code.

    If enough patients share any one of a patient's codes, they fill the list. Otherwise every
    patient with a shared code is compared, and the list is exact.
    """
    complete = neighbours.filter(F.size("neighbours") == n_neighbours)
    incomplete = patients.join(complete, "eid", "left_anti")
    if incomplete.isEmpty():
        return _pairs(neighbours)

    edges = patients.withColumn("code_id", F.explode("code_ids"))
    rank = F.row_number().over(
        Window.partitionBy("code_id").orderBy(F.size("code_ids"), "eid")
    )
    candidates = edges.withColumn("rank", rank).filter(
        F.col("rank") <= n_neighbours + 1
    )
    candidates = candidates.select(
        "code_id",
        F.col("eid").alias("neighbour_eid"),
        F.col("code_ids").alias("their_ids"),
    )
    jaccard = F.size(F.array_intersect("code_ids", "their_ids")) / F.size(
        F.array_union("code_ids", "their_ids")
    )
    joined = Lookup.build(candidates, ["code_id"]).attach(
        incomplete.withColumn("code_id", F.explode("code_ids"))
    )
    backfill_pairs = joined.select("eid", "neighbour_eid", jaccard.alias("jaccard"))
    existing_pairs = _pairs(neighbours.filter(F.size("neighbours") < n_neighbours))
    return _pairs(
        complete.union(
            _select_top_neighbours(backfill_pairs.union(existing_pairs), n_neighbours)
        )
    )


register_pickle_by_value(__name__)
