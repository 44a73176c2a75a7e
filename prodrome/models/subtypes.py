"""Disease subtyping by clustering patients on their history codes.

Uses Lloyd's k-means with random-partition initialisation. Each iteration covers all diseases and
restarts in a single pass. MLlib's initialisation favours distant points, which on this data selects
patients with a single rare code and produces clusters of only one or two members.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.batches import (
    SparseBinaryMatrix,
    register_pickle_by_value,
    split_batches_by_rows,
)
from prodrome.functions.codes import sum_of_weights
from prodrome.models.shards import Shards
from prodrome.operators.timelines import Timelines
from prodrome.storage import materialize

log = logging.getLogger(__name__)

_ROWS_PER_PRODUCT = 4096
_CONVERGENCE_TOLERANCE = 1e-3


def patient_subtypes(
    timelines: Timelines,
    n_subtypes: int = 4,
    n_restarts: int = 8,
    max_iterations: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Cluster each disease's eligible patients by their L2-normalised history code vectors.

    Normalisation prevents clusters from forming on history length alone. Patients without codes are excluded.
    """
    histories_df = materialize(
        timelines.history_codes().drop("diagnosis_event_dt"), "histories"
    )
    patients_df = histories_df.filter(F.size("code_ids") > 0)
    shape = (len(timelines.spec.diseases), n_restarts, n_subtypes, len(timelines.codes))
    centres, explained_ss = np.random.default_rng(seed).normal(
        0, 1e-6, shape
    ), np.zeros(shape[:2])

    with Shards(patients_df.drop("disease"), patients_df.count()) as shards:
        for _ in range(max_iterations):
            sums = shards.sum(
                _compute_cluster_sums, centres, (*shape[:3], shape[3] + 1)
            )
            cluster_sizes, previous_best = sums[..., -1:], explained_ss.max(axis=1)
            centres = np.where(
                cluster_sizes > 0,
                sums[..., :-1] / np.maximum(cluster_sizes, 1),
                centres,
            )
            # All vectors have unit norm, so maximising the explained sum of squares minimises inertia.
            explained_ss = (cluster_sizes * centres**2).sum(axis=(2, 3))
            if np.all(
                explained_ss.max(axis=1) <= previous_best * (1 + _CONVERGENCE_TOLERANCE)
            ):
                break
        else:
            log.warning(
                "The subtypes were still changing after %d iterations", max_iterations
            )

    subtype = F.coalesce(
        *(
            F.when(
                F.col("class_id") == class_id,
                _nearest_centroid(centres[class_id, best_restart]),
            )
            for class_id, best_restart in enumerate(explained_ss.argmax(axis=1))
        )
    )
    return patients_df.select("eid", "disease", subtype.alias("subtype"))


def _compute_cluster_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> np.ndarray:
    """Return the sum of the assigned vectors, followed by their count, for each disease, restart and cluster."""
    *_, n_subtypes, n_codes = centres.shape
    sums = np.zeros((*centres.shape[:3], n_codes + 1))
    for batch in split_batches_by_rows(batches, _ROWS_PER_PRODUCT):
        for class_id, class_centres in enumerate(centres):
            code_matrix = SparseBinaryMatrix(
                batch["code_ids"].filter(batch["class_id"].to_numpy() == class_id),
                n_codes,
            )
            norms = np.sqrt(code_matrix.lengths)[:, None]
            distances = (class_centres**2).sum(axis=2)[
                :, None
            ] - 2 * code_matrix.times(class_centres.mT) / norms
            assignments = np.eye(n_subtypes)[distances.argmin(axis=2)]
            sums[class_id, ..., :-1] += code_matrix.transposed_times(
                assignments / norms
            ).mT
            sums[class_id, ..., -1] += assignments.sum(axis=1)
    return sums


def _nearest_centroid(centres: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's normalised ``code_ids`` vector."""
    scale = 2 / F.sqrt(F.size("code_ids"))
    distances = (
        float(centre @ centre) - scale * sum_of_weights("code_ids", centre)
        for centre in centres
    )
    candidates = (
        F.struct(distance.alias("distance"), F.lit(i).alias("subtype"))
        for i, distance in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))["subtype"]


register_pickle_by_value(__name__)
