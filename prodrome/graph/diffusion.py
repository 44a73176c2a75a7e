"""Random walks and label propagation on the patient-code graph.

Both propagate values from codes to patients and back, which reduces to a code-by-code matrix. Spark
builds that matrix in one pass over the patients. Its size depends only on the number of indicator
columns, so each iteration is a small matrix product instead of two shuffles of every edge.
"""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import sum_of_weights
from prodrome.graph.cooccurrence import explode_code_pairs
from prodrome.operators.timelines import HOLDOUT_START_DATE, Timelines, is_held_out
from prodrome.storage import materialize


def code_relevance(
    timelines: Timelines, restart_prob: float = 0.15, n_steps: int = 20
) -> DataFrame:
    """Score each code per disease by a random walk with restart, seeded uniformly on that disease's patients."""
    n_codes = len(timelines.codes)
    diseases = timelines.spec.names
    patients = materialize(
        timelines.history_codes().select("class_id", "code_ids"), "histories"
    )
    edge_counts, weight_sums = _aggregate_edges_by_group(
        patients, F.col("class_id"), n_codes, len(diseases)
    )
    degree = edge_counts.sum(axis=1)
    class_size = np.rint(weight_sums.sum(axis=0))

    damping = 1 - restart_prob
    first_step_mass = damping * weight_sums / np.maximum(class_size, 1)
    two_step_transition = (
        damping**2 * _project_onto_codes(patients, n_codes) / np.maximum(degree, 1)
    )
    mass = first_step_mass * (n_steps % 2)
    for _ in range(n_steps // 2):
        mass = restart_prob * first_step_mass + two_step_transition @ mass

    code_id, class_id = np.nonzero(np.outer(degree, class_size))
    scores = {
        "disease": pa.array(diseases).take(class_id),
        "code": pa.array(timelines.codes.codes, pa.string()).take(code_id),
        "score": mass[code_id, class_id],
    }
    return timelines.spark.createDataFrame(pa.table(scores))


def propagate_labels(
    timelines: Timelines,
    holdout_start: datetime.date = HOLDOUT_START_DATE,
    n_iterations: int = 10,
) -> DataFrame:
    """Score each disease for recently diagnosed patients by propagating the labels of earlier patients.

    Each iteration sets a code's score to the mean over its patients, then a held-out patient's score to the
    mean over their codes. Held-out patients start from a uniform prior, and keep it if they have no codes.
    """
    n_codes = len(timelines.codes)
    diseases = timelines.spec.names
    unknown_class = len(diseases)
    uniform_prior = 1 / len(diseases)
    known_class = (
        F.when(is_held_out(holdout_start), unknown_class)
        .otherwise(F.col("class_id"))
        .alias("known_class")
    )
    patients = materialize(
        timelines.history_codes().select("eid", known_class, "code_ids"), "histories"
    )
    held_out = patients.filter(F.col("known_class") == unknown_class)

    edge_counts, _ = _aggregate_edges_by_group(
        patients, F.col("known_class"), n_codes, unknown_class + 1
    )
    degree = np.maximum(edge_counts.sum(axis=1, keepdims=True), 1)
    projection = _project_onto_codes(held_out, n_codes)
    code_scores = np.full((n_codes, len(diseases)), uniform_prior)
    for _ in range(n_iterations):
        code_scores = (
            edge_counts[:, :unknown_class] + projection @ code_scores
        ) / degree

    means = (
        F.try_divide(sum_of_weights("code_ids", weights), F.size("code_ids"))
        for weights in code_scores.T
    )
    scores = (
        F.struct(
            F.lit(disease).alias("disease"),
            F.coalesce(mean, F.lit(uniform_prior)).alias("score"),
        )
        for disease, mean in zip(diseases, means)
    )
    return held_out.select("eid", F.inline(F.array(*scores)))


def _edge_weight() -> Column:
    """Return the weight of each of a patient's edges: the inverse of the patient's degree."""
    return 1 / F.size("code_ids")


def _aggregate_edges_by_group(
    patients: DataFrame, group: Column, n_codes: int, n_groups: int
) -> np.ndarray:
    """Return two code-by-group matrices: edge counts and summed edge weights."""
    edges = patients.withColumn("code_id", F.explode("code_ids")).groupBy(
        "code_id", group.alias("group")
    )
    sums = edges.agg(
        F.count("*").alias("n_edges"), F.sum(_edge_weight()).alias("share")
    ).toArrow()
    code_id, group_id, *values = (column.to_numpy() for column in sums.columns)
    matrices = np.zeros((2, n_codes, n_groups))
    matrices[:, code_id, group_id] = values
    return matrices


def _project_onto_codes(patients: DataFrame, n_codes: int) -> np.ndarray:
    """Build the code-by-code projection matrix. Each entry sums 1 / degree over the patients with both codes."""
    sums = (
        explode_code_pairs(patients)
        .groupBy("id_a", "id_b")
        .agg(F.sum(_edge_weight()))
        .toArrow()
    )
    id_a, id_b, weights = (column.to_numpy() for column in sums.columns)
    matrix = np.zeros((n_codes, n_codes))
    matrix[id_a, id_b] = matrix[id_b, id_a] = weights
    return matrix
