"""A heterogeneous graph attention network (Wang et al., 2019) on the visits and the label tables."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.analysis.histories import DAYS_PER_YEAR
from prodrome.batches import (
    SparseBinaryMatrix,
    to_dense_matrix,
    register_pickle_by_value,
)
from prodrome.functions.codes import code_ids
from prodrome.functions.wide import elementwise_mean
from prodrome.models.evaluation import ModelRun
from prodrome.models.examples import one_vs_rest_labels, static_values
from prodrome.models.neighbourhoods import node_means
from prodrome.models.networks import (
    Backward,
    TrainingSchedule,
    Tensors,
    train_and_score,
)
from prodrome.operators.timelines import (
    HOLDOUT_START_DATE,
    Timelines,
    is_held_out,
    lead_days,
)

_N_CHAPTERS = 26
_LEAKY_RELU_SLOPE = 0.2


@dataclass(frozen=True)
class Han:
    """Node-level attention within each meta-path, followed by semantic-level attention across meta-paths.

    Patients are connected by a shared code, a shared code in the last year, or a shared ICD
    chapter letter. Attending to individual patients would require all patient pairs, so each patient attends
    to the path's intermediate nodes, each of which holds the mean features of its neighbouring patients.
    Meta-path weights are computed per patient, not globally, so a score is independent of the other patients scored.
    """

    n_diseases: int
    n_codes: int
    n_static: int
    n_hidden: int = 16

    @property
    def meta_paths(self) -> dict[str, int]:
        """Mapping from each meta-path's intermediate node id column to its number of nodes."""
        return {
            "code_ids": self.n_codes,
            "recent_code_ids": self.n_codes,
            "chapter_ids": _N_CHAPTERS,
        }

    def context(self, train_df: DataFrame) -> Tensors:
        return {
            f"{path}/neighbours": node_means(
                train_df, path, (self.n_diseases, n_nodes, self.n_static)
            )
            for path, n_nodes in self.meta_paths.items()
        }

    def shapes(self) -> dict[str, tuple[int, int]]:
        hidden = self.n_hidden
        shapes = {
            "path_keys": (hidden, hidden),
            "path_query": (hidden, 1),
            "output": (hidden, 1),
        }
        for path, n_nodes in self.meta_paths.items():
            shapes[f"{path}/projection"], shapes[f"{path}/nodes"] = (
                self.n_static,
                hidden,
            ), (n_nodes, hidden)
            shapes[f"{path}/own_attention"] = shapes[f"{path}/node_attention"] = (
                hidden,
                1,
            )
        return shapes

    def forward(
        self, tensors: Tensors, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, Backward]:
        path_outputs, backward_fns = zip(
            *(self._attend_to_nodes(tensors, batch, path) for path in self.meta_paths)
        )
        path_embeddings = np.stack(path_outputs)
        keys = np.tanh(path_embeddings @ tensors["path_keys"])
        path_weights = np.exp(keys @ tensors["path_query"])
        path_weights /= path_weights.sum(axis=0)
        embeddings = (path_weights * path_embeddings).sum(axis=0)

        def backward(d_logits: np.ndarray) -> Tensors:
            d_embeddings = d_logits @ tensors["output"].mT
            d_scores = path_weights * (
                d_embeddings * (path_embeddings - embeddings)
            ).sum(axis=3, keepdims=True)
            d_keys = d_scores @ tensors["path_query"].mT * (1 - keys**2)
            gradients = {
                "path_keys": (path_embeddings.mT @ d_keys).sum(axis=0),
                "path_query": (keys.mT @ d_scores).sum(axis=0),
                "output": embeddings.mT @ d_logits,
            }
            for backward_fn, d_path_embedding in zip(
                backward_fns,
                path_weights * d_embeddings + d_keys @ tensors["path_keys"].mT,
            ):
                gradients.update(backward_fn(d_path_embedding))
            return gradients

        return embeddings @ tensors["output"], backward

    def _attend_to_nodes(
        self, tensors: Tensors, batch: pa.RecordBatch, path: str
    ) -> tuple[np.ndarray, Backward]:
        """Compute each patient's embedding for one meta-path. Patients with no edges use only their own features."""
        names = ("neighbours", "projection", "nodes", "own_attention", "node_attention")
        neighbours, projection, id_embeddings, patient_attention, node_attention = (
            tensors[f"{path}/{n}"] for n in names
        )
        static = to_dense_matrix(batch["static"])
        adjacency = SparseBinaryMatrix(batch[path], self.meta_paths[path])

        h_patients = static @ projection
        h_nodes = id_embeddings + neighbours @ projection
        edge_scores = adjacency.of_row(
            h_patients @ patient_attention
        ) + adjacency.of_id(h_nodes @ node_attention)
        slope = np.where(edge_scores > 0, 1, _LEAKY_RELU_SLOPE)
        row_max = np.full((*h_patients.shape[:2], 1), -np.inf)
        np.maximum.at(row_max, (slice(None), adjacency.rows), slope * edge_scores)
        attention = np.exp(slope * edge_scores - adjacency.of_row(row_max))
        attention /= adjacency.of_row(adjacency.sum_by_row(attention))
        messages = adjacency.times(h_nodes, attention)
        path_embedding = np.tanh(h_patients + messages)

        def backward(d_path_embedding: np.ndarray) -> Tensors:
            d_sum = d_path_embedding * (1 - path_embedding**2)
            d_attention = adjacency.dots(d_sum, h_nodes) - adjacency.of_row(
                np.vecdot(d_sum, messages)[..., None]
            )
            d_edge_scores = slope * attention * d_attention
            d_patient_score = adjacency.sum_by_row(d_edge_scores)
            d_node_score = adjacency.sum_by_id(d_edge_scores)
            d_patients = d_sum + d_patient_score @ patient_attention.mT
            d_nodes = (
                adjacency.transposed_times(d_sum, attention)
                + d_node_score @ node_attention.mT
            )
            return {
                f"{path}/projection": static.T @ d_patients + neighbours.mT @ d_nodes,
                f"{path}/nodes": d_nodes,
                f"{path}/own_attention": h_patients.mT @ d_patient_score,
                f"{path}/node_attention": h_nodes.mT @ d_node_score,
            }

        return path_embedding, backward


def labelled_patients(timelines: Timelines, held_out_from: datetime.date) -> DataFrame:
    """Return every patient in the label tables, with edges and static features from visits before the label date.

    The same cutoff rule applies to positive and negative patients, so record length does not leak the label.
    """
    codes = timelines.codes
    n_static = len(timelines.layout.static)
    histories = (
        timelines.history(codes.packed(), static_values(timelines))
        .groupBy("eid")
        .agg(
            code_ids(codes.merged()).alias("code_ids"),
            code_ids(codes.merged(lead_days() <= DAYS_PER_YEAR)).alias(
                "recent_code_ids"
            ),
            elementwise_mean("static", n_static).alias("static"),
        )
    )
    patients = timelines.assigned.table.join(histories, "eid", "left").select(
        "eid",
        is_held_out(held_out_from).alias("held_out"),
        F.col("code_ids").isNotNull().alias("eligible"),
        *(
            F.coalesce(column, F.array().cast("array<int>")).alias(column)
            for column in ("code_ids", "recent_code_ids")
        ),
        F.coalesce(
            "static", F.array_repeat(F.lit(None).cast("double"), n_static)
        ).alias("static"),
        one_vs_rest_labels(timelines.spec),
    )
    chapters = F.transform(
        "code_ids", lambda code_id: F.ascii(codes.name(code_id)) - ord("A")
    )
    return patients.withColumn("chapter_ids", F.array_distinct(chapters))


def train_han_models(
    timelines: Timelines,
    output: str,
    schedule: TrainingSchedule = TrainingSchedule(),
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> ModelRun:
    """Train and save one HAN model per label table, and score every assigned patient with each model."""
    network = Han(
        len(timelines.spec.diseases), len(timelines.codes), len(timelines.layout.static)
    )
    return train_and_score(
        network,
        timelines.stored(labelled_patients, held_out_from),
        timelines,
        output,
        schedule,
    )


register_pickle_by_value(__name__)
