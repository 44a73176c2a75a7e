"""GraphSAGE (Hamilton et al., 2017) on the patient-code graph of each case/control dataset."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prodrome.batches import (
    SparseBinaryMatrix,
    to_dense_matrix,
    register_pickle_by_value,
)
from prodrome.models.evaluation import ModelRun
from prodrome.models.examples import case_control_examples
from prodrome.models.neighbourhoods import node_means
from prodrome.models.networks import (
    Backward,
    TrainingSchedule,
    Tensors,
    train_and_score,
)
from prodrome.operators.timelines import HOLDOUT_START_DATE, Timelines


@dataclass(frozen=True)
class GraphSage:
    """Two-layer GraphSAGE with mean aggregation. Patient nodes use static features and code nodes use id embeddings.

    In the first layer, each code aggregates over all its patients and each patient over their codes.
    In the second, each patient aggregates over their codes again, reaching all patients who share a code.
    Only training patients send messages, so new patients can be scored without rebuilding the graph.
    """

    n_diseases: int
    n_codes: int
    n_static: int
    n_hidden: int = 16

    def context(self, train_df: DataFrame) -> Tensors:
        return {
            "code_neighbours": node_means(
                train_df, "code_ids", (self.n_diseases, self.n_codes, self.n_static)
            )
        }

    def shapes(self) -> dict[str, tuple[int, int]]:
        hidden = self.n_hidden
        return {
            "code_self": (self.n_codes, hidden),
            "code_from_patients": (self.n_static, hidden),
            "patient_self": (self.n_static + 1, hidden),
            "patient_from_codes": (self.n_codes, hidden),
            "second_layer": (2 * hidden, hidden),
            "output": (hidden, 1),
        }

    def forward(
        self, tensors: Tensors, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, Backward]:
        adjacency = SparseBinaryMatrix(batch["code_ids"], self.n_codes)
        degrees = np.maximum(adjacency.lengths, 1)[:, None]
        inputs = np.hstack(
            [to_dense_matrix(batch["static"]), np.ones((batch.num_rows, 1))]
        )

        h_codes = np.tanh(
            tensors["code_self"]
            + tensors["code_neighbours"] @ tensors["code_from_patients"]
        )
        h_patients = np.tanh(
            inputs @ tensors["patient_self"]
            + adjacency.times(tensors["patient_from_codes"]) / degrees
        )
        combined = np.concatenate(
            [h_patients, adjacency.times(h_codes) / degrees], axis=2
        )
        embeddings = np.tanh(combined @ tensors["second_layer"])

        def backward(d_logits: np.ndarray) -> Tensors:
            d_layer2 = d_logits @ tensors["output"].mT * (1 - embeddings**2)
            d_patients, d_messages = np.split(
                d_layer2 @ tensors["second_layer"].mT, 2, axis=2
            )
            d_layer1 = d_patients * (1 - h_patients**2)
            d_codes = adjacency.transposed_times(d_messages / degrees) * (
                1 - h_codes**2
            )
            return {
                "code_self": d_codes,
                "code_from_patients": tensors["code_neighbours"].mT @ d_codes,
                "patient_self": inputs.T @ d_layer1,
                "patient_from_codes": adjacency.transposed_times(d_layer1 / degrees),
                "second_layer": combined.mT @ d_layer2,
                "output": embeddings.mT @ d_logits,
            }

        return embeddings @ tensors["output"], backward


def train_graphsage_models(
    timelines: Timelines,
    output: str,
    schedule: TrainingSchedule = TrainingSchedule(),
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> ModelRun:
    """Train and save one GraphSAGE model per case/control dataset, and score every patient in that dataset."""
    network = GraphSage(
        len(timelines.spec.diseases), len(timelines.codes), len(timelines.layout.static)
    )
    return train_and_score(
        network,
        timelines.stored(case_control_examples, held_out_from),
        timelines,
        output,
        schedule,
    )


register_pickle_by_value(__name__)
