"""Distributed training of small neural networks, one per disease.

Examples are assigned to a fixed number of mini-batches by a hash of the patient id. At each step,
Spark sums one mini-batch's gradient across all shards and Adam applies a single update, so the
updates do not depend on the sharding. Tasks are stateless, so losing an executor only requires
retrying the tasks it was running.

All diseases use the same architecture and mini-batches. Their weights are stacked along a leading
axis but are otherwise independent.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.batches import (
    matrix_to_list_array,
    to_dense_matrix,
    register_pickle_by_value,
    sigmoid,
    split_batches_by_bytes,
)
from prodrome.errors import InputError
from prodrome.models.evaluation import ModelRun, publish_scores
from prodrome.models.examples import (
    NO_LABEL,
    ModelInputs,
    label_counts,
    explode_scores_by_target,
)
from prodrome.models.shards import Shards
from prodrome.operators.timelines import Timelines
from prodrome.storage import join_path, read_file, read_json, write_file, write_json

Tensors = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], Tensors]

# Keep batches small: a network's intermediate arrays are roughly 1,000 times the size of its input.
_MAX_BATCH_BYTES = 2**16


class Network(Protocol):
    """A network architecture: a dataclass of dimensions that implements the forward and backward passes."""

    def context(self, train_df: DataFrame) -> Tensors:
        """Aggregate the network's non-trainable tensors from the training set with Spark."""

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each trainable weight matrix for a single disease."""

    def forward(
        self, tensors: Tensors, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, Backward]:
        """Return logits of shape (disease, example, 1) and a function mapping logit gradients to weight gradients."""


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters, independent of dataset size. ``penalty`` multiplies the sum of squared weights."""

    n_steps: int = 32
    n_batches: int = 4
    learning_rate: float = 0.12
    penalty: float = 0.0004
    seed: int = 0

    def rate(self, step: int) -> float:
        return self.learning_rate * (1 - step / self.n_steps)


@dataclass(frozen=True)
class TrainedNetworks:
    """Per-disease weights and context tensors, with their shared architecture and feature list."""

    network: Network
    inputs: ModelInputs
    diseases: list[str]
    tensors: Tensors

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write one NumPy archive per disease and a ``models.json`` metadata file."""
        for class_id, disease in enumerate(self.diseases):
            archive = io.BytesIO()
            np.savez(
                archive,
                **{name: tensor[class_id] for name, tensor in self.tensors.items()},
            )
            write_file(
                spark, join_path(model_dir, f"{disease}.npz"), archive.getvalue()
            )
        metadata = {
            "network": asdict(self.network),
            "inputs": asdict(self.inputs),
            "diseases": self.diseases,
        }
        write_json(spark, join_path(model_dir, "models.json"), metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, network_cls: type[Network]
    ) -> TrainedNetworks:
        metadata = read_json(spark, join_path(model_dir, "models.json"))
        archives = (
            read_file(spark, join_path(model_dir, f"{disease}.npz"))
            for disease in metadata["diseases"]
        )
        models = [np.load(io.BytesIO(content)) for content in archives]
        tensors = {
            name: np.stack([model[name] for model in models]) for name in models[0]
        }
        return cls(
            network_cls(**metadata["network"]),
            ModelInputs(**metadata["inputs"]),
            metadata["diseases"],
            tensors,
        )

    def for_visits_of(self, timelines: Timelines) -> TrainedNetworks:
        """These networks, if they were trained on the study's diseases and feature columns; else an `InputError`."""
        model_signature = self.diseases, self.inputs.codes, self.inputs.static
        if model_signature != (
            timelines.spec.names,
            timelines.codes.codes,
            timelines.layout.static,
        ):
            raise InputError(
                "the models were trained on other diseases or feature columns"
            )
        return self

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Score unscaled examples, returning a ``scores`` array with one entry per disease."""
        network = self.network
        broadcast_tensors = examples_df.sparkSession.sparkContext.broadcast(
            self.tensors
        )

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
                logits = (
                    network.forward(broadcast_tensors.value, batch)[0]
                    + broadcast_tensors.value["intercept"]
                )
                scores = matrix_to_list_array(sigmoid(logits[..., 0].T))
                yield batch.select(["eid", "held_out", "labels"]).append_column(
                    "scores", scores
                )

        schema = "eid string, held_out boolean, labels array<int>, scores array<double>"
        return self.inputs.scale(examples_df).mapInArrow(predict, schema)


def train_and_score(
    network: Network,
    examples_df: DataFrame,
    timelines: Timelines,
    output: str,
    schedule: TrainingSchedule,
) -> ModelRun:
    """Fit on the training split, save the networks, then reload them to score all examples.

    ``examples_df`` is read several times, so it should be materialized.
    """
    train_df = examples_df.filter(~F.col("held_out"))
    inputs = ModelInputs.learn_from_histories(train_df, timelines)
    tensors = _train(
        network, inputs.scale(train_df), len(timelines.spec.diseases), schedule
    )
    TrainedNetworks(network, inputs, timelines.spec.names, tensors).save(
        timelines.spark, output
    )
    scored_df = TrainedNetworks.load(timelines.spark, output, type(network)).score(
        examples_df
    )
    return publish_scores(
        explode_scores_by_target(scored_df, timelines.spec),
        output,
        type(network).__name__,
    )


def _train(
    network: Network, train_df: DataFrame, n_diseases: int, schedule: TrainingSchedule
) -> Tensors:
    rng = np.random.default_rng(schedule.seed)
    shapes = {**network.shapes(), "intercept": (1, 1)}
    initial_weights = {
        name: rng.normal(0, sum(shape) ** -0.5, (n_diseases, *shape))
        for name, shape in shapes.items()
    }
    counts = label_counts(train_df)
    for count in counts:
        prior_odds = (count.n_positive + 1) / (count.n_examples - count.n_positive + 1)
        initial_weights["intercept"][count.class_id] = math.log(prior_odds)
    context = network.context(train_df)
    if not counts:
        return {**initial_weights, **context}

    objective = _Objective(network, shapes)
    weights = objective.flatten(initial_weights)
    broadcast_context = train_df.sparkSession.sparkContext.broadcast(context)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    batch_sizes = np.array(
        [[max(count.n_examples, 1) / schedule.n_batches] for count in counts]
    )

    def compute_shard_gradient(
        batches: Iterator[pa.RecordBatch], current_weights: np.ndarray
    ) -> np.ndarray:
        return objective.gradient(batches, current_weights, broadcast_context.value)

    with Shards(train_df, counts[0].n_rows, schedule.n_batches) as shards:
        for step in range(schedule.n_steps):
            gradient_sum = shards.sum(
                compute_shard_gradient,
                weights,
                weights.shape,
                batch_no=step % schedule.n_batches,
            )
            gradient = gradient_sum / batch_sizes + 2 * schedule.penalty * weights
            first_moment, second_moment = (
                0.8 * first_moment + 0.2 * gradient,
                0.99 * second_moment + 0.01 * gradient**2,
            )
            direction = (
                first_moment
                / (1 - 0.8 ** (step + 1))
                / (np.sqrt(second_moment / (1 - 0.99 ** (step + 1))) + 1e-4)
            )
            weights = weights - schedule.rate(step) * direction
    return {**objective.unflatten(weights), **context}


@dataclass(frozen=True)
class _Objective:
    """The summed log loss of each disease's network. Weights are flattened to one row per disease."""

    network: Network
    shapes: dict[str, tuple[int, int]]

    def flatten(self, tensors: Tensors) -> np.ndarray:
        return np.hstack(
            [tensors[name].reshape(len(tensors[name]), -1) for name in self.shapes]
        )

    def unflatten(self, weights: np.ndarray) -> Tensors:
        parts = np.split(
            weights,
            np.cumsum([math.prod(shape) for shape in self.shapes.values()]),
            axis=1,
        )
        return {
            name: part.reshape(len(weights), *shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }

    def gradient(
        self, batches: Iterator[pa.RecordBatch], weights: np.ndarray, context: Tensors
    ) -> np.ndarray:
        tensors = {**self.unflatten(weights), **context}
        gradient_sum = np.zeros_like(weights)
        for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            logits, backward = self.network.forward(tensors, batch)
            labels = to_dense_matrix(batch["labels"]).T[..., None]
            d_logits = (labels != NO_LABEL) * (
                sigmoid(logits + tensors["intercept"]) - labels
            )
            gradient_sum += self.flatten(
                {**backward(d_logits), "intercept": d_logits.sum(axis=1)}
            )
        return gradient_sum


register_pickle_by_value(__name__)
