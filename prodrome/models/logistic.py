"""L2-regularised logistic regression: one binary model per disease, or a single multinomial model.

Each example has ``code_ids``, ``static`` features and a ``labels`` array with one entry per disease:
1, 0, or `NO_LABEL` if the example is not in that disease's dataset. Codes stay in sparse form, so
the cost of a row depends only on the codes it contains. L-BFGS fits all models together, sharing
each pass over the data, and raises a `ConvergenceError` if it does not converge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.batches import (
    SparseBinaryMatrix,
    to_dense_matrix,
    log_softmax,
    register_pickle_by_value,
    sigmoid,
    split_batches_by_rows,
)
from prodrome.functions.codes import sum_of_weights
from prodrome.functions.wide import number_array
from prodrome.models.examples import NO_LABEL, LabelCount, label_counts
from prodrome.models.shards import Shards
from prodrome.optimisation import minimise

# Maps logits and labels of shape (example, model) to the elementwise loss and its gradient w.r.t. the logits.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

MAX_PASSES = 500

_ROWS_PER_BATCH = 4096
# Maximum gradient at convergence. Reported coefficients need more precision than class predictions.
_COEFFICIENT_TOLERANCE = 1e-11
_PREDICTION_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """A model for one disease, fitted to minimise mean log loss plus ``penalty`` times the sum of squared weights."""

    class_id: int
    penalty: float
    n_examples: int
    code_weights: list[float]
    static_weights: list[float]
    intercept: float

    def logit(self) -> Column:
        """Return the logit as a Spark expression over ``code_ids`` and ``static``."""
        logit = sum_of_weights("code_ids", self.code_weights) + self.intercept
        if not self.static_weights:
            return logit
        products = F.zip_with(
            "static",
            number_array(self.static_weights),
            lambda value, weight: value * weight,
        )
        return F.aggregate(products, logit, lambda acc, product: acc + product)


def probability(logit: Column) -> Column:
    """Convert a logit to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-logit))


def fit_logistic(
    examples_df: DataFrame, n_codes: int, n_static: int, penalties: Sequence[float]
) -> list[LogisticModel]:
    """Fit one model per disease and penalty on materialized examples, skipping diseases that lack either label."""
    counts = [
        count
        for count in label_counts(examples_df)
        if 0 < count.n_positive < count.n_examples
    ]
    tasks = [(count, penalty) for count in counts for penalty in penalties]
    return (
        _fit(
            examples_df,
            n_codes,
            n_static,
            tasks,
            _binary_loss,
            len(tasks),
            _COEFFICIENT_TOLERANCE,
        )
        if tasks
        else []
    )


def fit_multinomial(
    examples_df: DataFrame, n_codes: int, n_static: int, penalty: float
) -> list[LogisticModel]:
    """Fit a multinomial model and return one `LogisticModel` per disease.

    Every example must have exactly one positive label, and every disease at least one example.
    """
    tasks = [(count, penalty) for count in label_counts(examples_df)]
    return _fit(
        examples_df,
        n_codes,
        n_static,
        tasks,
        _multinomial_loss,
        1,
        _PREDICTION_TOLERANCE,
    )


def _binary_loss(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    label_mask = labels != NO_LABEL
    return label_mask * (np.logaddexp(0, logits) - labels * logits), label_mask * (
        sigmoid(logits) - labels
    )


def _multinomial_loss(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    log_probs = log_softmax(logits)
    return -labels * log_probs, np.exp(log_probs) - labels


def _fit(
    examples_df: DataFrame,
    n_codes: int,
    n_static: int,
    tasks: Sequence[tuple[LabelCount, float]],
    loss_fn: Loss,
    n_problems: int,
    tolerance: float,
) -> list[LogisticModel]:
    """Fit one model per task, summing the task losses into ``n_problems`` independently minimised objectives."""
    counts, penalties = zip(*tasks)
    aggregator = _ShardAggregator(
        n_codes, n_static, [count.class_id for count in counts], loss_fn
    )
    n_examples, n_positive = np.array(
        [(count.n_examples, count.n_positive) for count in counts], float
    ).T
    priors = (n_positive + 0.5) / (n_examples + 1)
    ridge = np.outer(penalties, np.arange(aggregator.width) < aggregator.width - 1)
    initial_weights = np.column_stack(
        [np.zeros((len(tasks), aggregator.width - 1)), np.log(priors / (1 - priors))]
    )

    with Shards(
        examples_df.select("eid", "code_ids", "static", "labels"), counts[0].n_rows
    ) as shards:
        means, mean_squares = (
            shards.sum(aggregator.moments, None, (2, aggregator.width))
            / counts[0].n_rows
        )
        # Precondition the problem: centre the features and rescale so that the loss curvature is roughly uniform.
        means[-1] = 0
        scales = (
            np.outer(priors * (1 - priors), mean_squares - means**2) + 2 * ridge
        ) ** -0.5

        def to_weights(params: np.ndarray) -> np.ndarray:
            deltas = params.reshape(initial_weights.shape) * scales
            deltas[:, -1] -= deltas @ means
            return initial_weights + deltas

        def evaluate_objective(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights = to_weights(params)
            averages = (
                shards.sum(
                    aggregator.gradients_and_losses,
                    weights,
                    (len(tasks), aggregator.width + 1),
                )
                / n_examples[:, None]
            )
            losses = averages[:, -1] + (ridge * weights**2).sum(axis=1)
            gradients = averages[:, :-1] + 2 * ridge * weights
            gradients = (gradients - gradients[:, -1:] * means) * scales
            return losses.reshape(n_problems, -1).sum(axis=1), gradients.reshape(
                n_problems, -1
            )

        fitted_weights = to_weights(
            minimise(
                evaluate_objective,
                np.zeros_like(initial_weights).reshape(n_problems, -1),
                tolerance,
                MAX_PASSES,
            )
        )
    return [
        LogisticModel(
            count.class_id,
            penalty,
            count.n_examples,
            weights[:n_codes],
            weights[n_codes:-1],
            weights[-1],
        )
        for (count, penalty), weights in zip(tasks, fitted_weights.tolist())
    ]


@dataclass(frozen=True)
class _ShardAggregator:
    """Computes per-shard partial sums. Each model is one row: code weights, static weights, then the intercept."""

    n_codes: int
    n_static: int
    class_ids: list[int]
    loss: Loss

    @property
    def width(self) -> int:
        return self.n_codes + self.n_static + 1

    def moments(self, batches: Iterator[pa.RecordBatch], _: None) -> np.ndarray:
        """Return the sum and the sum of squares of each feature."""
        total = np.zeros((2, self.width))
        for codes, dense_features, _ in self._parts(batches):
            total[:, : self.n_codes] += np.bincount(codes.ids, minlength=self.n_codes)
            total[:, self.n_codes :] += dense_features.sum(axis=0), (
                dense_features**2
            ).sum(axis=0)
        return total

    def gradients_and_losses(
        self, batches: Iterator[pa.RecordBatch], weights: np.ndarray
    ) -> np.ndarray:
        """Return one row per model: the summed gradient followed by the summed loss."""
        total = np.zeros((self.width + 1, len(weights)))
        code_weights, dense_weights = np.split(
            np.ascontiguousarray(weights.T), [self.n_codes]
        )
        for codes, dense_features, labels in self._parts(batches):
            losses, d_logits = self.loss(
                codes.times(code_weights) + dense_features @ dense_weights, labels
            )
            total += np.vstack(
                [
                    codes.transposed_times(d_logits),
                    dense_features.T @ d_logits,
                    losses.sum(axis=0),
                ]
            )
        return total.T

    def _parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[SparseBinaryMatrix, np.ndarray, np.ndarray]]:
        for batch in split_batches_by_rows(batches, _ROWS_PER_BATCH):
            dense_features = np.hstack(
                [to_dense_matrix(batch["static"]), np.ones((batch.num_rows, 1))]
            )
            yield SparseBinaryMatrix(
                batch["code_ids"], self.n_codes
            ), dense_features, to_dense_matrix(batch["labels"])[:, self.class_ids]


register_pickle_by_value(__name__)
