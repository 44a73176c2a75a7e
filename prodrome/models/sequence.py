"""Recurrent models over each patient's chronologically ordered visit days, one per case/control dataset."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.batches import (
    SparseBinaryMatrix,
    to_dense_matrix,
    register_pickle_by_value,
)
from prodrome.functions.codes import code_ids
from prodrome.functions.wide import elementwise_mean
from prodrome.models.evaluation import ModelRun
from prodrome.models.examples import build_case_control_examples, static_values
from prodrome.models.networks import (
    Backward,
    TrainingSchedule,
    Tensors,
    train_and_score,
)
from prodrome.operators.datasets import is_before_diagnosis
from prodrome.operators.timelines import HOLDOUT_START_DATE, Timelines

_OPEN_GATE_LOGIT = 30


@dataclass(frozen=True)
class MinimalGru:
    """A minimal gated recurrent unit (Feng et al., 2024): ``state = (1 - gate) * state + gate * candidate``.

    The gate depends on the current day's codes; the candidate also uses the previous visit day's.
    Neither depends on the hidden state, so the final state is a weighted sum, computed for a whole
    batch with cumulative sums. Even sequences of thousands of days need no padding, truncation or loop.
    """

    n_codes: int
    n_static: int
    n_hidden: int = 8

    def context(self, train_df: DataFrame) -> Tensors:
        return {}

    def shapes(self) -> dict[str, tuple[int, int]]:
        embedding_shape = (self.n_codes, self.n_hidden)
        return {
            "gate": embedding_shape,
            "today": embedding_shape,
            "day_before": embedding_shape,
            "output": (self.n_hidden, 1),
            "static": (self.n_static, 1),
        }

    def forward(
        self, tensors: Tensors, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, Backward]:
        day_codes = SparseBinaryMatrix(batch["days"].flatten(), self.n_codes)
        static = to_dense_matrix(batch["static"])
        lengths = batch["days"].value_lengths().to_numpy()
        patient_idx = np.repeat(np.arange(batch.num_rows), lengths)
        last_day_idx = np.cumsum(lengths) - 1
        first_day_idx = last_day_idx - lengths + 1

        # Per-day arrays have shape (day, disease, hidden unit).
        gate_logits, current_proj, lagged_proj = (
            day_codes.times(tensors[name]).swapaxes(0, 1)
            for name in ("gate", "today", "day_before")
        )
        lagged_proj[last_day_idx] = 0
        # Fixed gate biases give the hidden units timescales ranging from about 50 visit days down to 2.
        gate_odds = np.exp(
            np.minimum(
                gate_logits + np.linspace(-4, 0, self.n_hidden), _OPEN_GATE_LOGIT
            )
        )
        gates = gate_odds / (1 + gate_odds)
        candidates = np.tanh(current_proj + np.roll(lagged_proj, 1, axis=0))
        cumulative_decay = np.cumsum(np.log1p(gate_odds), axis=0)
        day_weights = gates * np.exp(
            cumulative_decay - cumulative_decay[last_day_idx[patient_idx]]
        )
        final_states = np.add.reduceat(
            day_weights * candidates, first_day_idx
        ).swapaxes(0, 1)

        def compute_embedding_gradient(d_proj: np.ndarray) -> np.ndarray:
            return day_codes.transposed_times(d_proj.swapaxes(0, 1))

        def backward(d_logits: np.ndarray) -> Tensors:
            d_candidates = (d_logits @ tensors["output"].mT).swapaxes(0, 1)[
                patient_idx
            ] * day_weights
            d_current_proj = d_candidates * (1 - candidates**2)
            d_log_weights = d_candidates * candidates
            d_lagged_proj = np.roll(d_current_proj, -1, axis=0)
            d_lagged_proj[last_day_idx] = 0
            prefix_sums = np.cumsum(d_log_weights, axis=0) - d_log_weights
            return {
                "gate": compute_embedding_gradient(
                    d_log_weights * (1 - gates)
                    - gates * (prefix_sums - prefix_sums[first_day_idx[patient_idx]])
                ),
                "today": compute_embedding_gradient(d_current_proj),
                "day_before": compute_embedding_gradient(d_lagged_proj),
                "output": final_states.mT @ d_logits,
                "static": static.T @ d_logits,
            }

        return final_states @ tensors["output"] + static @ tensors["static"], backward


def sequence_examples(timelines: Timelines, held_out_from: datetime.date) -> DataFrame:
    """Build case/control examples with a ``days`` column holding each input day's code ids in date order.

    Same-day visits are unordered and are merged, so sequence length is bounded by the number of calendar days.
    """
    codes = timelines.codes
    n_static = len(timelines.layout.static)
    visits_df = timelines.visits(codes.packed(), static_values(timelines))
    daily_df = (
        visits_df.groupBy("eid", "class_id", "diagnosis_event_dt", "event_dt")
        .agg(
            code_ids(codes.merged()).alias("code_ids"),
            elementwise_mean("static", n_static).alias("static"),
        )
        .withColumn("in_history", is_before_diagnosis())
    )

    def aggregate_features(condition: str) -> Column:
        sorted_days = F.sort_array(
            F.collect_list(F.when(F.expr(condition), F.struct("event_dt", "code_ids")))
        )
        return F.struct(
            sorted_days["code_ids"].alias("days"),
            elementwise_mean("static", n_static, condition).alias("static"),
        )

    return build_case_control_examples(
        daily_df,
        aggregate_features("in_history"),
        aggregate_features("true"),
        timelines.spec,
        held_out_from,
    )


def train_sequence_models(
    timelines: Timelines,
    output: str,
    schedule: TrainingSchedule = TrainingSchedule(),
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> ModelRun:
    """Train and save one sequence model per case/control dataset, then score its patients."""
    network = MinimalGru(len(timelines.codes), len(timelines.layout.static))
    return train_and_score(
        network,
        timelines.stored(sequence_examples, held_out_from),
        timelines,
        output,
        schedule,
    )


register_pickle_by_value(__name__)
