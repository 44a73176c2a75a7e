"""Utilities for writing model scores and reporting evaluation metrics on held-out patients."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.analysis.ranks import compare_groups
from prodrome.reporting import report
from prodrome.storage import join_path, write_table

_SCORE_DIGITS = 5


@dataclass(frozen=True)
class ModelRun:
    """The saved per-patient scores and reported evaluation metrics of a model run."""

    scores: DataFrame
    quality: DataFrame


def predict_class(scores_col: str) -> Column:
    """Return the argmax of a score array as ``predicted_class_id``, with ties going to the lowest index."""
    return (
        (F.array_position(scores_col, F.array_max(scores_col)) - 1)
        .cast("int")
        .alias("predicted_class_id")
    )


def held_out_auc(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC per target on held-out patients, with scores rounded to five decimal places."""
    group_stats = compare_groups(
        scores.filter("held_out"), F.round("score", _SCORE_DIGITS)
    )
    return group_stats.select(
        "target", "n_cases", "n_controls", (1 - F.col("lower_share")).alias("auc")
    )


def publish_scores(scores: DataFrame, output: str, title: str) -> ModelRun:
    """Write a model family's per-target scores to ``output/scores`` and report the held-out AUC."""
    saved_scores = write_table(scores, join_path(output, "scores"))
    return ModelRun(
        saved_scores,
        report(f"{title}, on held-out patients", held_out_auc(saved_scores)),
    )
