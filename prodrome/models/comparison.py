"""Comparison of saved graph and sequence models on the same patients, using only their pre-diagnosis history."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from prodrome.models import graphsage, han, sequence
from prodrome.models.evaluation import ModelRun, predict_class
from prodrome.models.examples import case_control_examples
from prodrome.models.networks import TrainedNetworks
from prodrome.operators.shaping import union_with_label
from prodrome.operators.timelines import HOLDOUT_START_DATE, Timelines
from prodrome.reporting import report
from prodrome.storage import join_path, write_table

TRAINERS = {
    "graphsage": graphsage.train_graphsage_models,
    "han": han.train_han_models,
    "sequence": sequence.train_sequence_models,
}


def compare_families(
    timelines: Timelines,
    models_dir: str,
    output: str,
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> ModelRun:
    """Predict the disease of every eligible held-out patient with each model family in ``models_dir/<family>``.

    The prediction is the disease whose network scores highest, with ties going to the lowest class id.
    Writes the predictions and reports each family's accuracy and confusion matrix.
    """
    is_case = F.array_contains("labels", 1)
    inputs_by_family = {
        "graphsage": (
            graphsage.GraphSage,
            timelines.stored(case_control_examples, held_out_from).filter(is_case),
        ),
        "han": (
            han.Han,
            timelines.stored(han.labelled_patients, held_out_from).filter("eligible"),
        ),
        "sequence": (
            sequence.MinimalGru,
            timelines.stored(sequence.sequence_examples, held_out_from).filter(is_case),
        ),
    }
    scores_by_family = {
        family: TrainedNetworks.load(
            timelines.spark, join_path(models_dir, family), network_cls
        )
        .for_visits_of(timelines)
        .score(examples.filter("held_out"))
        for family, (network_cls, examples) in inputs_by_family.items()
    }
    predictions = union_with_label(scores_by_family, "model").select(
        "model",
        "eid",
        predict_class("labels").alias("class_id"),
        predict_class("scores"),
        F.array_max("scores").alias("score"),
    )
    saved_predictions = write_table(predictions, output)

    class_ids = list(range(len(timelines.spec.diseases)))
    confusion_matrix = (
        saved_predictions.groupBy("model", "class_id")
        .pivot("predicted_class_id", class_ids)
        .count()
        .fillna(0)
    )
    report(
        "Held-out patients by assigned class (rows) and predicted class (columns)",
        confusion_matrix,
    )
    is_correct = (F.col("predicted_class_id") == F.col("class_id")).cast("double")
    accuracy = saved_predictions.groupBy("model").agg(
        F.count("*").alias("n_held_out"), F.avg(is_correct).alias("accuracy")
    )
    return ModelRun(
        saved_predictions, report("Model families, on held-out patients", accuracy)
    )
