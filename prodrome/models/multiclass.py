"""Multiclass model that predicts a patient's first diagnosed disease from their history."""

from __future__ import annotations

import datetime
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.models.evaluation import ModelRun, predict_class
from prodrome.models.examples import ModelInputs, history_examples, one_vs_rest_labels
from prodrome.models.logistic import LogisticModel, fit_multinomial
from prodrome.operators.shaping import build_cartesian_product
from prodrome.operators.timelines import HOLDOUT_START_DATE, Timelines
from prodrome.reporting import report
from prodrome.spec import StudySpec
from prodrome.storage import join_path, materialized, read_json, write_json, write_table


@dataclass(frozen=True)
class DiseaseClassifier:
    """A multinomial logistic regression, stored as one linear model per class plus the feature list."""

    inputs: ModelInputs
    by_class: list[LogisticModel]

    @classmethod
    def fit(
        cls, train_df: DataFrame, inputs: ModelInputs, spec: StudySpec, penalty: float
    ) -> DiseaseClassifier:
        # Add one all-zero example per class to smooth the priors and retain classes missing from the training set.
        smoothing_df = build_cartesian_product(
            train_df.sparkSession, class_id=range(len(spec.diseases))
        ).withColumns(
            {
                "code_ids": F.array().cast("array<int>"),
                "static": F.array_repeat(F.lit(0.0), len(inputs.static)),
            }
        )
        examples_df = inputs.scale(train_df).unionByName(
            smoothing_df, allowMissingColumns=True
        )
        labelled_df = examples_df.select("*", one_vs_rest_labels(spec))
        return cls(
            inputs,
            fit_multinomial(
                labelled_df, len(inputs.codes), len(inputs.static), penalty
            ),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_json(spark, join_path(model_dir, "model.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DiseaseClassifier:
        payload = read_json(spark, join_path(model_dir, "model.json"))
        return cls(
            ModelInputs(**payload["inputs"]),
            [LogisticModel(**model) for model in payload["by_class"]],
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Return the most likely class and its probability for each row from `history_examples`."""
        scored_df = self.inputs.scale(examples_df).withColumn(
            "logits", F.array(*(model.logit() for model in self.by_class))
        )
        sum_exp = F.aggregate(
            "logits",
            F.lit(0.0),
            lambda acc, logit: acc + F.exp(logit - F.array_max("logits")),
        )
        return scored_df.select(
            "eid",
            "class_id",
            "held_out",
            predict_class("logits"),
            (1 / sum_exp).alias("confidence"),
        )


def train_disease_classifier(
    timelines: Timelines,
    output: str,
    penalty: float = 0.002,
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> ModelRun:
    """Fit on the training split, save the model, then reload it to predict a class for every eligible patient."""
    with materialized(
        history_examples(timelines, held_out_from), "examples"
    ) as examples_df:
        train_df = examples_df.filter(~F.col("held_out"))
        inputs = ModelInputs.learn(train_df, timelines)
        DiseaseClassifier.fit(train_df, inputs, timelines.spec, penalty).save(
            timelines.spark, output
        )

        loaded_model = DiseaseClassifier.load(timelines.spark, output)
        predictions_df = write_table(
            loaded_model.predict(examples_df), join_path(output, "scores")
        )
    is_correct = (F.col("predicted_class_id") == F.col("class_id")).cast("double")
    accuracy_df = predictions_df.filter("held_out").agg(
        F.count("*").alias("n_held_out"), F.avg(is_correct).alias("accuracy")
    )
    return ModelRun(
        predictions_df, report("Multiclass model, on held-out patients", accuracy_df)
    )
