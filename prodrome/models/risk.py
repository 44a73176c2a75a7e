"""Per-disease logistic regression models for estimating code odds ratios and scoring new patients."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.errors import InputError
from prodrome.functions.codes import code_ids
from prodrome.functions.wide import number_array
from prodrome.models.evaluation import ModelRun, publish_scores
from prodrome.models.examples import (
    ModelInputs,
    case_control_examples,
    one_vs_rest_labels,
    explode_scores_by_target,
)
from prodrome.models.logistic import LogisticModel, fit_logistic, probability
from prodrome.operators.cleaning import filter_valid_rows
from prodrome.operators.timelines import HOLDOUT_START_DATE, Timelines, is_held_out
from prodrome.storage import (
    join_path,
    materialize,
    materialized,
    read_json,
    write_json,
    write_table,
)

# L2 regularisation strengths: the objective is mean log loss + penalty * sum of squared coefficients.
PENALTIES = {"weak": 0.0005, "medium": 0.005, "strong": 0.05}


@dataclass(frozen=True)
class RiskModels:
    """One model per disease with both positive and negative training examples, plus the shared feature list."""

    inputs: ModelInputs
    by_disease: dict[str, LogisticModel]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        inputs: ModelInputs,
        diseases: list[str],
        penalty: float,
    ) -> RiskModels:
        models = fit_logistic(
            examples_df, len(inputs.codes), len(inputs.static), [penalty]
        )
        return cls(inputs, {diseases[model.class_id]: model for model in models})

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_json(spark, join_path(model_dir, "models.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RiskModels:
        payload = read_json(spark, join_path(model_dir, "models.json"))
        models = {
            disease: LogisticModel(**model)
            for disease, model in payload["by_disease"].items()
        }
        return cls(ModelInputs(**payload["inputs"]), models)

    def odds_factors(self, spark: SparkSession) -> DataFrame:
        """Return the exponentiated coefficients, including the intercept, as ``(disease, term, odds_factor)`` rows."""
        terms = [*self.inputs.codes, *self.inputs.static, "intercept"]
        weights = [
            [*model.code_weights, *model.static_weights, model.intercept]
            for model in self.by_disease.values()
        ]
        columns = {
            "disease": pa.array(
                [disease for disease in self.by_disease for _ in terms], pa.string()
            ),
            "term": pa.array(terms * len(self.by_disease), pa.string()),
            "odds_factor": np.exp(np.ravel(weights)),
        }
        return spark.createDataFrame(pa.table(columns))


def fit_code_models(
    timelines: Timelines, penalty: float = PENALTIES["medium"]
) -> RiskModels:
    """Fit a one-vs-rest model per disease on the history codes of eligible patients."""
    inputs = ModelInputs(timelines.codes.codes, static=[], means=[], deviations=[])
    with materialized(timelines.history_codes(), "histories") as histories_df:
        return RiskModels.fit(
            _build_code_examples(histories_df, timelines),
            inputs,
            timelines.spec.names,
            penalty,
        )


def compare_penalties(
    timelines: Timelines,
    penalties: Mapping[str, float] = PENALTIES,
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit the code models on the training split with each penalty and evaluate them on held-out patients."""
    examples_df = _build_code_examples(
        materialize(timelines.history_codes(), "histories"), timelines
    )
    held_out = is_held_out(held_out_from)
    models = fit_logistic(
        examples_df.filter(~held_out),
        len(timelines.codes),
        0,
        sorted(set(penalties.values())),
    )
    trials = [
        F.struct(
            F.lit(timelines.spec.names[model.class_id]),
            F.lit(penalty_name),
            F.when(
                held_out,
                model.logit()
                * F.when(F.col("class_id") == model.class_id, -1).otherwise(1),
            ),
        )
        for model in models
        for penalty_name, penalty in penalties.items()
        if penalty == model.penalty
    ]
    # "error" is the logit of the incorrect label, or null for training rows.
    errors_df = examples_df.select(
        _explode_structs(trials, "disease string, penalty string, error double")
    )
    error = F.col("error")
    return errors_df.groupBy("disease", "penalty").agg(
        F.count_if(error.isNull()).alias("n_train"),
        F.count(error).alias("n_held_out"),
        F.avg((error + F.abs(error)) / 2 + F.log1p(F.exp(-F.abs(error)))).alias(
            "log_loss"
        ),
        F.avg(probability(error) ** 2).alias("brier"),
    )


def score_undiagnosed(timelines: Timelines, models: RiskModels) -> DataFrame:
    """Score patients who have a valid visit but no valid outcome row, using all of their codes."""
    codes = timelines.codes
    if models.inputs.codes != codes.codes or models.inputs.static:
        raise InputError(
            "the models were trained on other feature columns than these visits' codes"
        )
    patient_codes_df = (
        timelines.valid_visits.select("eid", codes.packed())
        .groupBy("eid")
        .agg(codes.merged().alias("code_bits"))
    )
    diagnosed_df = (
        filter_valid_rows(timelines.outcomes, timelines.spec).select("eid").distinct()
    )
    undiagnosed_df = patient_codes_df.join(diagnosed_df, "eid", "left_anti").select(
        "eid", code_ids("code_bits").alias("code_ids")
    )
    score_structs = (
        F.struct(F.lit(disease), F.size("code_ids"), probability(model.logit()))
        for disease, model in models.by_disease.items()
    )
    return undiagnosed_df.select(
        "eid",
        _explode_structs(score_structs, "disease string, n_codes int, score double"),
    )


def screen_undiagnosed(timelines: Timelines, output: str) -> DataFrame:
    """Fit and save the code models, then reload them and write scores for all undiagnosed patients."""
    fit_code_models(timelines).save(timelines.spark, output)
    scores_df = score_undiagnosed(timelines, RiskModels.load(timelines.spark, output))
    return write_table(scores_df, join_path(output, "scores"))


def train_case_control_models(
    timelines: Timelines,
    output: str,
    penalty: float = PENALTIES["weak"],
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> ModelRun:
    """Train and save one model per case/control dataset on codes and static features, then score its patients.

    A disease missing positive or negative training examples gets no model, and its scores default to 0.5.
    """
    spec = timelines.spec
    with materialized(
        case_control_examples(timelines, held_out_from), "examples"
    ) as examples_df:
        train_df = examples_df.filter(~F.col("held_out"))
        inputs = ModelInputs.learn_from_histories(train_df, timelines)
        RiskModels.fit(inputs.scale(train_df), inputs, spec.names, penalty).save(
            timelines.spark, output
        )

        models = RiskModels.load(timelines.spark, output)
        logits = (
            models.by_disease[name].logit() if name in models.by_disease else F.lit(0.0)
            for name in spec.names
        )
        scored_df = models.inputs.scale(examples_df).withColumn(
            "scores", F.array(*map(probability, logits))
        )
        return publish_scores(
            explode_scores_by_target(scored_df, spec), output, "Case/control models"
        )


def _explode_structs(structs: Iterable[Column], schema: str) -> Column:
    """Explode structs into one row each. The explicit schema covers the empty case, when no model was fitted."""
    return F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))


def _build_code_examples(histories_df: DataFrame, timelines: Timelines) -> DataFrame:
    return histories_df.select(
        "*", number_array([]).alias("static"), one_vs_rest_labels(timelines.spec)
    )
