"""Queries that train models on a directory of study tables and save them to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.models import (
    comparison,
    graphsage,
    han,
    multiclass,
    risk,
    sequence,
    subtypes,
)
from prodrome.operators.timelines import Timelines
from prodrome.session import map_concurrently
from prodrome.sources.tables import StudyTables
from prodrome.storage import join_path, create_scratch_folder


def multiclass_disease_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each eligible patient's first disease with a multiclass model trained on pre-holdout patients."""
    return multiclass.train_disease_classifier(
        *_timelines_and_output(spark, data_dir)
    ).scores


def per_disease_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the case probability of every patient in each case/control dataset with logistic regression."""
    return risk.train_case_control_models(
        *_timelines_and_output(spark, data_dir)
    ).scores


def code_risk_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's odds ratio for each disease, adjusted for all other codes."""
    return risk.fit_code_models(StudyTables(spark, data_dir).timelines).odds_factors(
        spark
    )


def risk_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each disease's code model on held-out patients with weak, medium and strong regularisation."""
    return risk.compare_penalties(StudyTables(spark, data_dir).timelines)


def score_undiagnosed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every undiagnosed patient with each disease's code model."""
    return risk.screen_undiagnosed(*_timelines_and_output(spark, data_dir))


def patient_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each disease's patients into at most four subtypes by their history codes."""
    return subtypes.patient_subtypes(StudyTables(spark, data_dir).timelines)


def graphsage_disease_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient in each case/control dataset with GraphSAGE."""
    return graphsage.train_graphsage_models(
        *_timelines_and_output(spark, data_dir)
    ).scores


def han_disease_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient in each label table with a graph attention network."""
    return han.train_han_models(*_timelines_and_output(spark, data_dir)).scores


def visit_sequence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient in each case/control dataset with a recurrent model."""
    return sequence.train_sequence_models(
        *_timelines_and_output(spark, data_dir)
    ).scores


def disease_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network family's predicted disease for every eligible held-out patient, based on their history."""
    timelines, model_dir = _timelines_and_output(spark, data_dir)
    trainers = comparison.TRAINERS
    map_concurrently(
        spark,
        lambda family: trainers[family](timelines, join_path(model_dir, family)),
        trainers,
    )
    return comparison.compare_families(
        timelines, model_dir, create_scratch_folder(spark, "predictions")
    ).scores


def _timelines_and_output(spark: SparkSession, data_dir: str) -> tuple[Timelines, str]:
    return StudyTables(spark, data_dir).timelines, create_scratch_folder(
        spark, "models"
    )
