"""Aggregation of visits into per-patient examples with codes, scaled static features and labels."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import code_ids
from prodrome.functions.labels import disease_name
from prodrome.functions.parsing import finite
from prodrome.functions.wide import finite_sql, elementwise_mean, number_array
from prodrome.operators.datasets import is_before_diagnosis
from prodrome.operators.timelines import Timelines, is_held_out
from prodrome.spec import StudySpec

NO_LABEL = -1

_MAX_Z_SCORE = 5.0


@dataclass(frozen=True)
class ModelInputs:
    """A model's feature names and the scaling parameters fitted to its static features during training."""

    codes: list[str]
    static: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def learn(cls, train_df: DataFrame, timelines: Timelines) -> ModelInputs:
        """Fit each static feature's mean and standard deviation on the training examples."""
        static_cols = timelines.layout.static
        by_feature = train_df.select(
            F.posexplode("static").alias("place", "value")
        ).groupBy("place")
        means = [0.0] * len(static_cols)
        stddevs = [1.0] * len(static_cols)
        for index, mean, stddev in by_feature.agg(
            F.avg("value"), F.stddev_pop("value")
        ).collect():
            if mean is not None and math.isfinite(mean + stddev):
                means[index], stddevs[index] = mean, stddev or 1.0
        return cls(timelines.codes.codes, static_cols, means, stddevs)

    @classmethod
    def learn_from_histories(
        cls, train_df: DataFrame, timelines: Timelines
    ) -> ModelInputs:
        """Run `learn` on the case examples, since only history rows are input to every disease's model."""
        return cls.learn(train_df.filter(F.array_contains("labels", 1)), timelines)

    def scale(self, examples: DataFrame) -> DataFrame:
        """Standardize ``static`` to z-scores, clipping outliers and imputing missing values with the mean."""
        means = number_array(self.means)
        stddevs = number_array(self.deviations)

        def standardize(value: Column, index: Column) -> Column:
            z_score = F.coalesce(
                finite((value - means[index]) / stddevs[index]), F.lit(0.0)
            )
            return F.greatest(
                F.least(z_score, F.lit(_MAX_Z_SCORE)), F.lit(-_MAX_Z_SCORE)
            )

        return examples.withColumn("static", F.transform("static", standardize))


def static_values(timelines: Timelines) -> Column:
    """Return a visit's static features as an array column named ``static``; missing values are null."""
    values_sql = ", ".join(map(finite_sql, timelines.layout.static))
    return F.expr(f"cast(array({values_sql}) AS array<double>)").alias("static")


def one_vs_rest_labels(spec: StudySpec, own: int = 1, other: int = 0) -> Column:
    """Build a ``labels`` array with one entry per disease: ``own`` for the patient's disease, otherwise ``other``."""
    labels = (
        F.when(F.col("class_id") == class_id, own).otherwise(other)
        for class_id in range(len(spec.diseases))
    )
    return F.array(*labels).alias("labels")


def history_examples(timelines: Timelines, held_out_from: datetime.date) -> DataFrame:
    """Build one example per eligible patient from the codes and mean static features of their history."""
    visits = timelines.history(timelines.codes.packed(), static_values(timelines))
    return visits.groupBy(
        "eid", "class_id", is_held_out(held_out_from).alias("held_out")
    ).agg(
        code_ids(timelines.codes.merged()).alias("code_ids"),
        elementwise_mean("static", len(timelines.layout.static)).alias("static"),
    )


def case_control_examples(
    timelines: Timelines, held_out_from: datetime.date
) -> DataFrame:
    """Build case/control examples from the codes and mean static features of each patient's input rows."""
    codes = timelines.codes
    n_static = len(timelines.layout.static)
    visits = timelines.visits(codes.packed(), static_values(timelines)).withColumn(
        "in_history", is_before_diagnosis()
    )

    def aggregate_features(predicate: str) -> Column:
        return F.struct(
            code_ids(codes.merged(F.expr(predicate))).alias("code_ids"),
            elementwise_mean("static", n_static, predicate).alias("static"),
        )

    return build_case_control_examples(
        visits,
        aggregate_features("in_history"),
        aggregate_features("true"),
        timelines.spec,
        held_out_from,
    )


def build_case_control_examples(
    visits: DataFrame,
    history_agg: Column,
    all_visits_agg: Column,
    spec: StudySpec,
    held_out_from: datetime.date,
) -> DataFrame:
    """Represent all case/control datasets with at most two examples per patient.

    The case example is labelled for the patient's own disease and uses the struct aggregated by
    ``history_agg``. The control example is labelled for every other disease and uses ``all_visits_agg``.
    """
    patients = visits.groupBy(
        "eid", "class_id", is_held_out(held_out_from).alias("held_out")
    ).agg(
        F.bool_or("in_history").alias("eligible"),
        history_agg.alias("as_case"),
        all_visits_agg.alias("as_control"),
    )
    roles = F.array(
        F.struct(
            F.col("as_control").alias("inputs"), one_vs_rest_labels(spec, own=NO_LABEL)
        ),
        F.struct(
            F.col("as_case").alias("inputs"), one_vs_rest_labels(spec, other=NO_LABEL)
        ),
    )
    examples = patients.select(
        "eid",
        "held_out",
        F.inline(F.slice(roles, 1, 1 + F.col("eligible").cast("int"))),
    )
    return examples.select("eid", "held_out", "inputs.*", "labels")


def explode_scores_by_target(scored_df: DataFrame, spec: StudySpec) -> DataFrame:
    """Examples with an array of ``scores`` as ``(target, eid, y_label, held_out, score)``, one row per label."""
    exploded = scored_df.select(
        "eid", "held_out", "scores", F.posexplode("labels").alias("class_id", "y_label")
    )
    return exploded.filter(F.col("y_label") != NO_LABEL).select(
        disease_name(F.col("class_id"), spec).alias("target"),
        "eid",
        "y_label",
        "held_out",
        F.col("scores")[F.col("class_id")].alias("score"),
    )


class LabelCount(NamedTuple):
    """Total, labelled and positive row counts for one disease."""

    class_id: int
    n_rows: int
    n_examples: int
    n_positive: int


def label_counts(examples: DataFrame) -> list[LabelCount]:
    """Count the total, labelled and positive rows per disease, in class order. Empty input gives an empty list."""
    by_class = examples.select(
        F.posexplode("labels").alias("class_id", "label")
    ).groupBy("class_id")
    counts = by_class.agg(
        F.count("*"),
        F.count_if(F.col("label") != NO_LABEL),
        F.count_if(F.col("label") == 1),
    )
    return sorted(LabelCount(*row) for row in counts.collect())
