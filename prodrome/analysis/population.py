"""Statistics on static features. A value is missing if it is null, NaN or infinite."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodrome.functions.labels import disease_name, explode_diseases
from prodrome.functions.parsing import is_finite
from prodrome.functions.wide import explode_features, quoted
from prodrome.layout import VisitLayout, field_slot
from prodrome.operators.datasets import is_before_diagnosis, is_target_disease
from prodrome.operators.enrichment import POPULATION_KEY
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines

# Sentinel values for questionnaire answers such as "do not know" and "prefer not to answer".
ANSWER_CODES = (-1, -3, -7, -10)


def first_field_values(population: DataFrame, key: str = POPULATION_KEY) -> DataFrame:
    """Reduce repeated measurements to each patient's first recorded value per field, without a shuffle."""
    by_field = defaultdict(list)
    for name in sorted(VisitLayout(population.columns).static, key=field_slot):
        field_id, instance_no, slot_no = field_slot(name)
        by_field[field_id].append(
            f"struct({field_id}, {instance_no}, {slot_no}, double({quoted(name)}))"
        )
    fields = F.expr(
        f"array({', '.join('array(' + ', '.join(readings) + ')' for readings in by_field.values())})"
    )
    valid_readings = F.transform(
        fields.cast(
            "array<array<struct<field_id: int, instance_no: int, slot_no: int, first_value: double>>>"
        ),
        lambda readings: F.filter(
            readings, lambda reading: is_finite(reading["first_value"])
        ),
    )
    per_field = population.select(key, F.explode(valid_readings).alias("readings"))
    return per_field.select(
        key, F.inline(F.slice("readings", 1, 1)), F.size("readings").alias("n_values")
    )


def feature_profile(population: DataFrame) -> DataFrame:
    """Profile each static feature's completeness, answer codes, range and spread. Answer codes count as values."""
    features = VisitLayout(population.columns).static
    unpivoted = with_every(
        population.select(explode_features(features)), feature=features
    )
    return unpivoted.groupBy("feature").agg(
        F.count("value").alias("n_values"),
        (population.count() - F.count("value")).alias("n_missing"),
        F.count_if(F.col("value").isin(*ANSWER_CODES)).alias("n_answer_codes"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
    )


def feature_balance(timelines: Timelines, static_df: DataFrame) -> DataFrame:
    """Compute the standardized mean difference between cases and controls for each disease and static feature.

    ``static_df`` is the output of `select_static_features`. Moments are computed once per disease
    and then pooled into each study's case and control groups, to avoid duplicating patient rows per study.
    """
    features = VisitLayout(static_df.columns).static
    patients = (
        timelines.visits()
        .groupBy("eid")
        .agg(
            F.max("class_id").alias("class_id"),
            F.bool_or(is_before_diagnosis()).alias("eligible"),
        )
    )
    unpivoted = (
        Lookup.build(patients)
        .attach(static_df)
        .select("class_id", "eligible", explode_features(features))
    )
    strata = (
        unpivoted.groupBy(
            disease_name(F.col("class_id"), timelines.spec).alias("disease"),
            "eligible",
            "feature",
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn("target", explode_diseases(timelines.spec))
        .filter(~is_target_disease() | F.col("eligible"))
        .withColumn("is_case", is_target_disease())
    )
    n = F.col("n")
    mean = F.col("mean")
    group_window = Window.partitionBy("target", "feature", "is_case")
    deviation = mean - F.sum(n * mean).over(group_window) / F.sum(n).over(group_window)
    pooled_stats = F.struct(
        F.sum(n).alias("n"),
        (F.sum(n * mean) / F.sum(n)).alias("mean"),
        F.try_divide(F.sum("squares"), F.sum(n) - 1).alias("variance"),
        (F.min("lowest") < F.max("highest")).alias("varies"),
    )
    group_stats = (
        strata.withColumn("squares", n * (F.col("variance") + deviation * deviation))
        .groupBy("target", "feature", "is_case")
        .agg(pooled_stats.alias("pooled"))
        .transform(with_every, target=timelines.spec.names, feature=features)
        .groupBy("target", "feature")
        .agg(
            F.max(F.when(F.col("is_case"), F.col("pooled"))).alias("cases"),
            F.max(F.when(~F.col("is_case"), F.col("pooled"))).alias("controls"),
        )
    )
    cases = F.col("cases")
    controls = F.col("controls")
    std_diff = F.try_divide(
        cases["mean"] - controls["mean"],
        F.sqrt((cases["variance"] + controls["variance"]) / 2),
    )
    return group_stats.select(
        "target",
        "feature",
        F.coalesce(cases["n"], F.lit(0)).alias("n_cases"),
        F.coalesce(controls["n"], F.lit(0)).alias("n_controls"),
        cases["mean"].alias("case_mean"),
        controls["mean"].alias("control_mean"),
        F.when(cases["varies"] | controls["varies"], std_diff).alias("std_difference"),
    )
