"""Patient history statistics: size, recency and label leakage through sequence length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodrome.analysis.ranks import compare_groups
from prodrome.functions.codes import code_count
from prodrome.functions.labels import explode_diseases
from prodrome.operators.datasets import is_before_diagnosis, is_target_disease
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines, lead_days

DAYS_PER_YEAR = 365


def history_summary(timelines: Timelines) -> DataFrame:
    """Return the size, span, recency and longest gap of each eligible patient's history."""
    previous_day = F.lag("event_dt").over(Window.partitionBy("eid").orderBy("event_dt"))
    days = timelines.history_days().withColumn(
        "gap", F.datediff("event_dt", previous_day)
    )
    return days.groupBy("eid", "disease").agg(
        F.sum("n_visits").alias("n_visits"),
        F.count("*").cast("int").alias("n_days"),
        code_count(timelines.codes.merged()).alias("n_codes"),
        F.max(lead_days()).alias("history_days"),
        F.min(lead_days()).alias("days_since_last"),
        F.max("gap").alias("longest_gap_days"),
        F.sum(
            F.when(lead_days() <= DAYS_PER_YEAR, F.col("n_visits")).otherwise(0)
        ).alias("n_visits_last_year"),
    )


def gap_sensitivity(
    timelines: Timelines, gaps: Sequence[int] = (0, 30, 180, 365, 730)
) -> DataFrame:
    """Count the patients and history rows left per disease after excluding visits in each pre-diagnosis gap."""
    gap_counts = (
        F.struct(
            F.lit(gap).alias("gap_days"), F.count_if(lead_days() > gap).alias("n_rows")
        )
        for gap in gaps
    )
    patients = (
        timelines.history()
        .groupBy("disease", "eid")
        .agg(F.array(*gap_counts).alias("remaining"))
    )
    return (
        patients.select("disease", F.inline("remaining"))
        .transform(with_every, disease=timelines.spec.names, gap_days=gaps)
        .groupBy("disease", "gap_days")
        .agg(
            F.count_if(F.col("n_rows") > 0).alias("n_patients"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_x_rows"),
            F.count_if(F.col("n_rows") == 0).alias("n_lost"),
        )
    )


def approx_lead_quantiles(
    timelines: Timelines,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-disease percentiles of days from history visit to diagnosis, with rank error up to 1/accuracy."""
    quantiles = [percentile / 100 for percentile in percentiles]
    disease_stats = (
        timelines.history()
        .groupBy("disease")
        .agg(
            F.count("*").alias("n_visits"),
            F.percentile_approx(lead_days(), quantiles, accuracy).alias("lead_days"),
        )
    )
    with_percentiles = disease_stats.withColumn("percentile", F.lit(list(percentiles)))
    exploded = with_percentiles.select(
        "disease", "n_visits", F.inline(F.arrays_zip("percentile", "lead_days"))
    )
    return exploded.select("disease", "percentile", "n_visits", "lead_days")


def sequence_length_bias(timelines: Timelines) -> DataFrame:
    """Measure how well sequence length alone separates each study's cases (truncated at diagnosis) from controls."""
    patients = (
        timelines.visits()
        .groupBy("eid", "disease")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if(is_before_diagnosis()).alias("n_history"),
        )
    )
    sequence_lengths = (
        patients.withColumn("target", explode_diseases(timelines.spec))
        .select(
            "target",
            is_target_disease().cast("int").alias("y_label"),
            F.when(is_target_disease(), F.col("n_history"))
            .otherwise(F.col("n_visits"))
            .alias("length"),
        )
        .filter(F.col("length") > 0)
        .transform(with_every, target=timelines.spec.names)
    )
    return compare_groups(sequence_lengths, F.col("length")).withColumnRenamed(
        "lower_share", "shorter_share"
    )
