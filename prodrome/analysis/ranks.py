"""Rank-based comparison of cases and controls without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compare_groups(patients: DataFrame, value: Column) -> DataFrame:
    """Compare ``value`` between cases (``y_label`` 1) and controls (``y_label`` 0) for each ``target``.

    Returns both groups' sizes and exact medians, and ``lower_share``: the fraction of case/control
    pairs in which the case has the lower value, with ties counted as half. All statistics are
    computed from a histogram, so ``value`` should have low cardinality.
    """
    histogram = patients.groupBy("target", value.alias("value")).agg(
        F.count_if(F.col("y_label") == 1).alias("cases"),
        F.count_if(F.col("y_label") == 0).alias("controls"),
    )
    descending_window = Window.partitionBy("target").orderBy(F.desc("value"))
    controls_above = F.sum("controls").over(descending_window) - F.col("controls") / 2
    n_pairs = F.sum("cases").cast("double") * F.sum("controls")
    return (
        histogram.withColumn("pairs_lower", F.col("cases") * controls_above)
        .groupBy("target")
        .agg(
            F.sum("cases").alias("n_cases"),
            F.sum("controls").alias("n_controls"),
            F.percentile("value", 0.5, F.col("cases")).alias("case_median"),
            F.percentile("value", 0.5, F.col("controls")).alias("control_median"),
            F.try_divide(F.sum("pairs_lower"), n_pairs).alias("lower_share"),
        )
    )
