"""Frequent itemset mining on the codes in patient histories, per disease."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import explode_ids
from prodrome.functions.labels import disease_name
from prodrome.operators.joins import Lookup
from prodrome.operators.timelines import Timelines
from prodrome.storage import materialize


def frequent_code_sets(
    timelines: Timelines,
    max_size: int = 4,
    min_patients: int = 4,
    min_support: Fraction = Fraction(5, 100),
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` history codes among each disease's eligible patients.

    As in Apriori, each pass extends only the frequent itemsets by one code, for all diseases at once.
    MLlib's FP-growth has no itemset size limit: four patients sharing thirty codes would yield a billion itemsets.
    """
    histories = (
        timelines.history_codes()
        .groupBy("class_id", "code_ids")
        .agg(F.count("*").alias("n_patients"))
    )
    histories = materialize(histories, "histories")
    class_sizes = dict(histories.groupBy("class_id").sum("n_patients").collect())
    totals = [
        class_sizes.get(class_id, 0) for class_id in range(len(timelines.spec.diseases))
    ]
    min_count = F.lit(
        [max(min_patients, math.ceil(total * min_support)) for total in totals]
    )[F.col("class_id")]

    candidates = histories.select(
        "class_id",
        "n_patients",
        F.array().cast("array<int>").alias("prefix"),
        F.col("code_ids").alias("rest"),
    )
    levels = []
    for _ in range(max_size):
        frequent = (
            candidates.withColumn("code_id", F.explode("rest"))
            .groupBy("class_id", "prefix", "code_id")
            .agg(F.sum("n_patients").alias("n_patients"))
            .filter(F.col("n_patients") >= min_count)
            .groupBy("class_id", "prefix")
            .agg(F.collect_list(F.struct("code_id", "n_patients")).alias("extensions"))
        )
        level = Lookup.build(frequent, ["class_id", "prefix"])
        levels.append(level.table)
        candidates = _extend_prefixes(level.attach(candidates))

    itemsets = reduce(DataFrame.union, levels[1:]).select(
        "class_id", "prefix", F.inline("extensions")
    )
    return itemsets.select(
        disease_name(F.col("class_id"), timelines.spec).alias("disease"),
        timelines.codes.names(F.array_append("prefix", F.col("code_id"))).alias(
            "code_set"
        ),
        (F.size("prefix") + 1).alias("set_size"),
        "n_patients",
        (F.col("n_patients") / F.lit(totals)[F.col("class_id")]).alias("support"),
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Append each frequent extension to its prefix, keeping only the subsequent frequent extensions in ``rest``."""
    pruned = candidates.withColumn(
        "rest", F.array_intersect("rest", "extensions.code_id")
    )
    return pruned.select(
        "*", explode_ids("rest", with_place=True).alias("place", "code_id")
    ).select(
        "class_id",
        "n_patients",
        F.array_append("prefix", F.col("code_id")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )
