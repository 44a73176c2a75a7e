"""The co-occurrence graph of codes in patient histories, and the connected components of its strong edges."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.functions.codes import code_ids, explode_ids
from prodrome.operators.timelines import Timelines
from prodrome.storage import materialize


def explode_code_pairs(code_sets: DataFrame) -> DataFrame:
    """Explode each row's ascending ``code_ids`` into one row per pair with ``id_a <= id_b``.

    The set size is bounded by the number of indicator columns, regardless of the number of visits.
    Callers partially aggregate the pairs, so each task shuffles at most one row per pair.
    """
    exploded = code_sets.select(
        "*", explode_ids("code_ids", with_place=True).alias("place", "id_a")
    )
    return exploded.withColumn(
        "id_b", F.explode(F.slice("code_ids", F.col("place") + 1, F.size("code_ids")))
    )


def cooccurrence_edges(timelines: Timelines) -> DataFrame:
    """Return counts, Jaccard index and lift for each code pair that co-occurs in an eligible patient's history."""
    n_both, n_a, n_b = (
        F.col(name).cast("double") for name in ("n_patients", "n_a", "n_b")
    )
    return (
        _pair_counts(timelines)
        .filter(F.col("id_a") < F.col("id_b"))
        .select(
            timelines.codes.name(F.col("id_a")).alias("code_a"),
            timelines.codes.name(F.col("id_b")).alias("code_b"),
            "n_patients",
            "n_same_visit",
            (n_both / (n_a + n_b - n_both)).alias("jaccard"),
            (n_both * F.col("n_eligible") / (n_a * n_b)).alias("lift"),
        )
    )


def code_communities(
    timelines: Timelines,
    min_lift: Fraction = Fraction(2),
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group the history codes into connected components over strong edges, each labelled with its lowest code.

    Spark reduces the histories to the edges that meet both thresholds. The node count is bounded by the
    number of indicator columns, so components are computed on the driver without another pass over the data.
    """
    n_both, n_a, n_b = (
        F.col(name).cast("decimal(18)") for name in ("n_patients", "n_a", "n_b")
    )
    meets_min_lift = _ratio_at_least(n_both * F.col("n_eligible"), n_a * n_b, min_lift)
    is_strong = meets_min_lift & _ratio_at_least(
        n_both, n_a + n_b - n_both, min_jaccard
    )
    edges = (
        _pair_counts(timelines)
        .filter(is_strong | (F.col("id_a") == F.col("id_b")))
        .select("id_a", "id_b")
        .toArrow()
    )
    src_ids = edges["id_a"].to_numpy()
    dst_ids = edges["id_b"].to_numpy()

    component_ids = np.arange(len(timelines.codes))
    while np.any(component_ids[src_ids] != component_ids[dst_ids]):
        np.minimum.at(component_ids, src_ids, component_ids[dst_ids])
        np.minimum.at(component_ids, dst_ids, component_ids[src_ids])

    nodes = np.unique(src_ids)
    names = pa.array(timelines.codes.codes, pa.string())
    communities = component_ids[nodes]
    sizes = np.bincount(communities)[communities].astype(np.int32)
    return timelines.spark.createDataFrame(
        pa.table(
            {
                "code": names.take(nodes),
                "community": names.take(communities),
                "community_size": sizes,
            }
        )
    )


def _ratio_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _pair_counts(timelines: Timelines) -> DataFrame:
    """Count patients and visits per code pair, including self-pairs, and add each code's patient count."""
    codes = timelines.codes
    patterns = materialize(
        timelines.history(codes.packed()).groupBy("eid", "code_bits").count(),
        "visit-patterns",
    )
    histories = patterns.groupBy("eid").agg(
        codes.merged().alias("code_bits"), F.lit(1).alias("n_patients")
    )
    visits = patterns.groupBy("code_bits").agg(F.sum("count").alias("n_same_visit"))
    code_sets = histories.unionByName(visits, allowMissingColumns=True).withColumn(
        "code_ids", code_ids("code_bits")
    )
    pairs = (
        explode_code_pairs(code_sets)
        .groupBy("id_a", "id_b")
        .agg(
            F.count("n_patients").alias("n_patients"),
            F.coalesce(F.sum("n_same_visit"), F.lit(0)).alias("n_same_visit"),
        )
    )
    self_pair_count = F.max(F.when(F.col("id_a") == F.col("id_b"), F.col("n_patients")))
    return pairs.withColumns(
        {
            "n_a": self_pair_count.over(Window.partitionBy("id_a")),
            "n_b": self_pair_count.over(Window.partitionBy("id_b")),
            "n_eligible": F.lit(histories.count()),
        }
    )
