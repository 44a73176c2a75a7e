"""Connected components of a graph, built on a skew-tolerant per-group minimum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from prodrome.storage import materialize


def with_group_minimum(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Add a column with the minimum of ``value`` over all rows with the same key. The key must not be null.

    Rows are salted by their hash to handle skew. The aggregation, which combines map-side before the
    shuffle, also collects each key's salt values, so the minimum is replicated only to those buckets.
    """
    n_salt_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_slice", F.pmod(F.hash(*df.columns), F.lit(n_salt_buckets)))
    groups = salted.groupBy(key).agg(
        F.min(value).alias(output_col), F.collect_set("_slice").alias("_slices")
    )
    minima = groups.select(key, output_col, F.explode("_slices").alias("_slice"))
    return salted.join(minima.hint("merge"), [key, "_slice"]).drop("_slice")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` must be materialized and point from ``node`` to a smaller ``root``. The smallest node of
    a component has no output row. Uses the alternating large-star/small-star algorithm (Kiveris et al.,
    2014), which never increases the edge count and needs O(log² n) iterations. Each iteration is
    materialized, so losing an executor only requires recomputing part of one iteration.
    """
    while True:
        observation = Observation()
        updated_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(
            updated_edges.observe(
                observation, F.count_if("moved").alias("n_moved")
            ).drop("moved"),
            "links",
        )
        if not observation.get["n_moved"]:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    both_directions = F.expr(
        "inline(array(struct(node AS centre, root AS other), struct(root AS centre, node AS other)))"
    )
    neighbours = with_group_minimum(
        edges.select(both_directions), "centre", F.least("centre", "other"), "root"
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("centre"))
    return larger_neighbours.select(
        F.col("other").alias("node"),
        "root",
        (F.col("root") != F.col("centre")).alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    is_minimum = F.col("root") == F.col("least")
    return with_group_minimum(edges, "node", F.col("root"), "least").select(
        F.when(is_minimum, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | ~is_minimum).alias("moved"),
    )
