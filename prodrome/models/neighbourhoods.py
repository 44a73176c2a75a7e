"""The cross-partition step of graph neural network message passing, implemented as a Spark aggregation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.batches import register_pickle_by_value
from prodrome.models.examples import NO_LABEL


def node_means(
    train_df: DataFrame, node_ids_col: str, shape: tuple[int, int, int]
) -> np.ndarray:
    """Return the mean ``static`` features of the patients linked to each node, with shape (disease, node, feature).

    ``node_ids_col`` names an array column of node ids. Each disease has its own graph, built from
    the examples labelled for it. Partial aggregation within each task prevents skew from
    high-degree nodes, so neighbour sampling is unnecessary.
    """
    feature_cols = [f"feature_{i}" for i in range(shape[2])]
    sums_df = (
        train_df.withColumn("node", F.explode(node_ids_col))
        .groupBy("node", "labels")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"sum(static[{i}]) AS {name}")
                for i, name in enumerate(feature_cols)
            ),
        )
        .select("*", F.posexplode("labels").alias("class_id", "label"))
        .filter(F.col("label") != NO_LABEL)
        .groupBy("class_id", "node")
        .sum("n", *feature_cols)
    )
    class_ids, node_ids, n_patients, *feature_sums = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    means = np.zeros(shape)
    for i, feature_sum in enumerate(feature_sums):
        means[class_ids, node_ids, i] = feature_sum / n_patients
    return means


register_pickle_by_value(__name__)
