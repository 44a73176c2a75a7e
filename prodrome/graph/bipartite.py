"""Build the bipartite patient-code graph and aggregate features along its edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.codes import code_ids
from prodrome.functions.wide import finite_sql, elementwise_mean, string_array
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines
from prodrome.storage import join_path, materialize, materialized, write_table


@dataclass(frozen=True)
class PatientCodeGraph:
    """The edge table and the two node tables of a saved graph."""

    edges: DataFrame
    patients: DataFrame
    codes: DataFrame


def write_graph(timelines: Timelines, output: str) -> PatientCodeGraph:
    """Write ``edges``, ``patients`` and ``codes`` as Parquet. The node tables include isolated nodes."""
    codes = timelines.codes
    visit_stats = (
        timelines.history(codes.packed())
        .withColumn("code_id", F.explode_outer(code_ids("code_bits")))
        .groupBy("eid", "disease", "class_id", "code_id")
        .agg(
            F.count("*").alias("n_visits"),
            F.min("event_dt").alias("first_dt"),
            F.max("event_dt").alias("last_dt"),
        )
    )
    code = codes.name(F.col("code_id")).alias("code")
    with materialized(visit_stats, "links") as patient_codes:
        edges = patient_codes.filter(F.col("code_id").isNotNull())
        code_nodes = with_every(edges, code_id=range(len(codes)))
        tables = {
            "edges": edges.select("eid", code, "n_visits", "first_dt", "last_dt"),
            "patients": patient_codes.groupBy("eid", "disease", "class_id").agg(
                F.count("code_id").alias("n_codes")
            ),
            "codes": code_nodes.groupBy("code_id", code).agg(
                F.count("eid").alias("n_patients")
            ),
        }
        return PatientCodeGraph(
            **{
                name: write_table(df, join_path(output, name))
                for name, df in tables.items()
            }
        )


def neighbour_feature_means(timelines: Timelines, static_df: DataFrame) -> DataFrame:
    """Return each eligible patient's static features (see `select_static_features`) and their neighbourhood means.

    Values are averaged from patients to codes and back, which avoids a self-join of patients who share a code.
    """
    features = [name for name in static_df.columns if name != "eid"]
    own_values = F.expr(f"array({', '.join(map(finite_sql, features))})").alias(
        "own_value"
    )
    patients = (
        timelines.history_codes()
        .join(static_df, "eid", "left")
        .select("eid", "code_ids", own_values)
    )
    edges = materialize(patients, "patient-features").withColumn(
        "code_id", F.explode_outer("code_ids")
    )
    code_means = edges.groupBy("code_id").agg(
        elementwise_mean("own_value", len(features)).alias("code_value")
    )
    neighbour_means = (
        Lookup.build(code_means, ["code_id"])
        .attach(edges, "left")
        .groupBy("eid", "own_value")
        .agg(elementwise_mean("code_value", len(features)).alias("neighbour_mean"))
        .withColumn("feature", string_array(features))
    )
    return neighbour_means.select(
        "eid", F.inline(F.arrays_zip("feature", "own_value", "neighbour_mean"))
    )
