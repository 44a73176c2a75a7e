"""Graph queries, each of which runs on a folder of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.graph import bipartite, cooccurrence, diffusion, similarity
from prodrome.operators.enrichment import select_static_features
from prodrome.sources.tables import StudyTables
from prodrome.storage import create_scratch_folder


def patient_code_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph of eligible patients and their history codes, and return its edges."""
    return bipartite.write_graph(
        StudyTables(spark, data_dir).timelines, create_scratch_folder(spark, "graph")
    ).edges


def neighbour_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the visit table's static features over each patient's neighbourhood in the graph."""
    tables = StudyTables(spark, data_dir)
    static_df = select_static_features(
        tables.population, features=tables.timelines.layout.static
    )
    return bipartite.neighbour_feature_means(tables.timelines, static_df)


def code_cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code pairs that co-occur in patient histories, with their counts, Jaccard index and lift."""
    return cooccurrence.cooccurrence_edges(StudyTables(spark, data_dir).timelines)


def code_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly co-occurring codes into connected components."""
    return cooccurrence.code_communities(StudyTables(spark, data_dir).timelines)


def code_relevance_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each code's proximity to each disease's patients using a random walk with restart."""
    return diffusion.code_relevance(StudyTables(spark, data_dir).timelines)


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each disease for recently diagnosed patients by propagating the labels of earlier patients."""
    return diffusion.propagate_labels(StudyTables(spark, data_dir).timelines)


def similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to ten nearest neighbours of each eligible patient by similarity of history codes."""
    timelines = StudyTables(spark, data_dir).timelines
    return similarity.similar_patients(timelines.history_codes(), len(timelines.codes))
