"""Jobs that enrich visits with static population features and refresh those features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prodrome.layout import VisitLayout
from prodrome.operators.cleaning import with_numeric_features
from prodrome.operators.enrichment import (
    POPULATION_KEY,
    StaticRefresh,
    enrich,
    select_static_features,
    build_static_lookup,
)
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.quality.inputs import compute_patient_coverage
from prodrome.reporting import report
from prodrome.sources.csv_files import write_csv
from prodrome.sources.tables import read_table, read_visits
from prodrome.storage import leaving_no_scratch, require_disjoint_paths, write_table


@dataclass(frozen=True)
class EnrichmentRun:
    """The enriched visits as written, and their patient coverage against the population table."""

    visits: DataFrame
    coverage: DataFrame


@leaving_no_scratch
def enrich_visits(
    spark: SparkSession,
    visits: str,
    population: str,
    output: str,
    population_key: str = POPULATION_KEY,
    features: Sequence[str] | None = None,
) -> EnrichmentRun:
    """Join static population features (all by default) onto every visit and write the result as CSV.

    A duplicate key in the population table fails the job before anything is written.
    """
    require_disjoint_paths(spark, output, visits, population)
    visits_df = read_visits(spark, visits)
    static_lookup = build_static_lookup(
        select_static_features(read_table(spark, population), population_key, features)
    )
    written_df = write_csv(
        enrich(repartition_for_parallelism(visits_df), static_lookup), output
    )
    return EnrichmentRun(
        written_df,
        report(
            "Patient coverage",
            compute_patient_coverage(written_df, static_lookup.table),
        ),
    )


def refresh_static_features(
    spark: SparkSession,
    visits: str,
    population: str,
    output: str,
    population_key: str = POPULATION_KEY,
) -> DataFrame:
    """Rewrite an enriched visit table as Parquet with current population values, and return the changes."""
    require_disjoint_paths(spark, output, visits, population)
    visits_df, population_df = (
        with_numeric_features(df)
        for df in (read_visits(spark, visits), read_table(spark, population))
    )
    refresh = StaticRefresh(
        population_df, VisitLayout(visits_df.columns).static, population_key
    )
    write_table(refresh.apply(repartition_for_parallelism(visits_df)), output)
    return refresh.changes(visits_df)
