"""Load directories of raw CSV deliveries into typed Parquet tables that downstream jobs can scan efficiently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.cells import (
    count_non_null,
    indicator_value,
    join_matching_names,
    find_unparseable_cells,
)
from prodrome.functions.parsing import number
from prodrome.functions.wide import columns_to_array, quoted
from prodrome.layout import KEYS, PROVENANCE
from prodrome.operators.cleaning import (
    clean_outcomes,
    with_numeric_features,
    with_typed_keys,
)
from prodrome.operators.enrichment import (
    POPULATION_KEY,
    require_unique_patients,
    select_static_features,
)
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.sources.csv_files import scan_csv
from prodrome.sources.deliveries import (
    ROW_COLUMNS,
    Delivery,
    is_static_name,
    stage_lines,
    write_quarantine,
    deduplicate_column_names,
)
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import leaving_no_scratch, require_disjoint_paths, write_table


@leaving_no_scratch
def load_outcome_files(
    spark: SparkSession, outcomes: str, output: str, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Load outcome files into one cleaned Parquet table, recording each row's source file and line."""
    require_disjoint_paths(spark, output, outcomes)
    delivery = Delivery.of_outcomes(stage_lines(spark, outcomes), spec)
    written_df = write_table(
        clean_outcomes(delivery.table(spec.names), spec).drop("positive_count"), output
    )
    write_quarantine(spark, output, outcomes=delivery)
    return written_df


def load_population(
    spark: SparkSession,
    population: str,
    output: str,
    population_key: str = POPULATION_KEY,
    null_tokens: Sequence[str] | None = None,
) -> DataFrame:
    """Load a population CSV export into one Parquet table, renaming the key to ``population_id``.

    All other columns keep their names, and static features are cast to double. A record with the
    wrong number of fields, or a duplicate key, fails the job before anything is written.
    """
    require_disjoint_paths(spark, output, population)
    population_df = scan_csv(
        spark, population, [population_key], null_tokens=null_tokens
    )
    require_unique_patients(
        select_static_features(population_df, population_key, features=[])
    )
    return write_table(
        with_numeric_features(
            population_df.withColumnRenamed(population_key, POPULATION_KEY)
        ),
        output,
    )


@dataclass(frozen=True)
class LoadedVisits:
    """A typed visit table as written, with mappings from source names to output column names."""

    table: DataFrame
    indicators: dict[str, str]
    static: dict[str, str]

    def short_form(self) -> DataFrame:
        """Return each row's keys, set codes, null indicator count, and the count and maximum of its static values."""
        arrays_df = self.table.select(
            *ROW_COLUMNS,
            "load_audit",
            columns_to_array(self.indicators.values(), "tinyint").alias("indicators"),
            columns_to_array(self.static.values()).alias("static"),
        )
        return arrays_df.select(
            *ROW_COLUMNS,
            join_matching_names(
                "indicators", lambda value: value == 1, self.indicators
            ).alias("codes"),
            "load_audit.n_null_indicators",
            F.size(F.array_compact("static")).alias("n_static"),
            F.array_max("static").alias("static_max"),
        )


@leaving_no_scratch
def load_visit_files(
    spark: SparkSession, visits: str, output: str, spec: StudySpec = FIBROSIS_STUDY
) -> LoadedVisits:
    """Load visit files, including invalid rows, into one Parquet table with a typed column per source column.

    Indicators are cast to tinyint and static features to double. ``load_audit`` records what casting
    would lose: the number of indicators that were null in the source, and the raw text of unparseable cells.
    """
    require_disjoint_paths(spark, output, visits)
    delivery = Delivery.of_visits(stage_lines(spark, visits))
    column_mapping = dict(
        zip(
            delivery.value_names,
            deduplicate_column_names(delivery.value_names, [*KEYS, *PROVENANCE]),
        )
    )
    indicators = {
        name: column
        for name, column in column_mapping.items()
        if not is_static_name(name)
    }
    static = {
        name: column for name, column in column_mapping.items() if is_static_name(name)
    }
    lines_df = repartition_for_parallelism(
        with_typed_keys(delivery.accepted(), spec), delivery.lines
    )
    written_df = write_table(
        _cast_feature_columns(
            delivery.with_cells(lines_df, [*indicators, *static]), indicators, static
        ),
        output,
    )
    write_quarantine(spark, output, visits=delivery)
    return LoadedVisits(written_df, indicators, static)


def _cast_feature_columns(
    df: DataFrame, indicators: dict[str, str], static: dict[str, str]
) -> DataFrame:
    """Parse cells as two arrays before expanding them to columns, avoiding thousands of per-column parse expressions."""
    raw_df = df.select(
        *ROW_COLUMNS,
        F.slice("cells", 1, len(indicators)).alias("indicators"),
        F.slice("cells", len(indicators) + 1, len(static)).alias("static"),
        F.size(F.filter("absent", lambda i: i < len(indicators))).alias("n_absent"),
    )
    n_null = len(indicators) - F.col("n_absent") - count_non_null("indicators")
    unparsed_cells = F.concat(
        find_unparseable_cells("indicators", indicator_value, indicators),
        find_unparseable_cells("static", number, static),
    )
    parsed_df = raw_df.select(
        *ROW_COLUMNS,
        F.transform("indicators", indicator_value).alias("indicators"),
        F.transform("static", number).alias("static"),
        F.struct(
            n_null.alias("n_null_indicators"), unparsed_cells.alias("unparsed_cells")
        ).alias("load_audit"),
    )
    return parsed_df.selectExpr(
        *ROW_COLUMNS,
        *(
            f"indicators[{i}] AS {quoted(column)}"
            for i, column in enumerate(indicators.values())
        ),
        *(
            f"static[{i}] AS {quoted(column)}"
            for i, column in enumerate(static.values())
        ),
        "load_audit",
    )
