"""Build datasets directly from directories of raw CSV deliveries.

These jobs use the same operators as the table-based jobs. Each visit is represented by its two keys
and a single feature, the raw line text, from which the actual features are extracted just before writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.cells import (
    count_non_null,
    count_ones,
    is_one,
    join_matching_names,
    unquote_cell,
)
from prodrome.operators import datasets
from prodrome.operators.census import CASE_CONTROL, MULTICLASS, Census
from prodrome.operators.shaping import repartition_for_parallelism
from prodrome.plans.case_control import report_case_control_inputs, report_datasets
from prodrome.plans.multiclass import report_multiclass
from prodrome.quality.datasets import summarize_case_control
from prodrome.session import run_actions_concurrently
from prodrome.sources.csv_files import write_joined_csv
from prodrome.sources.deliveries import (
    MISSING_CELL_MARKER,
    Delivery,
    is_static_name,
    stage_lines,
    write_quarantine,
)
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import leaving_no_scratch, materialize, require_disjoint_paths


@leaving_no_scratch
def build_multiclass_from_files(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Build the multiclass dataset from raw CSV directories, preserving feature names and raw values.

    Returns a compact view of the written rows: the codes that are set, the number of features in the
    row's source file, and the number of non-null features.
    """
    require_disjoint_paths(spark, output, outcomes, visits)
    study = _StudyDeliveries(spark, outcomes, visits, spec)
    dataset_df = study.with_features(
        datasets.multiclass_rows(study.visit_lines, study.census.cohort(), spec)
    )
    run_actions_concurrently(
        spark,
        lambda: study.write(dataset_df, output),
        lambda: report_multiclass(study.census),
    )

    written_df = _read_joined_output(spark, output, dataset_df).withColumn(
        "cells", F.split("joined", ",")
    )
    present_cells = F.array_remove("cells", MISSING_CELL_MARKER)
    indicator_names = [
        None if is_static_name(name) else name for name in study.features
    ]
    return written_df.select(
        *datasets.MULTICLASS_COLUMNS,
        join_matching_names("cells", is_one, indicator_names).alias("codes"),
        F.size(present_cells).alias("n_features"),
        count_non_null(present_cells).alias("n_filled"),
    )


@leaving_no_scratch
def build_case_control_from_files(
    spark: SparkSession,
    outcomes: str,
    visits: str,
    output: str,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Build the case/control datasets from raw CSV directories and return a summary of the output."""
    require_disjoint_paths(spark, output, outcomes, visits)
    study = _StudyDeliveries(spark, outcomes, visits, spec)
    assigned_df = study.with_features(
        datasets.visits_with_roles(study.visit_lines, study.census.roles(), spec)
    )
    dataset_df = datasets.route_to_targets(assigned_df, spec)
    run_actions_concurrently(
        spark,
        lambda: study.write(dataset_df, output, spec.names),
        lambda: report_case_control_inputs(study.census),
    )

    n_static = sum(map(is_static_name, study.features))
    static_cells = F.split(F.substring_index("joined", ",", -n_static), ",")
    metrics = {
        "n_codes_set": count_ones(
            F.substring_index("joined", ",", len(study.features) - n_static)
        ),
        "n_static_cells": count_non_null(
            F.array_remove(static_cells, MISSING_CELL_MARKER)
        ),
    }
    summary_df = summarize_case_control(
        _read_joined_output(spark, output, dataset_df).withColumns(metrics),
        spec,
        metrics,
    )
    return report_datasets(summary_df).select(
        "disease", "n_cases", "n_controls", "n_total_rows", *metrics
    )


def _read_joined_output(
    spark: SparkSession, output: str, template_df: DataFrame
) -> DataFrame:
    """Read the output back with features left in ``joined``. Source cells contain no commas, so splitting is safe."""
    leading_schema = template_df.drop("target", "joined").schema
    is_data_row = (F.col("value") != "") & ~F.col("value").startswith("eid,event_dt,")
    lines_df = spark.read.text(output, lineSep="\n").filter(is_data_row)
    split_df = lines_df.withColumn(
        "value", F.split("value", ",", len(leading_schema) + 1)
    )
    typed_columns = {
        field.name: unquote_cell(F.get("value", i)).cast(field.dataType)
        for i, field in enumerate(leading_schema)
    }
    joined = F.coalesce(F.get("value", len(leading_schema)), F.lit(MISSING_CELL_MARKER))
    return split_df.withColumns({**typed_columns, "joined": joined}).drop("value")


class _StudyDeliveries:
    """Outcome and visit deliveries, loaded concurrently. Visit lines are staged and their cells counted only once.

    Attributes:
        visit_lines: the accepted visit lines, not yet split into cells.
        features: the source column names to include in a dataset, indicators first.
        census: the per-patient summary of the accepted lines.
    """

    def __init__(
        self, spark: SparkSession, outcomes: str, visits: str, spec: StudySpec
    ):
        def load_outcomes() -> DataFrame:
            self._outcome_files = Delivery.of_outcomes(
                stage_lines(spark, outcomes), spec
            )
            return materialize(self._outcome_files.table(spec.names), "outcomes")

        def load_visits() -> DataFrame:
            self._visit_files = Delivery.of_visits(stage_lines(spark, visits))
            self.features = sorted(
                self._visit_files.feature_names(spec), key=is_static_name
            )
            return self._visit_files.accepted()

        outcomes_df, self.visit_lines = run_actions_concurrently(
            spark, load_outcomes, load_visits
        )
        self.census = Census.take(outcomes_df, self.visit_lines, spec)

    def with_features(self, lines_df: DataFrame) -> DataFrame:
        return self._visit_files.with_csv_text(
            repartition_for_parallelism(lines_df, self._visit_files.lines),
            self.features,
        )

    def write(self, df: DataFrame, output: str, targets: Sequence[str] = ()) -> None:
        """Write the dataset and quarantine rejected files and lines alongside it."""
        n_rows = self.census.n_dataset_rows(CASE_CONTROL if targets else MULTICLASS)
        write_joined_csv(df, self.features, output, targets, n_rows)
        write_quarantine(
            df.sparkSession,
            output,
            outcomes=self._outcome_files,
            visits=self._visit_files,
        )
