"""Run the full study as one resumable job: merged visits, multiclass and case/control datasets, and label tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome import storage
from prodrome.functions.wide import quoted, sum_terms
from prodrome.layout import VisitLayout
from prodrome.operators.census import Census
from prodrome.operators.cleaning import append_outcomes, has_patient_id
from prodrome.operators.enrichment import (
    POPULATION_KEY,
    append_visits,
    align_to_visit_schema,
)
from prodrome.operators.shaping import repartition_for_parallelism, with_every
from prodrome.plans.case_control import (
    validate_written_datasets,
    write_case_control,
    write_label_tables,
)
from prodrome.plans.multiclass import write_multiclass
from prodrome.reporting import report
from prodrome.session import map_concurrently, run_once
from prodrome.sources.tables import read_outcomes, read_table, read_visits
from prodrome.spec import FIBROSIS_STUDY, StudySpec

log = logging.getLogger(__name__)

_INVENTORY_COLUMNS = ("dataset", "n_rows", "n_patients", "n_static_cells")


@storage.leaving_no_scratch
def rebuild_study(
    spark: SparkSession,
    outcomes: str,
    new_outcomes: str,
    visits: str,
    new_visits: str,
    population: str,
    output: str,
    population_key: str = POPULATION_KEY,
    spec: StudySpec = FIBROSIS_STUDY,
) -> DataFrame:
    """Build all study outputs from all deliveries, and return counts for each output.

    Writes ``ehr`` (Parquet), ``multiclass``, ``case_control`` and ``labels`` (CSV) under ``output``.
    On restart, the job skips stages that already completed with the same inputs.
    """
    inputs = (outcomes, new_outcomes, visits, new_visits, population)
    storage.require_disjoint_paths(spark, output, *inputs)
    initial_visits = read_visits(spark, visits)
    incoming_visits = read_visits(spark, new_visits)
    population_df = read_table(
        spark, population, [population_key, *VisitLayout(initial_visits.columns).static]
    )
    all_outcomes = append_outcomes(
        read_outcomes(spark, outcomes, spec),
        read_outcomes(spark, new_outcomes, spec),
        spec,
    )

    def read_merged_visits() -> DataFrame:
        return spark.read.parquet(storage.join_path(output, "ehr"))

    @run_once
    def get_census() -> Census:
        return Census.take(all_outcomes, read_merged_visits(), spec)

    def ehr(folder: str) -> DataFrame:
        merged_visits = append_visits(
            repartition_for_parallelism(initial_visits),
            align_to_visit_schema(
                initial_visits, incoming_visits, population_df, population_key
            ),
        )
        return _build_inventory(
            storage.write_table(merged_visits, folder), F.lit("ehr"), ["ehr"]
        )

    def multiclass(folder: str) -> DataFrame:
        written_df = write_multiclass(
            all_outcomes, read_merged_visits(), folder, spec, get_census()
        ).dataset
        return _build_inventory(written_df, F.lit("multiclass"), ["multiclass"])

    def case_control(folder: str) -> DataFrame:
        # These are by far the largest outputs, so validate and count them in a single pass.
        written_df = write_case_control(
            all_outcomes, read_merged_visits(), folder, spec, get_census()
        )
        return validate_written_datasets(
            _with_static_count(written_df), folder, spec, ["n_static_cells"]
        ).selectExpr(
            "concat('dataset_', disease)",
            "n_total_rows",
            "n_cases + n_controls - n_both_labels",
            "n_static_cells",
        )

    def labels(folder: str) -> DataFrame:
        written_df = write_label_tables(all_outcomes, folder, spec)
        return _build_inventory(
            written_df,
            F.concat(F.lit("labels_"), "target"),
            [f"labels_{name}" for name in spec.names],
        )

    fingerprints = map_concurrently(
        spark, lambda path: storage.fingerprint(spark, path), inputs
    )
    tracker = _StageTracker(spark, output, [repr(spec), population_key, *fingerprints])
    stage_counts = [
        tracker.run(ehr),
        *map_concurrently(spark, tracker.run, [multiclass, case_control, labels]),
    ]
    inventory = pa.Table.from_pylist([row for rows in stage_counts for row in rows])
    return report("Outputs of the study", spark.createDataFrame(inventory))


def _with_static_count(df: DataFrame) -> DataFrame:
    non_null_exprs = [
        f"int({quoted(name)} IS NOT NULL)" for name in VisitLayout(df.columns).static
    ]
    return df.withColumn("n_static_cells", sum_terms(non_null_exprs))


def _build_inventory(
    written_df: DataFrame, dataset: Column, names: list[str]
) -> DataFrame:
    """Count rows, patients and non-null static cells per named output; ``dataset`` identifies each row's output."""
    by_patient = _with_static_count(written_df).groupBy(dataset.alias("dataset"), "eid")
    return (
        by_patient.agg(
            F.count("*").alias("n_rows"),
            F.sum("n_static_cells").alias("n_static_cells"),
        )
        .transform(with_every, dataset=names)
        .groupBy("dataset")
        .agg(F.sum("n_rows"), F.count_if(has_patient_id()), F.sum("n_static_cells"))
        .fillna(0)
    )


class _StageTracker:
    """Tracks completed stages, their inputs and their output counts in ``<output>/_stages``."""

    def __init__(self, spark: SparkSession, output: str, inputs: list[str]):
        self._spark = spark
        self._output = output
        self._inputs = inputs

    def run(self, stage: Callable[[str], DataFrame]) -> list[dict]:
        """Run a stage unless it is up to date, and return its counts. ``stage.__name__`` names its output folder."""
        folder = storage.join_path(self._output, stage.__name__)
        marker_path = storage.join_path(
            self._output, "_stages", f"{stage.__name__}.json"
        )
        state = self._read_marker(marker_path)
        if state.get("inputs") == self._inputs and storage.exists(self._spark, folder):
            log.info("Stage %s is already finished", stage.__name__)
            return state["inventory"]
        storage.write_json(self._spark, marker_path, {})
        inventory = stage(folder).toDF(*_INVENTORY_COLUMNS).toArrow().to_pylist()
        storage.write_json(
            self._spark, marker_path, {"inputs": self._inputs, "inventory": inventory}
        )
        return inventory

    def _read_marker(self, marker_path: str) -> dict:
        if not storage.exists(self._spark, marker_path):
            return {}
        try:
            return storage.read_json(self._spark, marker_path)
        except json.JSONDecodeError:
            log.warning("%s was cut off; its stage is run again", marker_path)
            return {}
