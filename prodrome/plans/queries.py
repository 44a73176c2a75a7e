"""Run the batch jobs on a directory of study tables, writing output to a scratch directory.

Wide datasets are written in full and returned in `short_form`. To persist the output, call the jobs with explicit paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators.datasets import CASE_CONTROL_COLUMNS, to_multiclass_short_form
from prodrome.operators.shaping import short_form
from prodrome.plans import (
    audits,
    case_control,
    deliveries,
    enrichment,
    incremental,
    loading,
    matching,
    multiclass,
    study,
)
from prodrome.session import map_concurrently
from prodrome.sources.tables import StudyTables
from prodrome.storage import create_scratch_folder


def multiclass_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the multiclass dataset: each eligible patient's labelled visits up to diagnosis."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "outcomes", "visits")
    run = multiclass.build_multiclass(spark, *paths, spec=tables.spec)
    return to_multiclass_short_form(run.dataset, tables.spec)


def case_control_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and validate one case/control dataset per disease."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "outcomes", "visits")
    run = case_control.build_case_control(spark, *paths, spec=tables.spec)
    return short_form(run.datasets, *CASE_CONTROL_COLUMNS)


def case_control_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case/control datasets, read them back, and return a summary and validation result for each."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "outcomes", "visits")
    return case_control.build_case_control(spark, *paths, spec=tables.spec).validation


def disease_label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table of 0/1 labels per disease."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "outcomes")
    return case_control.build_label_tables(spark, *paths, spec=tables.spec)


def matched_control_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each case with up to four sex- and age-matched controls, all truncated at the case's diagnosis date."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "outcomes", "visits", "population")
    return matching.build_matched_sets(
        spark, *paths, population_key=tables.population_key, spec=tables.spec
    )


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all input rows for both dataset jobs, and quarantine those with an invalid id or date."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "outcomes", "visits")
    return audits.account_for_rows(spark, *paths, spec=tables.spec)


def code_list_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the multiclass dataset, and find the features that each candidate code list would have removed."""
    tables = StudyTables(spark, data_dir)
    *input_paths, dataset_path = _prepare_table_paths(tables, "outcomes", "visits")
    multiclass.build_multiclass(spark, *input_paths, dataset_path, spec=tables.spec)
    return audits.audit_code_lists(spark, dataset_path, tables.path("disease_codes"))


def enrich_static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all static population features onto the indicator-only visits and write the result."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "new_visits", "population")
    run = enrichment.enrich_visits(spark, *paths, population_key=tables.population_key)
    return short_form(run.visits, "eid", "event_dt", "batch_no")


def static_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the enriched visits with the population's current static values, and return the changes."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(tables, "visits", "population")
    return enrichment.refresh_static_features(
        spark, *paths, population_key=tables.population_key
    )


def study_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full study from all deliveries, and return counts for each output."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(
        tables, "outcomes", "new_outcomes", "visits", "new_visits", "population"
    )
    return study.rebuild_study(
        spark, *paths, population_key=tables.population_key, spec=tables.spec
    )


def cohort_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cohort, merge the incremental deliveries into it, and return the changes."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(
        tables, "outcomes", "visits", "new_outcomes", "new_visits"
    )
    return incremental.upsert_cohort(spark, *paths, spec=tables.spec)


def multiclass_dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the multiclass dataset, and replace the rows of patients affected by the incremental deliveries."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_table_paths(
        tables, "outcomes", "visits", "new_outcomes", "new_visits", "population"
    )
    refreshed_df = incremental.refresh_multiclass(
        spark, *paths, population_key=tables.population_key, spec=tables.spec
    )
    return to_multiclass_short_form(refreshed_df, tables.spec)


def csv_outcomes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw outcome files into one cleaned, typed table."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_csv_paths(tables, "outcome_csv")
    return loading.load_outcome_files(spark, *paths, spec=tables.spec)


def csv_visits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full-width visit files into one typed table."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_csv_paths(tables, "visit_csv")
    return loading.load_visit_files(spark, *paths, spec=tables.spec).short_form()


def multiclass_dataset_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-width multiclass CSV dataset from the raw files."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_csv_paths(tables, "outcome_csv", "visit_csv")
    return deliveries.build_multiclass_from_files(spark, *paths, spec=tables.spec)


def case_control_datasets_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full-width case/control CSV datasets from the raw files, and summarise them."""
    tables = StudyTables(spark, data_dir)
    paths = _prepare_csv_paths(tables, "outcome_csv", "visit_csv")
    return deliveries.build_case_control_from_files(spark, *paths, spec=tables.spec)


def _prepare_table_paths(tables: StudyTables, *names: str) -> list[str]:
    return [*map(tables.path, names), create_scratch_folder(tables.spark, "output")]


def _prepare_csv_paths(tables: StudyTables, *archives: str) -> list[str]:
    return [
        *map_concurrently(tables.spark, tables.unpacked, archives),
        create_scratch_folder(tables.spark, "output"),
    ]
