"""Entry points that run each data-quality check on a directory of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators.cohort import build_eligible_cohort
from prodrome.operators.datasets import (
    build_case_control_rows,
    multiclass_rows,
    build_patient_roles,
)
from prodrome.operators.enrichment import select_static_features
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import union_with_label
from prodrome.quality import datasets, inputs, labels
from prodrome.sources.tables import StudyTables

_VISIT_TABLES = ("visits", "new_visits")
_DATED_TABLES = ("outcomes", "new_outcomes", *_VISIT_TABLES)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event table: rows dropped by cleaning, patients, patient-days, date range and skew."""
    tables = StudyTables(spark, data_dir)
    return union_with_label(
        {
            name: inputs.profile_keys(tables.table(name), tables.spec)
            for name in _DATED_TABLES
        }
    )


def recover_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit dates rejected by the default format, with the optional format that would parse each."""
    tables = StudyTables(spark, data_dir)
    return inputs.find_recoverable_dates(tables.visits, tables.spec)


def check_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the indicators in each visit table are binary, and return their value counts."""
    tables = StudyTables(spark, data_dir)
    return union_with_label(
        {
            name: inputs.count_indicator_values(tables.table(name))
            for name in _VISIT_TABLES
        }
    )


def check_static_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return static features that vary across a patient's visits."""
    tables = StudyTables(spark, data_dir)
    return inputs.find_varying_static_features(tables.visits, tables.spec)


def check_patient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit table's patients with the population, by count and by set membership."""
    tables = StudyTables(spark, data_dir)
    population_df = select_static_features(tables.population)
    return union_with_label(
        {
            name: inputs.compute_patient_coverage(tables.table(name), population_df)
            for name in _VISIT_TABLES
        }
    )


def check_no_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that leak the label in each visit table, with affected row and patient counts."""
    tables = StudyTables(spark, data_dir)
    return union_with_label(
        {
            name: datasets.find_leaked_codes(tables.table(name), tables.spec)
            for name in _VISIT_TABLES
        }
    )


def check_case_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases with no history, no diagnosis visit or multiple diagnosis visits in the multiclass dataset."""
    tables = StudyTables(spark, data_dir)
    cohort = Lookup.build(
        build_eligible_cohort(tables.outcomes, tables.visits, tables.spec)
    )
    return datasets.find_incomplete_cases(
        multiclass_rows(tables.visits, cohort, tables.spec), cohort.table
    )


def binary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected case, control and row counts of each case/control dataset, using only key columns."""
    tables = StudyTables(spark, data_dir)
    roles = Lookup.build(
        build_patient_roles(tables.outcomes, tables.visits, tables.spec)
    )
    case_control_df = build_case_control_rows(tables.visits, roles, tables.spec)
    return datasets.summarize_case_control(case_control_df, tables.spec).select(
        "disease", "n_cases", "n_controls", "n_total_rows"
    )


def ambiguous_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients excluded because their earliest outcome row flags multiple diseases."""
    tables = StudyTables(spark, data_dir)
    return labels.find_ambiguous_patients(tables.outcomes, tables.spec)


def same_day_outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with conflicting rows on their earliest outcome date."""
    tables = StudyTables(spark, data_dir)
    return labels.find_same_day_conflicts(tables.outcomes, tables.spec)


def early_target_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible patients whose history already contains a target code."""
    return labels.early_target_codes(StudyTables(spark, data_dir).timelines)


def outcome_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between outcome flags and visit diagnosis codes."""
    return labels.outcome_code_agreement(StudyTables(spark, data_dir).timelines)
