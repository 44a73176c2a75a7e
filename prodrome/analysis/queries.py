"""Queries that compute descriptive statistics from a directory of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.analysis import (
    code_lists,
    codes,
    diseases,
    histories,
    itemsets,
    population,
)
from prodrome.layout import VisitLayout
from prodrome.operators.cohort import compute_dispositions, build_patient_facts
from prodrome.operators.enrichment import select_static_features
from prodrome.sources.tables import StudyTables


def population_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first recorded value for each population field."""
    return population.first_field_values(StudyTables(spark, data_dir).population)


def static_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each static feature's completeness, answer codes, range and spread."""
    return population.feature_profile(StudyTables(spark, data_dir).population)


def static_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standardized mean difference between cases and controls for each disease and static feature."""
    tables = StudyTables(spark, data_dir)
    return population.feature_balance(
        tables.timelines, select_static_features(tables.population)
    )


def patient_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and recency of each eligible patient's history."""
    return histories.history_summary(StudyTables(spark, data_dir).timelines)


def prediction_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cohort attrition when visits shortly before diagnosis are excluded."""
    return histories.gap_sensitivity(StudyTables(spark, data_dir).timelines)


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-disease percentiles of the lead time from history visit to diagnosis."""
    return histories.approx_lead_quantiles(StudyTables(spark, data_dir).timelines)


def sequence_length_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage through sequence length in each case/control dataset."""
    return histories.sequence_length_bias(StudyTables(spark, data_dir).timelines)


def disease_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and timing of transitions from the assigned disease to subsequent diseases."""
    tables = StudyTables(spark, data_dir)
    return diseases.disease_transitions(tables.outcomes, tables.spec)


def incidence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual incidence of each disease among undiagnosed patients under observation."""
    tables = StudyTables(spark, data_dir)
    facts = build_patient_facts(tables.outcomes, tables.visits, tables.spec)
    return diseases.incidence_by_year(compute_dispositions(facts, tables.spec))


def cumulative_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each disease's cumulative incidence by years since the first visit, accounting for competing risks."""
    return diseases.cumulative_incidence(StudyTables(spark, data_dir).timelines)


def code_disease_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each retained code and the case/control label in each dataset."""
    return codes.code_disease_association(StudyTables(spark, data_dir).timelines)


def code_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each code by year before diagnosis."""
    return codes.code_lead_times(StudyTables(spark, data_dir).timelines)


def code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count code transitions between consecutive pre-diagnosis visit days, per disease."""
    return codes.code_transitions(StudyTables(spark, data_dir).timelines)


def approx_code_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients with each code, per year and overall."""
    tables = StudyTables(spark, data_dir)
    return codes.approx_patients_per_code(tables.visits, tables.spec)


def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four codes in patient histories, per disease."""
    return itemsets.frequent_code_sets(StudyTables(spark, data_dir).timelines)


def normalize_icd_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the candidate code lists to column-name format and flag codes with a column in the visit table."""
    tables = StudyTables(spark, data_dir)
    return code_lists.normalize_code_lists(
        tables.table("disease_codes"), VisitLayout(tables.visits.columns).indicators
    )


def code_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much patient history each candidate code list would remove."""
    tables = StudyTables(spark, data_dir)
    return code_lists.compare_code_lists(
        tables.table("disease_codes"), tables.timelines
    )
