"""Cohort, summary and sequence queries over a directory of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import cleaning, cohort, datasets, sequences, summaries
from prodrome.operators.joins import Lookup
from prodrome.operators.ordering import with_row_number
from prodrome.sources.tables import StudyTables


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid outcome rows with parsed dates, integer flags and the sum of the flags."""
    tables = StudyTables(spark, data_dir)
    return cleaning.clean_outcomes(tables.outcomes, tables.spec)


def sort_by_patient_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all valid outcome rows, ordered by patient ID as a string, then date, then file order."""
    tables = StudyTables(spark, data_dir)
    sort_columns = ["eid", "event_dt", "row_seq"]
    valid_outcomes = cleaning.filter_valid_rows(
        tables.outcomes.select(*sort_columns), tables.spec
    )
    return with_row_number(valid_outcomes, sort_columns).select(
        "row_no", "row_seq", "eid", "event_dt"
    )


def assign_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a disease and diagnosis date to each patient whose earliest outcome row is unambiguous."""
    tables = StudyTables(spark, data_dir)
    return cohort.assign_disease(tables.outcomes, tables.spec).select(
        *cohort.ASSIGNMENT_COLUMNS
    )


def first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest visit date."""
    tables = StudyTables(spark, data_dir)
    return cohort.get_first_visits(tables.visits, tables.spec).drop("n_visits")


def eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned patients with at least one visit before their diagnosis."""
    tables = StudyTables(spark, data_dir)
    return cohort.build_eligible_cohort(tables.outcomes, tables.visits, tables.spec)


def one_vs_rest_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each assigned patient as a case, a control or excluded in each disease's study."""
    return summaries.assign_one_vs_rest_roles(StudyTables(spark, data_dir).timelines)


def patient_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each patient is included in or excluded from the cohort."""
    patients = _build_dispositions(StudyTables(spark, data_dir)).withColumnRenamed(
        "diagnosis_event_dt", "index_dt"
    )
    return patients.select(
        "eid", "status", "index_dt", "positive_count", "disease", "first_raw_event_dt"
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients retained and excluded by each cohort rule."""
    return summaries.cohort_attrition(_build_dispositions(StudyTables(spark, data_dir)))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per disease before and after the prior-history filter."""
    tables = StudyTables(spark, data_dir)
    assigned_patients = cohort.join_assigned_with_first_visit(
        tables.outcomes, tables.visits, tables.spec
    )
    return summaries.count_patients_by_class(assigned_patients, tables.spec)


def record_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and patients in the multiclass dataset by disease and record type, with totals."""
    return summaries.record_type_summary(
        _build_multiclass_rows(StudyTables(spark, data_dir))
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the multiclass dataset in a deterministic order."""
    tables = StudyTables(spark, data_dir)
    return summaries.dataset_preview(_build_multiclass_rows(tables), spec=tables.spec)


def multiclass_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for a multiclass run, from rows scanned to output rows."""
    tables = StudyTables(spark, data_dir)
    return summaries.multiclass_run_report(tables.outcomes, tables.visits, tables.spec)


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's labelled input visits in date order for each case/control study."""
    return sequences.visit_sequences(StudyTables(spark, data_dir).timelines)


def patient_day_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per eligible patient with their full history as a date-ordered sequence of days."""
    return sequences.serialize_day_sequences(
        sequences.build_day_sequences(StudyTables(spark, data_dir).timelines)
    )


def _build_dispositions(tables: StudyTables) -> DataFrame:
    return cohort.compute_dispositions(
        cohort.build_patient_facts(tables.outcomes, tables.visits, tables.spec),
        tables.spec,
    )


def _build_multiclass_rows(tables: StudyTables) -> DataFrame:
    cohort_lookup = Lookup.build(
        cohort.build_eligible_cohort(tables.outcomes, tables.visits, tables.spec)
    )
    return datasets.multiclass_rows(tables.visits, cohort_lookup, tables.spec)
