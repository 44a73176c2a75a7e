"""Exact summary counts for a cohort and its datasets.

Rows are aggregated per patient first, so distinct patient counts reduce to simple sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.labels import explode_diseases
from prodrome.layout import VisitLayout
from prodrome.operators import datasets
from prodrome.operators.cleaning import has_patient_id, filter_valid_rows
from prodrome.operators.datasets import X_ROW, Y_ROW, is_target_disease, has_record_type
from prodrome.operators.ordering import get_top_n_rows
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines
from prodrome.spec import FIBROSIS_STUDY, StudySpec

ALL = "all"

# Cohort rules in the order they are applied, as (step name, status of the excluded patients).
_ATTRITION_STEPS = (
    ("with_outcome", "no_outcome"),
    ("any_disease", "no_disease"),
    ("single_disease", "ambiguous"),
    ("with_visits", "no_visits"),
    ("seen_by_diagnosis", "before_first_visit"),
    ("with_history", "at_first_visit"),
)


def get_distinct_patients(df: DataFrame) -> DataFrame:
    """Return the distinct patient IDs, regardless of whether their rows have valid dates."""
    return df.filter(has_patient_id()).select("eid").distinct()


def profile_outcomes(
    outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return a single row with the counts of valid outcome rows and their distinct patients."""
    valid_outcomes = filter_valid_rows(outcomes, spec)
    return valid_outcomes.agg(
        F.count("*").alias("outcome_rows"),
        F.count_distinct("eid").alias("outcome_patients"),
    )


def cohort_attrition(dispositions: DataFrame) -> DataFrame:
    """Count the patients retained and excluded by each cohort rule, starting from those with an outcome."""
    status = F.col("status")
    steps, excluded_statuses = [], []
    for step_no, (step_name, excluded_status) in enumerate(_ATTRITION_STEPS, start=1):
        excluded_statuses.append(excluded_status)
        steps.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(step_name).alias("step_name"),
                F.count_if(~status.isin(*excluded_statuses)).alias("n_patients"),
                F.count_if(status == excluded_status).alias("n_excluded"),
            )
        )
    return (
        dispositions.filter(status != "no_outcome")
        .agg(F.array(*steps).alias("steps"))
        .select(F.inline("steps"))
    )


def count_patients_by_class(
    assigned_patients: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Count patients per disease before and after the prior-history filter, numbering rows by disease name."""
    counts = assigned_patients.groupBy("disease", "class_id").agg(
        F.count("*").alias("n_assigned"), F.count_if("eligible").alias("n_eligible")
    )
    numbered_counts = get_top_n_rows(counts, ["disease"], len(spec.diseases))
    return numbered_counts.select(
        "disease", "class_id", "row_no", "n_assigned", "n_eligible"
    )


def record_type_summary(dataset: DataFrame) -> DataFrame:
    """Count rows and patients in a multiclass dataset by disease and record type, with totals under ``all``."""
    count_exprs = F.count_if(has_record_type(X_ROW)).alias("n_x"), F.count_if(
        has_record_type(Y_ROW)
    ).alias("n_y")
    return aggregate_record_type_counts(
        dataset.groupBy("disease", "eid").agg(*count_exprs)
    )


def aggregate_record_type_counts(case_counts: DataFrame) -> DataFrame:
    """Build the `record_type_summary` output from each case's ``disease`` and row counts, ``n_x`` and ``n_y``."""
    patient_counts = case_counts.selectExpr(
        "disease", f"n_x AS {X_ROW}", f"n_y AS {Y_ROW}", f"n_x + n_y AS `{ALL}`"
    )
    unpivoted_counts = (
        patient_counts.unpivot("disease", [X_ROW, Y_ROW, ALL], "record_type", "n_rows")
        .filter(F.col("n_rows") > 0)
        .withColumn("disease", F.explode(F.array("disease", F.lit(ALL))))
    )
    return (
        with_every(unpivoted_counts, disease=[ALL], record_type=[ALL], n_rows=[0])
        .groupBy("disease", "record_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if(F.col("n_rows") > 0).alias("n_patients"),
        )
    )


def dataset_preview(
    dataset: DataFrame, n_rows: int = 10, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return the first rows of a multiclass dataset, ordered deterministically by patient, date and codes."""
    codes = VisitLayout(datasets.get_feature_columns(dataset, spec), spec).kept.listed()
    projected_df = dataset.select(*datasets.MULTICLASS_COLUMNS, codes.alias("codes"))
    return get_top_n_rows(projected_df, ["eid", "event_dt", "codes"], n_rows)


def count_visits_per_patient(timelines: Timelines) -> DataFrame:
    """Count each assigned patient's valid visits: total, pre-diagnosis (``n_x``) and on the diagnosis day (``n_y``)."""
    counts = (
        timelines.visits()
        .groupBy("eid")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if(datasets.is_before_diagnosis()).alias("n_x"),
            F.count_if(datasets.is_on_diagnosis_day()).alias("n_y"),
        )
    )
    return timelines.assigned.table.join(counts, "eid", "left").fillna(
        0, ["n_visits", "n_x", "n_y"]
    )


def assign_one_vs_rest_roles(timelines: Timelines) -> DataFrame:
    """Return each assigned patient's role and row count in each case/control study."""
    patients = count_visits_per_patient(timelines).withColumn(
        "target", explode_diseases(timelines.spec)
    )
    is_control = ~is_target_disease()
    is_case = F.col("n_x") > 0
    role = F.when(is_control, "control").when(is_case, "case").otherwise("left_out")
    n_rows = (
        F.when(is_control, F.col("n_visits"))
        .when(is_case, F.col("n_x") + F.col("n_y"))
        .otherwise(0)
    )
    return patients.select("target", "eid", role.alias("role"), n_rows.alias("n_rows"))


def multiclass_run_report(
    outcomes: DataFrame, visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Compute a single row of multiclass run metrics from the key columns only, without writing the dataset."""
    timelines = Timelines(outcomes, visits, spec)
    n_x = F.col("n_x")
    n_y = F.when(n_x > 0, F.col("n_y"))
    cohort_counts = count_visits_per_patient(timelines).agg(
        F.count("*").alias("assigned_patients"),
        F.count_if(n_x > 0).alias("x_patients"),
        F.count_if(n_y > 0).alias("y_patients"),
        F.sum(n_x).alias("x_rows"),
        F.sum(n_y).alias("y_rows"),
    )
    scan_counts = visits.agg(F.count("*").alias("visit_rows_scanned"))
    n_leakage_columns = len(timelines.layout.leaking)
    return _combine_counts(
        profile_outcomes(outcomes, spec), scan_counts, cohort_counts
    ).select(
        "outcome_rows",
        "outcome_patients",
        "visit_rows_scanned",
        "assigned_patients",
        F.col("x_patients").alias("eligible_patients"),
        F.lit(n_leakage_columns).alias("columns_removed"),
        F.lit(len(visits.columns) - n_leakage_columns).alias("columns_kept"),
        "x_patients",
        "y_patients",
        "x_rows",
        "y_rows",
        (F.col("x_rows") + F.col("y_rows")).alias("output_rows"),
    )


def _combine_counts(counts_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine single-row count DataFrames column-wise, replacing nulls with 0."""
    for other_df in other_dfs:
        counts_df = counts_df.unionByName(other_df, allowMissingColumns=True)
    return counts_df.agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts_df.columns)
    )
