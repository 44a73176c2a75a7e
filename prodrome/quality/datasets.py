"""Checks on output datasets: target leakage, conflicting labels and incomplete cases."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.wide import explode_comma_separated, string_array
from prodrome.layout import VisitLayout
from prodrome.operators.cleaning import has_patient_id
from prodrome.operators.datasets import X_ROW, Y_ROW, has_record_type
from prodrome.operators.shaping import with_every
from prodrome.spec import FIBROSIS_STUDY, StudySpec


def find_leaked_codes(
    dataset: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return each target code present as a column, the disease it leaks, and the affected row and patient counts."""
    leaking_indicators = VisitLayout(dataset.columns, spec).leaking
    codes_df = dataset.select(
        F.when(has_patient_id(), F.col("eid")).alias("eid"),
        leaking_indicators.listed().alias("codes"),
    )
    occurrences_df = codes_df.select(
        "eid", explode_comma_separated("codes").alias("code"), F.lit(1).alias("hit")
    )
    disease_by_code = F.map_from_arrays(
        string_array(spec.target_codes), string_array(spec.target_codes.values())
    )
    return (
        with_every(occurrences_df, code=leaking_indicators.codes)
        .groupBy("code")
        .agg(
            F.count("hit").alias("n_rows"), F.count_distinct("eid").alias("n_patients")
        )
        .select(
            "code",
            disease_by_code[F.col("code")].alias("disease"),
            "n_rows",
            "n_patients",
        )
    )


def _label_count_aggregates() -> list[Column]:
    label = F.col("y_label")
    return [
        F.count_if(label == 1).alias("n_case_rows"),
        F.count_if(label == 0).alias("n_control_rows"),
    ]


def _record_type_count_aggregates() -> list[Column]:
    return [
        F.count_if(has_record_type(X_ROW)).alias("n_x"),
        F.count_if(has_record_type(Y_ROW)).alias("n_y"),
    ]


def find_label_overlap(datasets: DataFrame) -> DataFrame:
    """Return patients labelled as both case and control within the same target's dataset."""
    patient_counts_df = datasets.groupBy("target", "eid").agg(
        *_label_count_aggregates()
    )
    return patient_counts_df.filter(
        (F.col("n_case_rows") > 0) & (F.col("n_control_rows") > 0)
    )


def find_incomplete_cases(dataset: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return cohort patients with no ``x_row``, or without exactly one ``y_row``, in a multiclass dataset."""
    counts_df = dataset.groupBy("eid").agg(*_record_type_count_aggregates())
    status = (
        F.when(F.col("n_x") == 0, "no_x_row")
        .when(F.col("n_y") == 0, "no_y_row")
        .when(F.col("n_y") > 1, "several_y_rows")
    )
    patients_df = (
        cohort.select("eid", "disease")
        .join(counts_df, "eid", "left")
        .fillna(0, ["n_x", "n_y"])
    )
    return patients_df.withColumn("status", status).filter(F.col("status").isNotNull())


def summarize_case_control(
    datasets: DataFrame,
    spec: StudySpec = FIBROSIS_STUDY,
    sum_columns: Collection[str] = (),
) -> DataFrame:
    """Count cases, controls, rows and patients violating each validation rule, per disease.

    ``sum_columns`` lists additional columns to sum in the same pass.
    """
    patient_counts_df = datasets.groupBy(F.col("target").alias("disease"), "eid").agg(
        F.count("*").alias("n_total_rows"),
        *_label_count_aggregates(),
        *_record_type_count_aggregates(),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    is_case = F.col("n_case_rows") > 0
    is_control = F.col("n_control_rows") > 0
    return (
        with_every(patient_counts_df, disease=spec.names)
        .groupBy("disease")
        .agg(
            F.count_if(is_case).alias("n_cases"),
            F.count_if(is_control).alias("n_controls"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_total_rows", *sum_columns)
            ),
            F.count_if(is_case & is_control).alias("n_both_labels"),
            F.count_if(is_case & (F.col("n_x") == 0)).alias("n_without_x"),
            F.count_if(is_case & (F.col("n_y") == 0)).alias("n_without_y"),
            F.count_if(is_case & (F.col("n_y") > 1)).alias("n_several_y"),
        )
    )


def validate_case_control_summary(
    summary: DataFrame,
    headers: Mapping[str, list[str]],
    spec: StudySpec = FIBROSIS_STUDY,
    sum_columns: Collection[str] = (),
) -> DataFrame:
    """Add a pass/fail result to `summarize_case_control` output. ``headers`` holds each dataset's column names.

    A dataset passes if it has no target code columns, no patient has both labels, and every case has
    history and a diagnosis visit. Multiple visits on the diagnosis date are reported but allowed.
    """
    leaked_column_counts = [
        len(VisitLayout(headers[name], spec).leaking) for name in spec.names
    ]
    n_leaked_columns = F.map_from_arrays(
        string_array(spec.names), F.lit(leaked_column_counts)
    )[F.col("disease")]
    violation_columns = [
        "n_leaked_columns",
        "n_both_labels",
        "n_without_x",
        "n_without_y",
    ]
    metrics_df = summary.withColumn("n_leaked_columns", n_leaked_columns)
    passed = (F.greatest(*violation_columns) == 0).alias("passed")
    return metrics_df.select(
        "disease",
        "n_cases",
        "n_controls",
        "n_total_rows",
        *violation_columns,
        "n_several_y",
        passed,
        *sum_columns,
    )
