"""Checks on labels: ambiguous outcomes and inconsistencies between outcomes and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.labels import flagged_diseases, single_disease
from prodrome.layout import KEYS
from prodrome.operators.cleaning import clean_outcomes, get_file_order_columns
from prodrome.operators.cohort import get_index_rows
from prodrome.operators.timelines import Timelines, lead_days
from prodrome.spec import FIBROSIS_STUDY, StudySpec


def find_ambiguous_patients(
    outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return patients excluded from the study because the flags on their index row sum to more than 1."""
    ambiguous_df = get_index_rows(outcomes, spec).filter(F.col("positive_count") > 1)
    return ambiguous_df.select(
        *KEYS,
        "positive_count",
        F.array_join(flagged_diseases(spec), ",").alias("diseases"),
    )


def find_same_day_conflicts(
    outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return patients with conflicting flags on their earliest outcome date, whose label may depend on file order."""
    cleaned_df = clean_outcomes(outcomes, spec)
    variants_df = (
        cleaned_df.groupBy(*KEYS, *spec.flags)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*get_file_order_columns(cleaned_df), *spec.flags)).alias(
                "first_place"
            ),
        )
        .withColumn("verdict", F.coalesce(single_disease(spec), F.lit("unassigned")))
    )
    patient_days_df = variants_df.groupBy(*KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.min_by("verdict", "first_place").alias("chosen"),
        (F.min("verdict") != F.max("verdict")).alias("order_matters"),
    )
    earliest_df = (
        patient_days_df.groupBy("eid")
        .agg(F.min(F.struct(*patient_days_df.columns[1:])).alias("day"))
        .select("eid", "day.*")
    )
    return earliest_df.filter(F.col("n_variants") > 1)


def early_target_codes(timelines: Timelines) -> DataFrame:
    """Return eligible patients with a target code in their history, a sign of a late date or wrong first disease."""
    coded_diseases = (
        F.when(timelines.layout.revealing(disease).any_set(), disease.name)
        for disease in timelines.spec.diseases
    )
    coded_visits_df = timelines.history(
        F.concat_ws(",", *coded_diseases).alias("coded")
    ).filter(F.col("coded") != "")
    return (
        coded_visits_df.withColumn("code_disease", F.explode(F.split("coded", ",")))
        .groupBy("eid", "code_disease", "disease")
        .agg(
            F.min("event_dt").alias("first_code_dt"),
            F.max(lead_days()).alias("days_early"),
            F.count("*").alias("n_visits"),
        )
    )


def outcome_code_agreement(timelines: Timelines) -> DataFrame:
    """Count patient-days with an outcome flag, a visit code or both, per disease. Includes ineligible patients."""
    diseases = timelines.spec.diseases
    flags_df = clean_outcomes(timelines.outcomes, timelines.spec).select(
        *KEYS,
        *(
            (F.col(disease.flag) > 0).alias(f"flagged_{disease.flag}")
            for disease in diseases
        ),
    )
    codes_df = timelines.valid_visits.select(
        *KEYS,
        F.lit(True).alias("visited"),
        *(
            timelines.layout.revealing(disease).any_set().alias(f"coded_{disease.flag}")
            for disease in diseases
        ),
    )
    combined_df = flags_df.unionByName(codes_df, allowMissingColumns=True).fillna(False)
    patient_days_df = combined_df.groupBy(*KEYS).agg(
        *(
            F.bool_or(name).alias(name)
            for name in combined_df.columns
            if name not in KEYS
        )
    )
    summary_structs = []
    for disease in diseases:
        is_flagged = F.col(f"flagged_{disease.flag}")
        is_coded = F.col(f"coded_{disease.flag}")
        summary_structs.append(
            F.struct(
                F.lit(disease.name).alias("disease"),
                F.count_if(is_flagged & is_coded).alias("n_both"),
                F.count_if(is_flagged & F.col("visited") & ~is_coded).alias(
                    "n_flagged_uncoded"
                ),
                F.count_if(is_flagged & ~F.col("visited")).alias("n_flagged_no_visit"),
                F.count_if(is_coded & ~is_flagged).alias("n_coded_only"),
            )
        )
    return patient_days_df.agg(F.array(*summary_structs).alias("lines")).select(
        F.inline("lines")
    )
