"""Diagnosis code statistics: disease associations, lead times, transitions and patient counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodrome.analysis.histories import DAYS_PER_YEAR
from prodrome.functions.codes import code_ids, explode_ids
from prodrome.functions.wide import explode_comma_separated
from prodrome.layout import VisitLayout
from prodrome.operators.cleaning import filter_valid_rows, with_numeric_features
from prodrome.operators.datasets import is_before_diagnosis
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines, lead_days
from prodrome.spec import FIBROSIS_STUDY, StudySpec

# Sentinel code id added to every patient, so that one aggregation yields both the counts and their denominators.
_ALL_PATIENTS_CODE_ID = -1


def _group_total(count_col: str, *keys: str) -> Column:
    return F.max(
        F.when(F.col("code_id") == _ALL_PATIENTS_CODE_ID, F.col(count_col))
    ).over(Window.partitionBy(*keys))


def code_disease_association(timelines: Timelines) -> DataFrame:
    """Compute the 2x2 contingency table and smoothed odds ratio for each retained code and case/control study.

    Cases use only pre-diagnosis visits, while controls use all visits. Patients are aggregated under
    their assigned disease only; control counts are the overall totals minus the target disease's counts.
    """
    codes = timelines.codes
    patients = (
        timelines.visits(codes.packed())
        .groupBy("eid", F.col("disease").alias("target"))
        .agg(
            F.bool_or(is_before_diagnosis()).alias("eligible"),
            code_ids(codes.merged(is_before_diagnosis())).alias("in_history"),
            code_ids(codes.merged()).alias("ever"),
        )
    )
    is_sentinel = F.col("code_id") == _ALL_PATIENTS_CODE_ID
    is_case = F.when(is_sentinel, F.col("eligible")).otherwise(
        F.array_contains("in_history", F.col("code_id"))
    )
    counts = (
        patients.withColumn(
            "code_id", F.explode(F.array_append("ever", _ALL_PATIENTS_CODE_ID))
        )
        .select("target", "code_id", is_case.alias("as_case"))
        .transform(
            with_every,
            target=timelines.spec.names,
            code_id=range(_ALL_PATIENTS_CODE_ID, len(codes)),
        )
        .groupBy("target", "code_id")
        .agg(
            F.count_if("as_case").alias("cases_with"),
            F.count("as_case").alias("own_patients_with"),
        )
        .withColumn(
            "controls_with",
            F.expr(
                "sum(own_patients_with) OVER (PARTITION BY code_id) - own_patients_with"
            ),
        )
    )
    contingency = counts.select(
        "target",
        codes.name(F.col("code_id")).alias("code"),
        "cases_with",
        (_group_total("cases_with", "target") - F.col("cases_with")).alias(
            "cases_without"
        ),
        "controls_with",
        (_group_total("controls_with", "target") - F.col("controls_with")).alias(
            "controls_without"
        ),
    )
    odds_ratio = "(cases_with + .5D) * (controls_without + .5D) / ((cases_without + .5D) * (controls_with + .5D))"
    return contingency.filter(F.col("code").isNotNull()).withColumn(
        "odds_ratio", F.expr(odds_ratio)
    )


def code_lead_times(timelines: Timelines) -> DataFrame:
    """Compute code prevalence by disease and year before diagnosis, among patients with a visit in that year."""
    codes = timelines.codes
    years_before = F.ceil(lead_days() / DAYS_PER_YEAR).cast("int").alias("years_before")
    patient_years = timelines.history(codes.packed()).groupBy(
        "disease", "eid", years_before
    )
    counts = (
        patient_years.agg(code_ids(codes.merged()).alias("code_ids"))
        .withColumn(
            "code_id", F.explode(F.array_append("code_ids", _ALL_PATIENTS_CODE_ID))
        )
        .groupBy("disease", "years_before", "code_id")
        .agg(F.count("*").alias("n_patients"))
        .withColumn("n_seen", _group_total("n_patients", "disease", "years_before"))
    )
    return counts.filter(F.col("code_id") != _ALL_PATIENTS_CODE_ID).select(
        "disease",
        "years_before",
        codes.name(F.col("code_id")).alias("code"),
        "n_patients",
        "n_seen",
        (F.col("n_patients") / F.col("n_seen")).alias("share"),
    )


def code_transitions(timelines: Timelines) -> DataFrame:
    """Count occurrences and patients for each code transition between consecutive history days, per disease."""
    codes = timelines.codes
    next_bits = F.lead("code_bits").over(Window.partitionBy("eid").orderBy("event_dt"))
    transitions = (
        timelines.history_days()
        .withColumn("next_bits", next_bits)
        .filter(F.col("next_bits").isNotNull())
        # Days with many codes explode into many pairs, so split long histories by year first to reduce skew.
        .repartition("eid", F.year("event_dt"))
        .select(
            "disease",
            "eid",
            code_ids("code_bits").alias("from_ids"),
            code_ids("next_bits").alias("to_ids"),
        )
    )
    pairs = transitions.withColumn("from_id", explode_ids("from_ids")).withColumn(
        "to_id", explode_ids("to_ids")
    )
    counts = pairs.groupBy("disease", "from_id", "to_id").agg(
        F.count("*").alias("n_steps"), F.count_distinct("eid").alias("n_patients")
    )
    from_code = codes.name(F.col("from_id"))
    to_code = codes.name(F.col("to_id"))
    return counts.select(
        "disease",
        from_code.alias("from_code"),
        to_code.alias("to_code"),
        "n_steps",
        "n_patients",
    )


def approx_patients_per_code(
    visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY, precision: int = 13
) -> DataFrame:
    """Return exact visit counts and approximate distinct patient counts per code, by year and overall (``all``).

    Each code and year has a HyperLogLog sketch with 2**precision registers (13 gives about 1%
    error), and the yearly sketches are merged for the total. Patient ids are never shuffled.
    """
    indicators = VisitLayout(visits.columns, spec).indicators
    valid_visits = filter_valid_rows(with_numeric_features(visits), spec)
    visit_codes = valid_visits.select(
        "eid", F.year("event_dt").alias("year"), indicators.listed().alias("codes")
    )
    by_code_year = visit_codes.withColumn(
        "code", explode_comma_separated("codes")
    ).groupBy("code", "year")
    sketches = by_code_year.agg(
        F.count("*").alias("n_visits"),
        F.hll_sketch_agg("eid", precision).alias("patients"),
    )
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    )
    return periods.groupBy("code", "period").agg(
        F.sum("n_visits").alias("n_visits"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )
