"""Disease incidence over time and transitions between diseases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodrome.analysis.histories import DAYS_PER_YEAR
from prodrome.functions.labels import flagged_diseases
from prodrome.operators.cleaning import clean_outcomes
from prodrome.operators.cohort import assign_disease, get_index_rows, with_diagnosis
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import with_every
from prodrome.operators.timelines import Timelines
from prodrome.spec import FIBROSIS_STUDY, StudySpec


def disease_transitions(
    outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return the patient count, share and median days to onset for each pair of assigned and subsequent disease."""
    assignments = Lookup.build(
        assign_disease(outcomes, spec).select("eid", "diagnosis_event_dt", "disease")
    )
    onsets = (
        assignments.attach(clean_outcomes(outcomes, spec))
        .filter(F.col("event_dt") > F.col("diagnosis_event_dt"))
        .withColumn("later_disease", F.explode(flagged_diseases(spec)))
        .filter(F.col("later_disease") != F.col("disease"))
        .groupBy("eid", "disease", "later_disease")
        .agg(F.min(F.datediff("event_dt", "diagnosis_event_dt")).alias("days"))
    )
    # The exact median keeps one counter per distinct number of days, not one per patient.
    pairs = onsets.groupBy("disease", "later_disease").agg(
        F.count("*").alias("n_patients"), F.median("days").alias("median_days")
    )
    cohort_sizes = assignments.table.groupBy("disease").agg(
        F.count("*").alias("n_assigned")
    )
    share = (F.col("n_patients") / F.col("n_assigned")).alias("share")
    return pairs.join(cohort_sizes, "disease").select(
        "disease", "later_disease", "n_patients", share, "median_days"
    )


def incidence_by_year(dispositions: DataFrame) -> DataFrame:
    """Compute the annual incidence of each disease among patients at risk on 1 January.

    A patient is at risk from the year after their first visit through the year of their first
    outcome row. Each contributes +1 on entering the risk set and -1 on leaving it, and a cumulative
    sum over the small number of calendar years gives the number at risk.
    """
    entry_year = F.year("first_raw_event_dt") + 1
    last_year = F.year("diagnosis_event_dt")
    ever_at_risk = dispositions.filter(entry_year <= F.coalesce(last_year, entry_year))
    risk_periods = ever_at_risk.groupBy(
        entry_year.alias("entry_year"), last_year.alias("last_year"), "disease"
    ).count()
    events = risk_periods.selectExpr("""stack(3,
            entry_year,    NULL,    0L,    count,
            last_year,     disease, count, 0L,
            last_year + 1, NULL,    0L,    -count
        ) AS (calendar_year, disease, n_new, net_entries)""")
    counts = (
        events.filter(F.col("calendar_year").isNotNull())
        .groupBy("calendar_year", "disease")
        .agg(F.sum("n_new").alias("n_new"), F.sum("net_entries").alias("net_entries"))
        .withColumn(
            "n_at_risk", F.sum("net_entries").over(Window.orderBy("calendar_year"))
        )
    )
    rate = (1000 * F.col("n_new") / F.col("n_at_risk")).alias("rate_per_1000")
    return counts.filter(F.col("disease").isNotNull()).select(
        "calendar_year", "disease", "n_new", "n_at_risk", rate
    )


def cumulative_incidence(timelines: Timelines, n_years: int = 30) -> DataFrame:
    """Compute the Aalen-Johansen cumulative incidence of each first outcome, by whole years since the first visit.

    Follow-up ends at the index row, whose ``cause`` is the patient's disease or ``unassigned``.
    Patients without an index row are censored at their last visit, and those whose index row is
    not after their first visit are excluded. Counts are aggregated first, so the cumulative sums
    and products process at most one row per day and cause.
    """
    horizons = range(DAYS_PER_YEAR, DAYS_PER_YEAR * n_years + 1, DAYS_PER_YEAR)
    spans = timelines.valid_visits.groupBy("eid").agg(
        F.min("event_dt").alias("first"), F.max("event_dt").alias("last")
    )
    index_rows = with_diagnosis(
        get_index_rows(timelines.outcomes, timelines.spec), timelines.spec
    )
    events = index_rows.select(
        "eid",
        "diagnosis_event_dt",
        F.coalesce("disease", F.lit("unassigned")).alias("cause"),
    )
    follow_up = spans.join(events, "eid", "left").filter(
        "cause IS NULL OR diagnosis_event_dt > first"
    )
    exit_day = F.least(
        F.datediff(F.coalesce("diagnosis_event_dt", "last"), "first"),
        F.lit(horizons[-1] + 1),
    )
    exits = follow_up.select("eid", exit_day.alias("day"), "cause")
    by_day_cause = with_every(
        exits, day=horizons, cause=[*timelines.spec.names, "unassigned"]
    ).groupBy("day", "cause")

    # Tied events are applied sequentially, so their factors multiply to the day's survival factor. Censoring is last.
    n_remaining = F.sum("n").over(
        Window.orderBy(F.desc("day"), F.col("cause").desc_nulls_first())
    )
    survival_factor = F.when(
        F.col("cause").isNotNull(), 1 - F.try_divide("n", n_remaining)
    )
    survival = F.product("staying").over(
        Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = Window.partitionBy("cause").orderBy("day")
    return (
        by_day_cause.agg(F.count("eid").alias("n"))
        .withColumns(
            {
                "staying": survival_factor,
                "n_at_risk": F.sum("n").over(Window.orderBy(F.desc("day"))),
            }
        )
        .withColumn(
            "rise", F.coalesce(survival, F.lit(1.0)) * F.try_divide("n", "n_at_risk")
        )
        .select(
            "cause",
            "day",
            "n_at_risk",
            F.sum("n").over(cumulative_window).alias("n_events"),
            F.coalesce(F.sum("rise").over(cumulative_window), F.lit(0.0)).alias(
                "incidence"
            ),
        )
        .filter(F.col("cause").isNotNull() & F.col("day").isin(*horizons))
        .withColumn("day", (F.col("day") / DAYS_PER_YEAR).cast("int"))
        .withColumnRenamed("day", "follow_up_years")
    )
