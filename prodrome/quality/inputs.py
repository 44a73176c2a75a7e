"""Checks on the raw visit and outcome tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.parsing import OTHER_DATE_FORMATS, parse_date_with_format
from prodrome.functions.wide import (
    explode_features,
    explode_comma_separated,
    finite_sql,
    quoted,
)
from prodrome.layout import VisitLayout
from prodrome.operators.cleaning import (
    parse_event_time,
    has_patient_id,
    is_valid,
    filter_valid_rows,
    with_numeric_features,
    with_typed_keys,
)
from prodrome.operators.joins import Lookup
from prodrome.operators.shaping import with_every
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import materialize


def profile_keys(df: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Return a one-row profile of an event table: invalid rows, patients, patient-days, date range and skew."""
    # Invalid rows share one null-key group, which is partially aggregated before the shuffle.
    patient_days_df = (
        with_typed_keys(df, spec)
        .groupBy(
            F.when(is_valid(), F.col("eid")).alias("patient"),
            F.when(has_patient_id(), F.col("event_dt")).alias("day"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~has_patient_id()).alias("n_no_eid"),
        )
    )
    patient_stats_df = patient_days_df.groupBy("patient").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_no_eid").alias("n_no_eid"),
        F.count("day").alias("n_days"),
        F.min("day").alias("first_dt"),
        F.max("day").alias("last_dt"),
    )
    n_valid = F.when(F.col("patient").isNotNull(), F.col("n_rows")).otherwise(0)
    return patient_stats_df.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_no_eid").alias("n_no_eid"),
        F.sum(F.col("n_rows") - F.col("n_no_eid") - n_valid).alias("n_bad_date"),
        F.sum(n_valid).alias("n_valid"),
        F.count("patient").alias("n_patients"),
        F.sum("n_days").alias("n_patient_days"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.max(n_valid).alias("max_patient_rows"),
    ).fillna(0)


def find_recoverable_dates(
    df: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return each invalid ``event_dt`` string with the optional date format, if any, that would parse it."""
    raw_text = F.col("raw_text")
    rejected_df = (
        df.filter(parse_event_time(df, spec).isNull())
        .select(F.col("event_dt").alias("raw_text"))
        .dropna()
    )
    dates_by_format = {
        fmt: parse_date_with_format(raw_text, fmt) for fmt in OTHER_DATE_FORMATS
    }
    matched_format = F.coalesce(
        *(
            F.when(parsed_date.isNotNull(), fmt)
            for fmt, parsed_date in dates_by_format.items()
        ),
        F.lit("unreadable"),
    )
    return (
        rejected_df.groupBy(raw_text)
        .agg(F.count("*").alias("n_rows"))
        .select(
            raw_text,
            matched_format.alias("date_form"),
            F.coalesce(*dates_by_format.values()).alias("event_dt"),
            "n_rows",
        )
    )


def count_indicator_values(visits: DataFrame) -> DataFrame:
    """Count how often each indicator is 0, 1, null or another value.

    Indicators are sparse, so only values other than 0 are exploded. Zero counts are derived from the row count.
    """
    indicators = VisitLayout(visits.columns).indicators
    sparse_df = with_numeric_features(visits).select(
        indicators.cells_other_than(0).alias("cells")
    )
    cell_counts_df = (
        sparse_df.select(explode_comma_separated("cells").alias("cell"))
        .groupBy("cell")
        .count()
    )
    value_counts_df = cell_counts_df.select(
        F.substring_index("cell", "=", 1).alias("code"),
        F.substring_index("cell", "=", -1).try_cast("double").alias("value"),
        "count",
    )
    value = F.col("value")
    conditions = {"n_one": value == 1, "n_null": value.isNull(), "n_other": value != 1}
    indicator_counts_df = (
        with_every(value_counts_df, code=indicators.codes, count=[0])
        .groupBy("code")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    n_non_binary = F.col("n_null") + F.col("n_other")
    n_zero = visits.count() - F.col("n_one") - n_non_binary
    return indicator_counts_df.select(
        "code",
        n_zero.alias("n_zero"),
        *conditions,
        (n_non_binary == 0).alias("is_binary"),
    )


def find_varying_static_features(
    visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Return static features that vary across a patient's visits, treating missing as a distinct value.

    Nearly every patient has a single combination of values, so only those with several are unpivoted.
    """
    static_features = VisitLayout(visits.columns, spec).static
    feature_exprs = (
        f"{finite_sql(name)} AS {quoted(name)}" for name in static_features
    )
    valid_df = filter_valid_rows(with_numeric_features(visits), spec)
    variants_df = materialize(
        valid_df.selectExpr("eid", *feature_exprs).distinct(), "static-variants"
    )
    inconsistent_ids_df = (
        variants_df.groupBy("eid").count().filter(F.col("count") > 1).select("eid")
    )
    unpivoted_df = (
        Lookup.build(inconsistent_ids_df)
        .attach(variants_df, "left_semi")
        .select("eid", explode_features(static_features, with_missing=True))
    )
    feature_stats_df = (
        unpivoted_df.distinct()
        .groupBy("eid", "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return feature_stats_df.filter(F.col("n_values") > 1)


def compute_patient_coverage(visits: DataFrame, population: DataFrame) -> DataFrame:
    """Return a one-row comparison of the two tables' ``eid`` sets, which can differ even when their counts match."""
    tagged_ids_df = visits.select("eid", F.lit(1).alias("side")).union(
        population.select("eid", F.lit(2))
    )
    membership_df = (
        tagged_ids_df.filter(has_patient_id())
        .groupBy("eid")
        .agg(F.bit_or("side").alias("sides"))
    )
    n_only_visits, n_only_population, n_matched = (
        F.count_if(F.col("sides") == bitmask) for bitmask in (1, 2, 3)
    )
    return membership_df.agg(
        (n_matched + n_only_visits).alias("n_visit_patients"),
        (n_matched + n_only_population).alias("n_population"),
        n_matched.alias("n_matched"),
        n_only_visits.alias("n_only_visits"),
        n_only_population.alias("n_only_population"),
        (n_only_visits == n_only_population).alias("counts_equal"),
        (n_only_visits + n_only_population == 0).alias("sets_equal"),
    )
