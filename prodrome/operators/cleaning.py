"""Cast the keys and flags of raw tables and drop rows without a patient ID or valid date.

These transformations are idempotent and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions import parsing
from prodrome.functions.labels import sum_flags
from prodrome.functions.wide import quoted, select_by_name
from prodrome.layout import (
    KEYS,
    VisitLayout,
    resolve_flag_columns,
    require_columns,
    require_unique_columns,
)
from prodrome.spec import FIBROSIS_STUDY, StudySpec

# Sort columns that define the delivery order of outcome rows, most significant first.
FILE_ORDER_COLUMNS = {
    "delivery_rank": "int",
    "row_seq": "bigint",
    "file_name": "string",
    "line_no": "bigint",
}


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names, raising an error if this produces duplicates."""
    names = [name.strip() for name in df.columns]
    require_unique_columns(names, "the table")
    return df if names == df.columns else df.toDF(*names)


def parse_event_time(df: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> Column:
    """Parse ``event_dt`` as a date, or a timestamp if ``spec.keep_time_of_day`` is set. Invalid values become null."""
    require_columns(df.columns, KEYS, "the table")
    if dict(df.dtypes)["event_dt"] in ("date", "timestamp", "timestamp_ntz"):
        return F.col("event_dt").cast(
            "timestamp_ntz" if spec.keep_time_of_day else "date"
        )
    parse = parsing.parse_moment if spec.keep_time_of_day else parsing.parse_date
    return parse(F.col("event_dt").cast("string"), spec.extra_date_forms)


def with_typed_keys(df: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Normalize ``eid`` to a string and parse ``event_dt`` with `parse_event_time`."""
    return df.withColumns(
        {
            "event_dt": parse_event_time(df, spec),
            "eid": parsing.normalize_patient_id(F.col("eid")),
        }
    )


def has_patient_id() -> Column:
    """Return whether the patient ID is neither null nor empty."""
    return F.col("eid").isNotNull() & (F.col("eid") != "")


def is_valid() -> Column:
    """Return whether a row with typed keys has both a patient ID and a date."""
    return has_patient_id() & F.col("event_dt").isNotNull()


def filter_valid_rows(df: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Cast the keys and keep rows with a patient ID and a valid date. Duplicates are preserved."""
    if ("event_dt", "string") in df.dtypes and not (
        spec.extra_date_forms or spec.keep_time_of_day
    ):
        # Filtering on the parsed date would repeat its pattern match, which dominates the cost of a narrow scan.
        raw_date = F.col("event_dt")
        df = df.filter(parsing.is_year_month_day(raw_date)).withColumn(
            "event_dt", raw_date.try_cast("date")
        )
    return with_typed_keys(df, spec).filter(is_valid())


def get_file_order_columns(outcomes: DataFrame) -> list[str]:
    """Return the `FILE_ORDER_COLUMNS` present in an outcome table, if any."""
    return [name for name in FILE_ORDER_COLUMNS if name in outcomes.columns]


def cast_disease_flags(
    outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Select the file order columns, the keys, and the disease flags cast to integers."""
    source_columns = resolve_flag_columns(outcomes.columns, spec)
    flags = (
        parsing.flag_value(F.col(source)).alias(flag)
        for source, flag in zip(source_columns, spec.flags)
    )
    sort_columns = (
        F.col(name).cast(FILE_ORDER_COLUMNS[name])
        for name in get_file_order_columns(outcomes)
    )
    return outcomes.select(*sort_columns, *KEYS, *flags)


def clean_outcomes(outcomes: DataFrame, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
    """Return the valid outcome rows with integer flags and their sum as ``positive_count``."""
    return filter_valid_rows(cast_disease_flags(outcomes, spec), spec).withColumn(
        "positive_count", sum_flags(spec)
    )


def with_delivery_rank(
    outcomes: DataFrame, rank: int, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Add ``delivery_rank`` to break date ties across outcome tables; the lower rank takes precedence.

    Missing file order columns are added as nulls, so the output schema is always the same.
    """
    missing_columns = {
        name: F.lit(None) for name in FILE_ORDER_COLUMNS if name not in outcomes.columns
    }
    return cast_disease_flags(
        outcomes.withColumns({**missing_columns, "delivery_rank": F.lit(rank)}), spec
    )


def append_outcomes(
    earlier: DataFrame, later: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Union two outcome tables, ranking ``earlier`` ahead of ``later`` in delivery order."""
    return with_delivery_rank(earlier, 0, spec).union(
        with_delivery_rank(later, 1, spec)
    )


def drop_leakage_columns(
    visits: DataFrame, spec: StudySpec = FIBROSIS_STUDY
) -> DataFrame:
    """Select the keys and features, dropping every disease's target codes regardless of the patient's diagnosis."""
    return select_by_name(visits, [*KEYS, *VisitLayout(visits.columns, spec).features])


def with_numeric_features(visits: DataFrame) -> DataFrame:
    """Cast string-typed indicators and static features to double. Invalid values become null."""
    layout = VisitLayout(visits.columns)
    to_cast = {name for name, dtype in visits.dtypes if dtype == "string"} & {
        *layout.indicators.columns,
        *layout.static,
    }
    if not to_cast:
        return visits
    return visits.selectExpr(
        *(
            (
                f"try_cast({quoted(c)} AS double) AS {quoted(c)}"
                if c in to_cast
                else quoted(c)
            )
            for c in visits.columns
        )
    )
