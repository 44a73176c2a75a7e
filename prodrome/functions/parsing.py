"""Expressions that parse ids, dates, numbers and codes from raw strings. Malformed input never raises."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts alone are too lenient: they accept "2002" as a date and "1f" or "inf" as a number.
_ISO_DATE = r"\A *(?!0000)\d{4}-\d{1,2}-\d{1,2} *\z"
_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Optional date formats: name -> (regex, replacement that rewrites a match as year-month-day).
OTHER_DATE_FORMATS = {
    "timestamp": (
        r"\A *(\d{4})-(\d\d)-(\d\d)[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d *\z",
        "$1-$2-$3",
    ),
    "day_first": (r"\A *(\d\d)/(\d\d)/(\d{4}) *\z", "$3-$2-$1"),
    "compact": (r"\A *(\d{4})(\d\d)(\d\d) *\z", "$1-$2-$3"),
}


def normalize_patient_id(value: Column) -> Column:
    """Cast an id to string, so that leading zeros are preserved and ids of any type can be joined."""
    return value.cast("string")


def is_year_month_day(text: Column) -> Column:
    """Return whether a string has year-month-day format, padded or not. It may still be an invalid date."""
    return text.rlike(_ISO_DATE)


def parse_iso_date(text: Column) -> Column:
    """Parse a year-month-day string as a date, or return null if it is invalid."""
    return F.when(is_year_month_day(text), text.try_cast("date"))


def parse_date_with_format(text: Column, format_name: str) -> Column:
    """Parse a date in the named format from `OTHER_DATE_FORMATS`, or return null if it is invalid."""
    pattern, replacement = OTHER_DATE_FORMATS[format_name]
    return F.when(
        text.rlike(pattern),
        parse_iso_date(F.regexp_replace(text, pattern, replacement)),
    )


def parse_date(text: Column, extra_forms: Iterable[str] = ()) -> Column:
    """Parse a year-month-day date, falling back to the formats in ``extra_forms``. Return null if all fail."""
    return F.coalesce(
        parse_iso_date(text),
        *(parse_date_with_format(text, fmt) for fmt in extra_forms),
    )


def parse_moment(text: Column, extra_forms: Iterable[str] = ()) -> Column:
    """Parse a timestamp without time zone, falling back to midnight on the date from `parse_date`."""
    timestamp = F.when(
        parse_date_with_format(text, "timestamp").isNotNull(),
        text.try_cast("timestamp_ntz"),
    )
    return F.coalesce(timestamp, parse_date(text, extra_forms).cast("timestamp_ntz"))


def number(text: Column) -> Column:
    """Parse a decimal string with optional sign, point and exponent as a double, or return null if it is invalid."""
    # Fast path: nearly every cell is "0" or "1", which need no regex match.
    return (
        F.when(text == "0", 0.0)
        .when(text == "1", 1.0)
        .when(text.rlike(_NUMBER), text.try_cast("double"))
    )


def flag_value(value: Column) -> Column:
    """Parse a disease flag, truncating toward zero. Return 0 if it is missing, non-numeric or overflows 32 bits."""
    return F.coalesce(number(value.cast("string")).try_cast("int"), F.lit(0))


def icd_column_form(code: Column) -> Column:
    """Convert a dotted ICD-10 code to its column name: ``I40.9`` becomes ``I409``."""
    return F.translate(code, ".", "")


def is_finite(value: Column) -> Column:
    """Return whether a value is finite. Null, NaN and infinite values count as missing."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)
