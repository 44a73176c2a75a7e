"""Helpers for expressions over thousands of columns, whose names may contain dots.

These expressions are built as SQL strings, which takes one JVM call instead of several per column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.parsing import finite, is_finite

_TERMS_PER_GROUP = 100


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Unquoted, ``6142.0.0`` would be parsed as nested fields."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Format a string as a SQL literal. Dollar signs are escaped to prevent Spark's variable substitution."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array(values: Iterable[str | None]) -> Column:
    """Build an array literal of strings."""
    return F.expr(
        f"cast(array({', '.join(map(text_literal, values))}) AS array<string>)"
    )


def number_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite doubles with no loss of precision."""
    return F.expr(
        f"cast(array({', '.join(f'{float(number)!r}D' for number in numbers)}) AS array<double>)"
    )


def elementwise_mean(array_col: str, length: int, condition: str = "true") -> Column:
    """Aggregate an array column into its element-wise mean over the rows that match a condition, ignoring nulls."""
    means = ", ".join(
        f"avg(if({condition}, {quoted(array_col)}[{i}], NULL))" for i in range(length)
    )
    return F.expr(f"cast(array({means}) AS array<double>)")


def select_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, names))


def sum_terms(terms: Sequence[str]) -> Column:
    """Sum many SQL terms in parenthesized groups to keep the expression tree shallow."""
    starts = range(0, len(terms), _TERMS_PER_GROUP)
    partial_sums = [
        f"({' + '.join(terms[start : start + _TERMS_PER_GROUP])})" for start in starts
    ]
    return F.expr(" + ".join(partial_sums) or "0")


def finite_sql(name: str) -> str:
    """Build SQL that casts a column to double and replaces NaN and infinite values with null."""
    return f"if(abs({quoted(name)}) < double('inf'), double({quoted(name)}), NULL)"


def columns_to_array(names: Iterable[str], element_type: str = "double") -> Column:
    """Combine the named columns into one array column."""
    return F.expr(
        f"cast(array({', '.join(map(quoted, names))}) AS array<{element_type}>)"
    )


def explode_features(names: Sequence[str], with_missing: bool = False) -> Column:
    """Unpivot columns into ``(feature, value)`` rows. Missing values are dropped, or null if ``with_missing``."""
    if with_missing:
        values = F.transform(columns_to_array(names), finite)
        return F.inline(
            F.arrays_zip(string_array(names).alias("feature"), values.alias("value"))
        )
    pairs = F.arrays_zip(
        string_array(names).alias("feature"), columns_to_array(names).alias("value")
    )
    return F.inline(F.filter(pairs, lambda pair: is_finite(pair["value"])))


def explode_comma_separated(column: str) -> Column:
    """Explode a comma-separated string column into one row per non-empty item.

    Compute the column in an earlier ``select``: a wide expression inside a generator does not use codegen.
    """
    return F.explode(F.array_remove(F.split(column, ","), ""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the expensive ``value`` expression only once per row.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
