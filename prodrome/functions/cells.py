"""Expressions on the cells of a raw CSV line, as a string array or comma-joined. Null cells are empty strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.functions.parsing import number
from prodrome.functions.wide import string_array

_ZERO_RUN = ",0" * 32 + ","


def count_cells(line: Column) -> Column:
    """Count cells as the number of commas plus one, or 0 for a null or empty line."""
    return F.when(
        line != "",
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1,
    ).otherwise(0)


def strip_quoted_text(line: Column) -> Column:
    """Remove the text between quotes. Quoting starts only at the start of a cell and ends at an unescaped quote."""
    return F.when(
        line.contains('"'),
        F.regexp_replace(line, r'(?<![^,])"(?:[^"]++|"")*+("?)', '"$1'),
    ).otherwise(line)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line's last cell has an unclosed quote."""
    return line.contains('"') & (
        F.substring_index(strip_quoted_text(line), ",", -1) == '"'
    )


def unquote_cell(cell: Column) -> Column:
    """Strip the enclosing quotes from a standard CSV cell and unescape doubled quotes."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def is_one(cell: Column) -> Column:
    """Return whether a cell parses to the number 1."""
    return (cell != "0") & (number(cell) == 1)


def indicator_value(cell: Column) -> Column:
    """Parse a cell as a tinyint, or return null if it is not an integer in range."""
    value = number(cell)
    return F.when(cell == "0", F.lit(0).cast("tinyint")).when(
        value == F.rint(value), value.try_cast("tinyint")
    )


def count_non_null(cells: Column | str) -> Column:
    """Count the non-null cells."""
    return F.size(F.array_remove(cells, ""))


def count_ones(line: Column) -> Column:
    """Count the comma-separated cells that equal 1. Runs of zeros are removed before the string is split."""
    cells = F.split(F.replace(line, F.lit(_ZERO_RUN), F.lit(",")), ",")
    return F.size(F.filter(F.array_remove(cells, "0"), is_one))


def join_matching_names(
    values: str, predicate: Callable[[Column], Column], names: Iterable[str | None]
) -> Column:
    """Return the sorted, comma-joined names of the values that match a predicate, skipping names that are None."""
    name_array = string_array(names)
    matched = F.array_join(
        F.transform(values, lambda value, i: F.when(predicate(value), name_array[i])),
        ",",
    )
    return F.array_join(F.sort_array(F.split(matched, ",")), ",")


def find_unparseable_cells(
    cells: str, parse: Callable[[Column], Column], names: Iterable[str]
) -> Column:
    """Return ``name=text`` for each non-empty cell that fails to parse. Only lines with a failure get a full scan."""

    def is_unparseable(cell: Column) -> Column:
        return (cell != "") & parse(cell).isNull()

    errors = F.zip_with(
        cells,
        string_array(names),
        lambda cell, name: F.when(is_unparseable(cell), F.concat_ws("=", name, cell)),
    )
    return F.when(
        F.exists(F.array_remove(cells, "0"), is_unparseable), F.array_compact(errors)
    ).otherwise(string_array([]))


def to_standard_csv(line: Column) -> Column:
    """Quote cells that contain a double quote or carriage return, which a CSV reader would otherwise misparse."""
    quoted = F.regexp_replace(
        F.replace(line, F.lit('"'), F.lit('""')),
        r'(?<![^,])[^,"\r]*+["\r][^,]*+',
        '"$0"',
    )
    return F.when(line.contains('"') | line.contains("\r"), quoted).otherwise(line)
