"""Parse and validate raw CSV deliveries, which may have inconsistent or invalid headers and malformed lines.

Lines are split on every comma, ignoring quotes. Cells are mapped to columns by their own file's header,
and empty cells and null tokens are read as null. A file is *admitted* if its header has every required
column and no duplicates. A line in an admitted file is *accepted* if its cell count matches the header.

Splitting a line with thousands of cells is far more expensive than reading it, so splitting is
deferred for as long as possible.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.cells import (
    to_standard_csv,
    count_cells,
    has_unclosed_quote,
    strip_quoted_text,
)
from prodrome.functions.wide import evaluate_once, quoted, string_array
from prodrome.layout import KEYS
from prodrome.operators.joins import Lookup
from prodrome.session import map_concurrently
from prodrome.sources.csv_files import get_null_tokens
from prodrome.sources.lines import read_lines
from prodrome.spec import FIBROSIS_STUDY, StudySpec
from prodrome.storage import join_path, materialize, write_table

log = logging.getLogger(__name__)

QUARANTINE_DIR = "_quarantine"
ROW_COLUMNS = ("file_name", "line_no", *KEYS)

# Marks a cell whose column was missing from the row's source file. CSV readers parse it as empty.
MISSING_CELL_MARKER = '""'

_MAX_LOGGED_REJECTIONS = 20
_MAX_COLUMN_RUNS = 24


def is_static_name(name: str) -> bool:
    """Return whether a header name is a static feature (contains a dot) rather than an indicator."""
    return "." in name


def deduplicate_column_names(
    names: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Add a numeric suffix to names that are empty or collide, ignoring case, with an earlier or reserved name."""
    seen = {"", *(name.lower() for name in reserved_names)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stage lines for a `Delivery` with `read_lines`, computing each line's cell count in the same scan."""
    return read_lines(spark, path, n_cells=count_cells(F.col("line_text")))


def _cut(line: Column, end: Column, length: Column) -> Column:
    """Extract the substring covering ``length`` consecutive cells, ending at the 1-based position ``end``."""
    prefix = F.call_function("substring_index", line, F.lit(","), end)
    return F.call_function("substring_index", prefix, F.lit(","), -length)


class Delivery:
    """Numbered lines from a set of CSV files, validated against the required header columns."""

    def __init__(self, lines_df: DataFrame, required: Sequence[str]):
        has_cell_count = "n_cells" in lines_df.columns
        self.lines = (
            lines_df
            if has_cell_count
            else lines_df.withColumn("n_cells", count_cells(F.col("line_text")))
        )
        self.required = required
        self._null_tokens = get_null_tokens(lines_df.sparkSession)

    @classmethod
    def of_visits(cls, lines_df: DataFrame) -> Delivery:
        return cls(lines_df, KEYS)

    @classmethod
    def of_outcomes(
        cls, lines_df: DataFrame, spec: StudySpec = FIBROSIS_STUDY
    ) -> Delivery:
        return cls(lines_df, (*KEYS, *spec.names))

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with its ``raw_names``, trimmed ``names``, validation errors and ``admitted`` flag.

        Files with the same columns in the same order share a ``layout`` hash.
        """
        header_lines_df = self.lines.filter(
            (F.col("line_no") == 1) & (F.col("line_text") != "")
        )
        files_df = (
            self.lines.select("file_name")
            .distinct()
            .join(header_lines_df, "file_name", "left")
        )
        parsed_df = files_df.select(
            "file_name",
            F.coalesce(F.split("line_text", ","), string_array([])).alias("raw_names"),
        ).withColumn(
            "names", F.transform("raw_names", lambda name: F.btrim(name, F.lit(" \t")))
        )
        missing = F.array_except(string_array(sorted(self.required)), "names")
        duplicates = evaluate_once(
            F.sort_array("names"),
            lambda ordered: F.array_distinct(
                F.filter(ordered, lambda name, i: name == F.get(ordered, i - 1))
            ),
        )
        validated_df = parsed_df.withColumns(
            {
                "layout": F.md5(F.array_join("names", ",")),
                "n_columns": F.size("names"),
                "n_quoted_columns": count_cells(
                    strip_quoted_text(F.array_join("raw_names", ","))
                ),
                "missing_columns": F.array_join(missing, ","),
                "repeated_columns": F.array_join(duplicates, ","),
                "admitted": F.size(missing) + F.size(duplicates) == 0,
                **{
                    f"{key}_place": F.array_position("names", key).cast("int")
                    for key in KEYS
                },
            }
        )
        return materialize(validated_df, "headers")

    def header_report(self, spec: StudySpec = FIBROSIS_STUDY) -> DataFrame:
        """Return each file's header validation result and number of target code columns."""
        n_target_codes = F.size(
            F.array_intersect("names", string_array(spec.target_codes))
        ).alias("n_target_codes")
        return self.headers.select(
            "file_name",
            "n_columns",
            "missing_columns",
            "repeated_columns",
            n_target_codes,
            "admitted",
        )

    @cached_property
    def _records(self) -> DataFrame:
        """All non-header lines, joined with their file's header metadata."""
        metadata_df = self.headers.drop(
            "raw_names", "names", "missing_columns", "repeated_columns"
        )
        return Lookup.of_stored(metadata_df, ["file_name"]).attach(
            self.lines.filter(F.col("line_no") != 1)
        )

    def rejected(self, honour_quotes: bool = False) -> DataFrame:
        """Return the rejected lines with their full text and rejection reason.

        With ``honour_quotes``, lines are validated using standard CSV quoting rules: a quoted comma
        is not a delimiter, and a line with an unclosed quote is rejected.
        """
        records_df = self._records
        text = F.col("line_text")
        if honour_quotes:
            cell_counts = {
                "n_cells": count_cells(strip_quoted_text(text)),
                "n_columns": F.col("n_quoted_columns"),
            }
            records_df = records_df.withColumns(cell_counts)
        reason = (
            F.when(~F.col("admitted"), "refused_file")
            .when(F.col("n_cells") == 0, "blank")
            .when(F.lit(honour_quotes) & has_unclosed_quote(text), "open_quote")
            .when(F.col("n_cells") < F.col("n_columns"), "short")
            .when(F.col("n_cells") > F.col("n_columns"), "long")
        )
        validated_df = records_df.select(
            "file_name", "line_no", reason.alias("reason"), "n_cells", "line_text"
        )
        return validated_df.filter(F.col("reason").isNotNull())

    def accepted(self) -> DataFrame:
        """Return the accepted lines with their two key columns, extracted without splitting the line."""
        cells = F.struct(
            *(
                _cut(F.col("line_text"), F.col(f"{key}_place"), F.lit(1)).alias(key)
                for key in KEYS
            )
        )
        # Use a generator so that downstream filters on the keys do not re-evaluate the extraction.
        keyed_df = self._records.filter("admitted AND n_cells = n_columns").select(
            "*", F.inline(F.array(cells))
        )
        key_columns = (
            F.when(~F.col(key).isin("", *self._null_tokens), F.col(key)).alias(key)
            for key in KEYS
        )
        return keyed_df.select(
            "file_name", "line_no", *key_columns, "layout", "line_text"
        )

    @cached_property
    def value_names(self) -> list[str]:
        """The merged schema of the delivery: non-key column names from admitted files, in first-seen order."""
        positions_df = self._layouts().select(
            "file_name", F.posexplode("names").alias("place", "name")
        )
        first_seen_df = positions_df.groupBy("name").agg(
            F.min(F.struct("file_name", "place")).alias("first_seen")
        )
        sorted_rows = sorted(first_seen_df.collect(), key=lambda row: row["first_seen"])
        return [row["name"] for row in sorted_rows if row["name"] not in KEYS]

    def feature_names(self, spec: StudySpec = FIBROSIS_STUDY) -> list[str]:
        """Return `value_names` excluding the target codes (exact, case-sensitive match)."""
        target_codes = spec.target_codes
        return [name for name in self.value_names if name not in target_codes]

    def with_cells(self, accepted_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Replace each accepted line's text with a ``cells`` array ordered by ``names``, regardless of file layout.

        Null cells and columns missing from the source file both become empty strings. The ``absent``
        column lists the indices of the missing columns.
        """
        aligned_df = self._aligned(
            accepted_df, names, F.col("line_text"), absent_cell=""
        )
        return aligned_df.withColumn("cells", F.split("joined", ",")).drop("joined")

    def with_csv_text(self, accepted_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Like `with_cells`, but return standard CSV in ``joined``, with `MISSING_CELL_MARKER` for missing columns."""
        return self._aligned(
            accepted_df, names, to_standard_csv(F.col("line_text")), MISSING_CELL_MARKER
        ).drop("absent")

    def _aligned(
        self,
        accepted_df: DataFrame,
        names: Sequence[str],
        line: Column,
        absent_cell: str,
    ) -> DataFrame:
        # Missing columns map to the placeholder at index 0. Adjacent null tokens need two replacement passes.
        padded = F.concat(F.lit(f"{absent_cell},"), line, F.lit(","))
        for token in self._null_tokens * 2:
            padded = F.replace(padded, F.lit(f",{token},"), F.lit(",,"))
        by_runs = evaluate_once(
            padded,
            lambda text: F.transform(
                "runs", lambda run: _cut(text, run.end, run.length)
            ),
        )
        by_cells = evaluate_once(
            F.split(padded, ","),
            lambda cells: F.transform("places", lambda pos: cells[pos]),
        )
        joined = F.array_join(
            F.when(F.col("places").isNull(), by_runs).otherwise(by_cells), ","
        )
        aligned_df = (
            self._alignment(names).attach(accepted_df).withColumn("joined", joined)
        )
        return aligned_df.drop("layout", "line_text", "places", "runs")

    def table(self, names: Sequence[str]) -> DataFrame:
        """Parse accepted lines into rows with the file name, line number, keys and requested string columns."""
        columns = enumerate(deduplicate_column_names(names, ROW_COLUMNS))
        cell_exprs = (
            f"nullif(cells[{index}], '') AS {quoted(column)}"
            for index, column in columns
        )
        return self.with_cells(self.accepted(), names).selectExpr(
            *ROW_COLUMNS, *cell_exprs
        )

    def quarantine(self, folder: str, honour_quotes: bool = False) -> DataFrame:
        """Write the list of refused files and the rejected lines to a folder, log them, and return the written lines."""
        refused_df = self.headers.filter(~F.col("admitted")).select(
            "file_name", "missing_columns", "repeated_columns"
        )
        write_table(refused_df, join_path(folder, "refused_files"))
        for row in refused_df.orderBy("file_name").take(_MAX_LOGGED_REJECTIONS):
            log.warning("Refused %s: missing columns [%s], repeated columns [%s]", *row)
        observation = Observation()
        observed_df = self.rejected(honour_quotes).observe(
            observation, F.count("*").alias("n_lines")
        )
        rejected_df = write_table(observed_df, join_path(folder, "rejected_lines"))
        log.info(
            "Set %d lines aside; they and all refused files are listed in %s",
            observation.get["n_lines"],
            folder,
        )
        return rejected_df

    def _alignment(self, names: Sequence[str]) -> Lookup:
        """Build a lookup of the requested columns' positions in each layout.

        The columns usually form a few contiguous ``runs``, which can be extracted without splitting
        the line. Per-cell positions (``places``) are only set for layouts with too many runs.
        """
        positions = F.transform(
            string_array(names),
            lambda name: F.array_position("names", name).cast("int"),
        )
        missing_indices = F.transform("places", lambda pos, i: F.when(pos == 0, i))
        run_ends = F.transform(
            "places",
            lambda pos, i: F.when(~F.get("places", i + 1).eqNullSafe(pos + 1), i),
        )

        def build_run(end_index: Column, run_index: Column) -> Column:
            length = end_index - F.coalesce(
                F.get("last_of_run", run_index - 1), F.lit(-1)
            )
            return F.struct(
                (F.get("places", end_index) + 1).alias("end"), length.alias("length")
            )

        layouts_df = (
            self._layouts()
            .select("layout", positions.alias("places"))
            .withColumn("last_of_run", F.array_compact(run_ends))
            .select(
                "layout",
                F.array_compact(missing_indices).alias("absent"),
                F.transform("last_of_run", build_run).alias("runs"),
                F.when(F.size("last_of_run") > _MAX_COLUMN_RUNS, F.col("places")).alias(
                    "places"
                ),
            )
        )
        return Lookup.build(layouts_df, ["layout"])

    def _layouts(self) -> DataFrame:
        by_layout = self.headers.filter("admitted").groupBy("layout")
        return by_layout.agg(
            F.min("file_name").alias("file_name"), F.any_value("names").alias("names")
        )


def write_quarantine(spark: SparkSession, output: str, **deliveries: Delivery) -> None:
    """Write each delivery's rejections to ``<output>/_quarantine/<name>``, which readers of the output ignore."""
    map_concurrently(
        spark,
        lambda name: deliveries[name].quarantine(
            join_path(output, QUARANTINE_DIR, name)
        ),
        deliveries,
    )
