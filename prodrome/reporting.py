"""Helpers for materializing and logging small job summary tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("prodrome.report")


def materialize_summary(df: DataFrame) -> DataFrame:
    """Collect a small summary (a few rows per disease) and return it as a materialized DataFrame."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def report(title: str, df: DataFrame) -> DataFrame:
    """Collect a small summary (a few rows per disease) once, log it, and return it as a materialized DataFrame."""
    arrow_table = df.toArrow().sort_by([(name, "ascending") for name in df.columns[:2]])
    log.info("%s\n%s", title, arrow_table.to_pandas().to_string(index=False))
    return df.sparkSession.createDataFrame(arrow_table, df.schema)
