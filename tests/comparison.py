"""Helpers for comparing Spark results with their reference SQL definitions run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prodrome.definitions import prepend_shared_ctes

TABLES = (
    "visits",
    "new_visits",
    "outcomes",
    "new_outcomes",
    "population",
    "visit_csv",
    "outcome_csv",
    "disease_codes",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in a study directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(statement))


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a SELECT that may reference the shared CTEs and return its rows as tuples."""
    return list(
        zip(*run_sql(data_dir, prepend_shared_ctes(statement)).to_pydict().values())
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing rounding error in doubles."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            diff_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(diff_index, 1).to_pylist()} is not {expected.slice(diff_index, 1).to_pylist()}"
            )
