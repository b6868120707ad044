"""Assertions that compare Spark results with DuckDB or plain Python results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def run_sql(source: str, sql: str):
    """Return the DuckDB relation for a query over the Parquet tables in ``source``."""
    connection = duckdb.connect()
    for table in Path(source).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection.sql(sql)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact, [
        repr(_format_approx(value)) for value in row if isinstance(value, float | list)
    ]


def _format_approx(value):
    return (
        [_format_approx(item) for item in value]
        if isinstance(value, list)
        else f"{value + 0.0:.6g}"
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-8,
) -> None:
    """Assert that both sides are the same multiset of rows, comparing doubles with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, tolerance)
    ]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:3],
    )


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that ``result`` matches the schema and rows of a DuckDB query over the same tables."""
    expected = run_sql(source, sql)
    columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
    assert columns == [
        (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(result, expected.fetchall())
