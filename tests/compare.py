"""Assertions that compare a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, tolerating float error from summation order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(
            (row.values() for row in actual.toArrow().to_pylist()), expected.fetchall()
        )


def assert_same_rows(
    actual: Iterable[Iterable[Any]], expected: Iterable[Iterable[Any]]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value: Any) -> Any:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: Sequence[Any]) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
