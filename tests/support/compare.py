"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable, Mapping
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import RAW_TABLES

Rows = list[dict[str, Any]]


def collect_rows(
    result: DataFrame | duckdb.DuckDBPyRelation | Iterable[Mapping[str, Any]],
) -> Rows:
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    if isinstance(result, duckdb.DuckDBPyRelation):
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
    return [dict(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_rows(df: DataFrame, columns: str, *rows: tuple) -> None:
    """Assert that the space-separated ``columns`` contain exactly these rows, in any order."""
    assert_same_rows(
        df.select(columns.split()), (dict(zip(columns.split(), row)) for row in rows)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM read_parquet('{table.path(data_dir)}')"
        )
    return connection


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: dict[str, Any]) -> tuple[list[str], list[float]]:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [value for value in values if isinstance(value, float)]
