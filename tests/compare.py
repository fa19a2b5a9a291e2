"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the schema and rows of ``sql``, which must return rows to be a valid check."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and floating-point error."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _in_order(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
