"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewick.sources.dataset import TABLES, input_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with each table in `data_dir` loaded under its name."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(input_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(name)
    return connection


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*[column.to_pylist() for column in result.columns], strict=True)
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point rounding cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-13)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(found, expected) -> None:
    found = sorted(to_tuples(found), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for left, right in zip(found, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = pa.table(connection.sql(query))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
