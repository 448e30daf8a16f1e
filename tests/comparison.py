"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
import sys
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from threadmill.queries import all_queries

QUERIES = all_queries()
STATED_IN_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect(config={"threads": 2})
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def run_duckdb_query(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def _sort_key(value):
    if isinstance(value, float):
        return f"{value + 0.0:.5f}"
    return (
        [_sort_key(element) for element in value]
        if isinstance(value, list)
        else str(value)
    )


def _arrow_to_rows(table: pa.Table) -> list[list]:
    return [list(row.values()) for row in table.to_pylist()]


def _sorted_rows(rows: list[list]) -> list[list]:
    exact_values_first = [
        sorted(row, key=lambda value: isinstance(value, (float, list))) for row in rows
    ]
    return [
        row
        for _, row in sorted(
            zip(map(str, map(_sort_key, exact_values_first)), rows),
            key=lambda pair: pair[0],
        )
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: list[list]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    for actual_row, expected_row in zip(
        _sorted_rows(_arrow_to_rows(actual)), _sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the columns and rows match the DuckDB result, ignoring row order. Return the row count."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, _arrow_to_rows(expected))
    return actual.num_rows
