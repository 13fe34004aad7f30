"""Helpers for comparing Spark results with Python values and DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_value(value):
    """Round floats to 12 significant digits and make NaNs equal for cross-engine comparison."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in row order."""
    return [row[column] for row in df.collect()]


def collect_by_key(df: DataFrame, key: str, column: str) -> dict:
    """Collect a dict mapping ``key`` to ``column``, asserting that the keys are unique."""
    rows = df.collect()
    values_by_key = {row[key]: row[column] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, snapshot_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(query, snapshot_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
