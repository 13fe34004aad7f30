"""Builders for small test DataFrames. Columns a test does not specify get valid defaults.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayer import Lakehouse, RunClock
from assayer.frames import create_small_df
from assayer.sources.scratch import make_unique_name
from assayer.standards.catalog import STANDARD_FIELDS
from assayer.standards.deliveries import LAYOUTS

CLOCK = RunClock.at(datetime(2025, 1, 1))

_DEFAULTS_BY_TYPE = {"bigint": 1, "double": 1.0, "boolean": False, "string": "text"}
_DEFAULTS_BY_COLUMN = {
    "email": "a@b.example",
    "status": "active",
    "order_status": "shipped",
    "payment_method": "card",
    "payment_status": "completed",
    "created_date": "2024-01-01",
    "order_date": "2024-01-01",
    "payment_date": "2024-01-01",
    "received_at": datetime(2024, 1, 1),
    "pii_flag": "false",
    "total_record_count": 1000,
}


def table(source: str, *rows: dict) -> DataFrame:
    """Build a bronze DataFrame for a source. Each row's key defaults to its zero-based index."""
    if source == "metadata":
        schema = STANDARD_FIELDS
    else:
        schema = {**LAYOUTS[source], "received_at": "timestamp_ntz"}
    defaults = {
        name: _DEFAULTS_BY_COLUMN.get(name) or _DEFAULTS_BY_TYPE[data_type]
        for name, data_type in schema.items()
    }
    key_column = next(iter(schema))
    records = [{**defaults, key_column: index, **row} for index, row in enumerate(rows)]
    assert all(len(row) == len(schema) for row in records)
    return make_df(
        [tuple(row.values()) for row in records],
        ", ".join(map(" ".join, schema.items())),
    )


def make_df_with_values(source: str, column: str, *values) -> DataFrame:
    """Build a bronze DataFrame with one row for each given value of `column`."""
    return table(source, *({column: value} for value in values))


def make_df(rows: list[tuple], schema: str) -> DataFrame:
    return create_small_df(SparkSession.active(), rows, schema)


def reopened(lakehouse: Lakehouse) -> Lakehouse:
    """Reopen the lakehouse under new schema names to simulate a new session without a metastore."""
    root = lakehouse.bronze.location.removesuffix("/bronze")
    return Lakehouse.open(lakehouse.spark, root, make_unique_name("reopened") + "_")
