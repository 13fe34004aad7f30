"""Data profiling queries for the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.frames import union_with_label
from assayer.operators import profiling
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot
from assayer.standards.entities import BILLING, ORDERS, PAYMENTS, RANGE_CHECKED_COLUMNS

# ID columns where mass resends or a catch-all account would cause skew.
_WATCHED_IDS = (
    (ORDERS, ("order_id", "customer_id", "product_id")),
    (PAYMENTS, ("order_id",)),
    (BILLING, ("customer_id",)),
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null, distinct, blank and untrimmed counts and max length per bronze column."""
    return Snapshot(spark, data_dir).per_bronze_table(profiling.column_profile)


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    return f"""
        SELECT 'bronze_{table}' AS table_name, '{column}' AS column_name, count(*) AS record_count,
            count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
            if({is_text}, count(*) FILTER (regexp_full_match(text, ' *')), NULL) AS blank_count,
            if({is_text}, count(*) FILTER (regexp_matches(text, '^ | $')), NULL) AS untrimmed_count,
            if({is_text}, max(length(text)), NULL)::INT AS max_length
        FROM (SELECT {column} AS cell, {column}::VARCHAR AS text FROM bronze_{table})
    """


COLUMN_PROFILE_SQL = sql.union_all(
    [
        *(
            _profile_sql(e.name, c, c in e.text_columns)
            for e in sql.ENTITIES
            for c in e.columns
        ),
        *(
            _profile_sql("metadata", c, c in sql.CATALOG_TEXT)
            for c in sql.CATALOG_COLUMNS
        ),
    ]
)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze column as a cheap check on keys and domains."""
    return Snapshot(spark, data_dir).per_bronze_table(profiling.approx_cardinality)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of range-checked columns to help set bounds and detect unit errors."""
    snapshot = Snapshot(spark, data_dir)
    quantiles = {
        entity.bronze_table: profiling.approx_quantiles(
            snapshot.bronze(entity), columns
        )
        for entity, columns in RANGE_CHECKED_COLUMNS
    }
    return union_with_label("table_name", quantiles)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs exceeding 0.2% of a bronze column, a sign of mass resends or catch-all accounts."""
    snapshot = Snapshot(spark, data_dir)
    hot_keys = {
        entity.bronze_table: profiling.approx_hot_ids(snapshot.bronze(entity), columns)
        for entity, columns in _WATCHED_IDS
    }
    return union_with_label("table_name", hot_keys)
