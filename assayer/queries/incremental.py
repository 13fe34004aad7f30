"""Incremental loads that merge batches into tables instead of running a full refresh."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from assayer.plans import gold
from assayer.plans.catalog_merge import merge_catalog
from assayer.plans.entity_upsert import EntityUpsert
from assayer.queries import dialect as sql
from assayer.queries.gold import GOLD_QUALITY_METRICS_SQL
from assayer.queries.snapshot import PRIOR_CATALOG, Snapshot, clock
from assayer.standards.catalog import BRONZE_CATALOG
from assayer.standards.entities import ORDERS

BATCH_BOUNDARIES = (datetime(2024, 1, 1), datetime(2024, 12, 1))


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver orders table by upserting three batches in arrival order."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    bronze = snapshot.bronze(ORDERS)
    EntityUpsert(lakehouse, ORDERS, bronze.schema, clock(spark)).backfill(
        bronze, BATCH_BOUNDARIES
    )
    return lakehouse.silver.read(ORDERS.silver_table)


SILVER_ORDERS_UPSERT_SQL = sql.ORDERS.silver()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from yesterday's extract, merge today's, and return quality metrics."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    loaded_at = clock(spark).loaded_at
    merge_catalog(
        lakehouse, snapshot.read(PRIOR_CATALOG), loaded_at - timedelta(days=1)
    )
    merge_catalog(lakehouse, snapshot.read(BRONZE_CATALOG), loaded_at)
    return lakehouse.gold.read(gold.QUALITY_METRICS.name)


GOLD_INCREMENTAL_REFRESH_SQL = f"""
    WITH old AS ({sql.trimmed("prior_metadata", sql.CATALOG_TEXT)}),
        new AS ({sql.trimmed("bronze_metadata", sql.CATALOG_TEXT)}),
        changed AS ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old))
    SELECT * REPLACE (
        if(EXISTS (FROM changed WHERE changed.column_id IS NOT DISTINCT FROM scored.column_id),
            TIMESTAMP '2025-01-01', TIMESTAMP '2024-12-31') AS _silver_loaded_at)
    FROM ({GOLD_QUALITY_METRICS_SQL}) AS scored
"""
