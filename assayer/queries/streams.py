"""Streaming queries. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.queries import dialect as sql
from assayer.queries.gold import GOLD_ENRICHED_METADATA_SQL
from assayer.queries.ingest import bronze_table_sql
from assayer.queries.snapshot import Snapshot, clock
from assayer.standards.catalog import BRONZE_CATALOG
from assayer.standards.deliveries import LAYOUTS
from assayer.standards.entities import BILLING, ORDERS, PAYMENTS
from assayer.streaming import cleansing, matching, monitors
from assayer.streaming.ingest import start_bronze_ingest


def stream_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order records to the bronze table as their CSV files land."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    table = ORDERS.bronze_table
    with snapshot.delivery(["orders"]) as paths:
        start_bronze_ingest(
            lakehouse, table, paths["orders"], LAYOUTS["orders"]
        ).awaitTermination()
    return lakehouse.bronze.read(table)


STREAM_BRONZE_ORDERS_SQL = bronze_table_sql("orders")


def stream_silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, corrected and late-arriving payments into the silver and quarantine tables."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    payments_df = snapshot.stream(PAYMENTS.bronze_table)
    cleansing.start_upserts(
        payments_df, lakehouse, PAYMENTS, clock(spark)
    ).awaitTermination()
    return lakehouse.silver.read(PAYMENTS.silver_table)


STREAM_SILVER_PAYMENTS_SQL = sql.PAYMENTS.silver()


def stream_order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming orders and return the quarantined rows with their failed rules."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    orders_df = snapshot.stream(ORDERS.bronze_table)
    query = cleansing.start_routing(
        orders_df, lakehouse, ORDERS.as_of(clock(spark).run_date)
    )
    query.awaitTermination()
    return lakehouse.silver.read("quarantined_orders")


STREAM_ORDER_QUARANTINE_SQL = f"""
    SELECT *, array_to_string({sql.ORDERS.failed_rules}, ', ') AS failed_rules
    FROM ({sql.ORDERS.trimmed()}) WHERE {sql.ORDERS.usable} AND failed_rules <> ''
"""


def stream_billing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the billing stream so that each transaction is emitted exactly once."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    billing_df = snapshot.stream(BILLING.bronze_table)
    input_partitions = snapshot.bronze(BILLING).rdd.getNumPartitions()
    state_partitions = max(input_partitions, spark.sparkContext.defaultParallelism)
    cleansing.start_deduplication(
        billing_df, lakehouse, BILLING, state_partitions
    ).awaitTermination()
    return lakehouse.silver.read("unique_billing_transactions")


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming payments per day and rule, and alert when at least 10% fail."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    payments_df = snapshot.stream(PAYMENTS.bronze_table)
    monitors.start_quality_alerts(payments_df, lakehouse, PAYMENTS).awaitTermination()
    return lakehouse.audit.read("payments_quality_alerts")


STREAM_QUALITY_ALERTS_SQL = sql.union_all(
    f"""SELECT received_at::DATE::TIMESTAMP AS window_start, '{rule}' AS rule,
            count(*) AS record_count, count(*) FILTER ({fail_expr}) AS failed_count,
            if(10 * failed_count >= record_count, 1, 0) AS alert
        FROM ({sql.PAYMENTS.trimmed()}) GROUP BY 1"""
    for rule, fail_expr in sql.PAYMENTS.failures.items()
)


def stream_catalog_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update compliance metrics per system and priority from a streaming catalog extract."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    monitors.start_compliance_summary(
        snapshot.stream(BRONZE_CATALOG), lakehouse
    ).awaitTermination()
    return lakehouse.audit.read(monitors.COMPLIANCE_SUMMARY)


STREAM_CATALOG_COMPLIANCE_SQL = f"""
    SELECT system_id, governance_status, metadata_priority, count(*) AS record_count,
        avg(quality_score) AS avg_quality_score
    FROM (SELECT *, {sql.QUALITY_SCORE} FROM ({GOLD_ENRICHED_METADATA_SQL})) GROUP BY 1, 2, 3
"""


def stream_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching order received between 30 days before and one day after."""
    snapshot = Snapshot(spark, data_dir)
    lakehouse = snapshot.lakehouse()
    orders_df = snapshot.stream(ORDERS.bronze_table)
    payments_df = snapshot.stream(PAYMENTS.bronze_table)
    matching.start_payment_matching(
        orders_df, payments_df, lakehouse
    ).awaitTermination()
    return lakehouse.audit.read(matching.UNMATCHED_PAYMENTS)


STREAM_UNMATCHED_PAYMENTS_SQL = """
    SELECT DISTINCT payment_id, order_id, received_at FROM bronze_payments AS p
    WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND NOT EXISTS (
        FROM bronze_orders AS o WHERE o.order_id = p.order_id AND o.received_at
            BETWEEN p.received_at - INTERVAL 30 DAYS AND p.received_at + INTERVAL 1 DAY)
"""
