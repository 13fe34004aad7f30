"""Silver and quarantine table queries. Each query writes its table and returns the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.model import Entity
from assayer.plans.silver import refresh_silver
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot, clock
from assayer.standards.catalog import BRONZE_CATALOG, SILVER_CATALOG
from assayer.standards.entities import BILLING, CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS


def _publish(
    spark: SparkSession, data_dir: str, entity: Entity, quarantine: bool
) -> DataFrame:
    lakehouse = Snapshot(spark, data_dir).lakehouse(entity.bronze_table)
    refresh_silver(
        lakehouse, clock(spark), [entity], catalog=False, quarantines=quarantine
    )
    return lakehouse.silver.read(
        entity.quarantine_table if quarantine else entity.silver_table
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer, flagged by the name, email, status and date rules."""
    return _publish(spark, data_dir, CUSTOMERS, quarantine=False)


SILVER_CUSTOMERS_SQL = sql.CUSTOMERS.silver()


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order if it has a customer ID, flagged by the order rules."""
    return _publish(spark, data_dir, ORDERS, quarantine=False)


SILVER_ORDERS_SQL = sql.ORDERS.silver()


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per product, flagged by the name, price, stock and date rules."""
    return _publish(spark, data_dir, PRODUCTS, quarantine=False)


SILVER_PRODUCTS_SQL = sql.PRODUCTS.silver()


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per payment if it has an order ID, flagged by the payment rules."""
    return _publish(spark, data_dir, PAYMENTS, quarantine=False)


SILVER_PAYMENTS_SQL = sql.PAYMENTS.silver()


def silver_billing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated billing transactions that have a customer ID."""
    return _publish(spark, data_dir, BILLING, quarantine=False)


SILVER_BILLING_TRANSACTIONS_SQL = sql.BILLING.silver()


def silver_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog rows, assessed against the eight compliance elements."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(BRONZE_CATALOG)
    refresh_silver(lakehouse, clock(spark), entities=[])
    return lakehouse.silver.read(SILVER_CATALOG)


SILVER_METADATA_SQL = sql.CATALOG


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers that fail a data quality rule."""
    return _publish(spark, data_dir, CUSTOMERS, quarantine=True)


QUARANTINE_CUSTOMERS_SQL = (
    f"SELECT * FROM ({SILVER_CUSTOMERS_SQL}) WHERE _dq_passed = 0"
)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders that fail a data quality rule."""
    return _publish(spark, data_dir, ORDERS, quarantine=True)


QUARANTINE_ORDERS_SQL = f"SELECT * FROM ({SILVER_ORDERS_SQL}) WHERE _dq_passed = 0"


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver products that fail a data quality rule."""
    return _publish(spark, data_dir, PRODUCTS, quarantine=True)


QUARANTINE_PRODUCTS_SQL = f"SELECT * FROM ({SILVER_PRODUCTS_SQL}) WHERE _dq_passed = 0"


def quarantine_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver payments that fail a data quality rule."""
    return _publish(spark, data_dir, PAYMENTS, quarantine=True)


QUARANTINE_PAYMENTS_SQL = f"SELECT * FROM ({SILVER_PAYMENTS_SQL}) WHERE _dq_passed = 0"
