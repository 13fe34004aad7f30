"""Referential integrity checks and payment reconciliation across cleansed tables.

Child tables can be heavily skewed towards one customer or order. Child rows are therefore
pre-aggregated to one row per parent before a join where possible; otherwise the join is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.numeric import is_finite
from assayer.functions.sql_text import quoted
from assayer.model import ForeignKey
from assayer.operators.cleansing import trim_strings
from assayer.operators.rules import DQ_PASSED
from assayer.operators.skew import HotKeys, salted_join
from assayer.standards.entities import SETTLED_STATUSES

ORDER_REFERENCES = ("customer_id", "product_id")
HALF_CENT = 0.005

_PASSED_CONDITION = f"{DQ_PASSED} = 1"
_FAILED_COUNT_EXPR = f"count_if({DQ_PASSED} = 0)"


def orphan_references(
    foreign_key: ForeignKey,
    child: DataFrame,
    parent: DataFrame,
    parent_bronze: DataFrame,
) -> DataFrame:
    """Return the silver child's foreign key values missing from the silver parent, with the cause.

    A parent that was ``dropped`` needs repair; one that was ``never_received`` must be requested.
    """
    parent_id_expr = f"{quoted(foreign_key.parent.key)} AS missing_id"
    missing_ids = (
        child.selectExpr(f"{quoted(foreign_key.column)} AS missing_id")
        .filter("missing_id IS NOT NULL")
        .groupBy("missing_id")
        .agg(F.count("*").alias("child_rows"))
        .join(parent.selectExpr(parent_id_expr), "missing_id", "left_anti")
    )
    bronze_ids = trim_strings(parent_bronze).selectExpr(parent_id_expr).distinct()
    return missing_ids.join(
        bronze_ids.withColumn("cause", F.lit("dropped")), "missing_id", "left"
    ).fillna({"cause": "never_received"})


def trusted_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the silver orders where the order, its customer and its product pass every rule.

    ``hot_keys`` holds the skewed values of ``ORDER_REFERENCES`` and is detected from ``orders`` by
    default. Pass it if the keys are already known or are cheaper to compute from the bronze table.
    """
    orders = orders.filter(_PASSED_CONDITION).selectExpr(
        "order_id",
        *ORDER_REFERENCES,
        "try_to_date(order_date) AS order_day",
        "quantity",
        "total_amount",
    )
    hot_keys = hot_keys or HotKeys(orders, ORDER_REFERENCES)
    customers = customers.filter(_PASSED_CONDITION).select("customer_id", "country")
    products = products.filter(_PASSED_CONDITION).select("product_id", "product_name")
    joined = salted_join(orders, customers, "customer_id", hot=hot_keys)
    joined = salted_join(joined, products, "product_id", hot=hot_keys)
    return joined.select(*orders.columns, "country", "product_name")


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each silver order's total with the sum of its settled payments.

    Amounts are summed as decimals to avoid order-dependent floating-point rounding.
    """
    decimal_amount = "try_cast(amount AS decimal(38, 12))"
    paid_amount_expr = (
        f"coalesce(if(count({decimal_amount}) = count(*), double(round(try_sum({decimal_amount}), 2)), NULL),"
        " round(sum(amount), 2))"
    )
    settled_totals = (
        payments.filter(
            F.lower("payment_status").isin(*SETTLED_STATUSES) & is_finite("amount")
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.expr(paid_amount_expr).alias("paid_amount"),
        )
    )
    difference = F.col("paid_amount") - F.col("total_amount")
    status = (
        F.when(~is_finite("total_amount"), "no_total")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(F.abs(difference) < HALF_CENT, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.select("order_id", "total_amount")
        .join(settled_totals, "order_id", "left")
        .fillna(0, ["payment_count", "paid_amount"])
        .withColumn("status", status)
    )


def customer_quality_summary(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, billing: DataFrame
) -> DataFrame:
    """Count each silver customer's orders and payments (total and failed) and billing records."""
    payment_counts = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.expr(_FAILED_COUNT_EXPR).alias("failures")
    )
    order_counts = (
        orders.join(payment_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.expr(_FAILED_COUNT_EXPR).alias("failed_orders"),
            F.sum("payments").alias("payment_count"),
            F.sum("failures").alias("failed_payments"),
        )
    )
    billing_counts = billing.groupBy("customer_id").agg(
        F.count("*").alias("billing_count")
    )
    return (
        customers.selectExpr("customer_id", f"{DQ_PASSED} AS customer_passed")
        .join(order_counts, "customer_id", "left")
        .join(billing_counts, "customer_id", "left")
        .fillna(0)
    )
