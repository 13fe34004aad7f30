"""Cross-entity reports: referential integrity, reconciliation and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.model import ForeignKey
from assayer.operators import integrity
from assayer.operators.identity import identity_clusters
from assayer.operators.skew import HotKeys
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot
from assayer.standards.entities import (
    BILLING,
    CUSTOMERS,
    FOREIGN_KEYS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned silver foreign keys and whether each parent was dropped or never received."""
    snapshot = Snapshot(spark, data_dir)

    def get_silver(entity: Entity) -> DataFrame:
        # Select the same columns for every relationship so each entity is shuffled only once.
        fk_columns = (fk.column for fk in FOREIGN_KEYS if fk.child is entity)
        return snapshot.slim_silver(entity.without_warn_rules(), *fk_columns)

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child_df = get_silver(fk.child)
        parent_df = get_silver(fk.parent)
        return integrity.orphan_references(
            fk, child_df, parent_df, snapshot.bronze(fk.parent)
        )

    return snapshot.stacked(
        "relation", {fk.name: fk for fk in FOREIGN_KEYS}, find_orphans
    )


ORPHAN_REFERENCES_SQL = sql.union_all(
    f"""SELECT '{child.name}.{parent.key}' AS relation, {parent.key} AS missing_id,
            count(*) AS child_rows,
            if({parent.key} IN (SELECT {parent.key} FROM bronze_{parent.name}),
                'dropped', 'never_received') AS cause
        FROM ({child.silver()}) ANTI JOIN ({parent.silver()}) USING ({parent.key})
        WHERE {parent.key} IS NOT NULL GROUP BY {parent.key}"""
    for child, parent in [
        (sql.ORDERS, sql.CUSTOMERS),
        (sql.BILLING, sql.CUSTOMERS),
        (sql.ORDERS, sql.PRODUCTS),
        (sql.PAYMENTS, sql.ORDERS),
    ]
)


def trusted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders for reporting where the order, customer and product all pass every rule."""
    snapshot = Snapshot(spark, data_dir)
    hot_keys = HotKeys(snapshot.bronze(ORDERS), integrity.ORDER_REFERENCES)
    silver_dfs = (
        snapshot.slim_silver(e, "product_id") for e in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    trusted_df = integrity.trusted_orders(*silver_dfs, hot_keys)
    gold = snapshot.lakehouse().gold
    table = "trusted_orders"
    gold.replace(
        table,
        trusted_df,
        "Orders that pass every rule, as do their customer and product.",
    )
    return gold.read(table)


TRUSTED_ORDERS_SQL = f"""
    SELECT order_id, customer_id, product_id, {sql.ORDERS.day} AS order_day, quantity,
        total_amount, country, product_name
    FROM ({sql.ORDERS.silver()}) AS o
    JOIN ({sql.CUSTOMERS.silver()}) AS c USING (customer_id)
    JOIN ({sql.PRODUCTS.silver()}) AS p USING (product_id)
    WHERE o._dq_passed = 1 AND c._dq_passed = 1 AND p._dq_passed = 1
"""


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each silver order's total against its settled payments."""
    get_silver = Snapshot(spark, data_dir).slim_silver
    orders_df = get_silver(ORDERS.without_warn_rules(), "total_amount")
    return integrity.reconcile_payments(orders_df, get_silver(PAYMENTS))


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
    SELECT o.order_id, total_amount, count(amount) AS payment_count,
        coalesce(round(sum(amount::VARCHAR::DECIMAL(38, 9)), 2), 0)::DOUBLE AS paid_amount,
        CASE WHEN isfinite(total_amount) IS NOT TRUE THEN 'no_total'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN abs(paid_amount - total_amount) < 0.005 THEN 'matched'
            WHEN paid_amount > total_amount THEN 'overpaid'
            ELSE 'underpaid' END AS status
    FROM ({sql.ORDERS.silver()}) AS o
    LEFT JOIN ({sql.PAYMENTS.silver()}) AS p ON p.order_id = o.order_id
        AND lower(payment_status) IN ('completed', 'successful') AND isfinite(amount)
    GROUP BY o.order_id, total_amount
"""


def customer_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's orders, payments, billing records, and failed orders and payments."""
    get_silver = Snapshot(spark, data_dir).slim_silver
    return integrity.customer_quality_summary(
        *map(get_silver, (CUSTOMERS, ORDERS, PAYMENTS, BILLING))
    )


CUSTOMER_QUALITY_SUMMARY_SQL = f"""
    WITH o AS ({sql.ORDERS.silver()}), b AS ({sql.BILLING.silver()}),
    p AS (
        SELECT customer_id, paid._dq_passed
        FROM ({sql.PAYMENTS.silver()}) AS paid JOIN o USING (order_id))
    SELECT id AS customer_id, customer_passed,
        (SELECT count(*) FROM o WHERE customer_id = id) AS order_count,
        (SELECT count(*) FROM o WHERE customer_id = id AND _dq_passed = 0) AS failed_orders,
        (SELECT count(*) FROM p WHERE customer_id = id) AS payment_count,
        (SELECT count(*) FROM p WHERE customer_id = id AND _dq_passed = 0) AS failed_payments,
        (SELECT count(*) FROM b WHERE customer_id = id) AS billing_count
    FROM (SELECT customer_id AS id, _dq_passed AS customer_passed FROM ({sql.CUSTOMERS.silver()}))
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs transitively linked by a shared email address or phone number."""
    return identity_clusters(Snapshot(spark, data_dir).silver(CUSTOMERS))


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE people AS ({sql.CUSTOMERS.silver()}),
    contacts AS (
        SELECT customer_id, lower(email) AS contact FROM people
        WHERE regexp_matches(email, '{sql.EMAIL}')
        UNION ALL
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM people
        WHERE length(contact) >= 7),
    reached(customer_id, other) AS (
        SELECT customer_id, customer_id FROM people
        UNION
        SELECT reached.customer_id, theirs.customer_id FROM reached
        JOIN contacts AS mine ON mine.customer_id = other JOIN contacts AS theirs USING (contact))
    SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""
