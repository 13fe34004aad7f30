"""Flag payments whose order does not arrive within the matching window.

A stream-stream outer join is unsuitable: its watermark would drop late rows and leave the most
recent payments unresolved. Instead, order arrivals are stored in a table, each payment is evaluated
immediately, and an unmatched payment is removed if a matching order is read later.

Time is bucketed into periods as long as the matching window, so each payment's window starts in
one period and ends in the next. It contains an arrival if and only if it contains the first
period's last arrival or the second period's first. One row per order and period is enough to check
this, which avoids a join explosion when an order has many duplicates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from assayer.model import DerivedTable
from assayer.operators.skew import salted_join
from assayer.sources.layers import Lakehouse
from assayer.sources.scratch import ScratchDirectory
from assayer.sources.table_group import (
    DELETE_FLAG_COLUMN,
    SEGMENT_ROWS,
    TableGroup,
    build_insert_changes,
)
from assayer.streaming.runner import AVAILABLE_NOW, Trigger, start_merge_query

UNMATCHED_PAYMENTS = "unmatched_payments"

_UNMATCHED_PAYMENTS_TABLE = DerivedTable(
    UNMATCHED_PAYMENTS,
    "Payments for which no order has arrived in time.",
    lambda df: df,
)
_ORDER_ARRIVALS_TABLE = DerivedTable(
    "order_arrivals",
    "When orders arrived, as far as matching needs to know.",
    lambda df: df,
)
_PAYMENT_SCHEMA = "payment_id bigint, order_id bigint, received_at timestamp_ntz"
_ARRIVAL_SCHEMA = "order_id bigint, period int, last_in_period timestamp_ntz, first_in_next timestamp_ntz"


def start_payment_matching(
    orders_df: DataFrame,
    payments_df: DataFrame,
    lakehouse: Lakehouse,
    days_before: int = 30,
    days_after: int = 1,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the audit table ``unmatched_payments`` from two bronze streams.

    A payment is matched if any row for its order arrived between ``days_before`` days before and
    ``days_after`` days after it, inclusive. The window must not change once the tables exist.
    """
    events_df = (
        payments_df.filter("payment_id IS NOT NULL")
        .select("payment_id", "order_id", "received_at")
        .unionByName(
            orders_df.select("order_id", "received_at"), allowMissingColumns=True
        )
        .filter("order_id IS NOT NULL")
    )
    matcher = PaymentMatcher(lakehouse, days_before, days_after)
    matcher.unmatched.create()
    return start_merge_query(
        events_df, lakehouse, UNMATCHED_PAYMENTS, matcher.merge, trigger
    )


class PaymentMatcher:
    """Merges batches of events into the order arrivals and unmatched payments tables.

    An event with a null payment id is an order. The arrivals table is append-only. Each batch looks
    up its order ids in both tables and rewrites only the segments of the unmatched payments found.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        days_before: int = 30,
        days_after: int = 1,
        segment_rows: int = SEGMENT_ROWS,
    ) -> None:
        def build_table_group(table: DerivedTable, schema_ddl: str) -> TableGroup:
            audit = lakehouse.audit
            schema = StructType.fromDDL(schema_ddl)
            return TableGroup(
                audit, schema, "order_id", [(audit, table)], (), segment_rows
            )

        self._before = days_before
        self._after = days_after
        self._arrivals = build_table_group(_ORDER_ARRIVALS_TABLE, _ARRIVAL_SCHEMA)
        self.unmatched = build_table_group(_UNMATCHED_PAYMENTS_TABLE, _PAYMENT_SCHEMA)

    def merge(self, batch_id: str, events_df: DataFrame) -> None:
        """Merge a batch into both tables. A retry skips any table that has already applied it."""
        self._arrivals.apply(
            batch_id, lambda _: build_insert_changes(self._summarized(events_df))
        )
        self.unmatched.apply(batch_id, partial(self._judge, events_df))

    def _summarized(self, events_df: DataFrame) -> DataFrame:
        """Aggregate order arrivals, assigning each to its own period and the previous one."""
        return (
            events_df.filter("payment_id IS NULL")
            .selectExpr(
                "*", f"explode(array(0, {self._before + self._after:d})) AS back"
            )
            .groupBy("order_id", self._period("back"))
            .agg(
                F.expr("max(received_at) FILTER (WHERE back = 0) AS last_in_period"),
                F.expr("min(received_at) FILTER (WHERE back > 0) AS first_in_next"),
            )
        )

    def _judge(self, events_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Evaluate new payments and re-evaluate unmatched ones whose order id is in the batch."""
        payments_df = build_insert_changes(
            events_df.filter("payment_id IS NOT NULL").distinct()
        )
        if not self.unmatched.is_empty():
            pending_df = self.unmatched.stored_under(
                events_df.select("order_id").distinct()
            )
            payments_df = payments_df.unionByName(
                pending_df.withColumn(DELETE_FLAG_COLUMN, F.lit(True))
            )
        candidates = scratch.keep_counted(payments_df)

        arrivals_df = (
            self._arrivals.stored_under(candidates.rows)
            .groupBy("order_id", "period")
            .agg(
                F.max("last_in_period").alias("last"),
                F.min("first_in_next").alias("first"),
            )
        )
        in_window_expr = (
            f"last >= received_at - INTERVAL {self._before:d} DAYS"
            f" OR first <= received_at + INTERVAL {self._after:d} DAYS"
        )
        # Assign each payment to the period in which its window starts.
        bucketed_df = candidates.rows.select(
            *events_df.columns, self._period(f"{self._before:d}")
        )
        unmatched_df = (
            salted_join(
                bucketed_df,
                arrivals_df,
                ["order_id", "period"],
                "left",
                size=candidates.size,
            )
            .filter(f"({in_window_expr}) IS NOT TRUE")
            .select(*events_df.columns)
            .distinct()
        )
        return build_insert_changes(unmatched_df).unionByName(
            candidates.rows.filter(DELETE_FLAG_COLUMN)
        )

    def _period(self, days_back: str) -> Column:
        day_expr = f"unix_date(date(received_at)) - {days_back}"
        return F.expr(
            f"int(floor(({day_expr}) / {self._before + self._after:d})) AS period"
        )
