"""Compare reports on small inputs with manually calculated results."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import pyarrow.parquet as pq
import pytest

from assayer.queries import catalog, profiles, quality, relations
from assayer.standards.deliveries import LAYOUTS
from tests.comparing import to_multiset
from tests.rows import table

LATER_DATE = "2024-02-01"


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on a snapshot with the given rows. Unspecified tables are empty."""

    def run_query(query, prior=(), **sources):
        tables = {
            f"bronze_{name}": table(name, *sources.get(name, ())) for name in LAYOUTS
        }
        for name, df in {**tables, "prior_metadata": table("metadata", *prior)}.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def rows(column_names: str, *records: tuple) -> list[dict]:
    """Build row dicts from tuples. Omitted trailing columns keep their valid defaults."""
    return [dict(zip(column_names.split(), record)) for record in records]


def test_reconciles_payments_with_orders(report):
    orders = rows(
        "order_id total_amount", (1, 0.3), (2, 10.0), (3, 10.0), (4, 10.0), (5, nan)
    )
    payments = rows(
        "payment_id order_id amount payment_status payment_date",
        (1, 1, 0.1),
        (2, 1, 0.2, "Successful"),
        (2, 1, 0.2, "Successful"),
        (3, 2, 10.0),
        (3, 2, 10.005, "completed", LATER_DATE),
        (4, 3, 10.0),
        (5, 3, -2.5),
        (6, 4, 10.0, "pending"),
        (7, 4, nan),
        (8, 5, 1.0),
        (9, 99, 1.0),
    )
    result_df = report(
        relations.order_payment_reconciliation, orders=orders, payments=payments
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 0.3, 2, 0.3, "matched"),
            (2, 10.0, 1, 10.01, "overpaid"),
            (3, 10.0, 2, 7.5, "underpaid"),
            (4, 10.0, 0, 0.0, "unpaid"),
            (5, nan, 1, 1.0, "no_total"),
        ]
    )


def test_orphan_references_distinguish_never_received_from_dropped(report):
    result_df = report(
        relations.orphan_references,
        customers=rows("customer_id status", (1, "unlisted")),
        products=rows("product_id", (1,)),
        orders=rows(
            "order_id customer_id product_id", (1, 7), (1, 7), (2, 7, 8), (3, None, 9)
        ),
        payments=rows("order_id", (1,), (3,), (4,), (None,)),
        billing_transactions=rows("transaction_id customer_id", ("a", 1), ("b", 7)),
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("orders.customer_id", 7, 2, "never_received"),
            ("orders.product_id", 8, 1, "never_received"),
            ("payments.order_id", 3, 1, "dropped"),
            ("payments.order_id", 4, 1, "never_received"),
            ("billing_transactions.customer_id", 7, 1, "never_received"),
        ]
    )


def test_drift_compares_first_sorted_row_per_column_id(report):
    column_names = "column_id term_name critical_data_element_flag"
    prior = rows(
        column_names, (1, "a"), (2, None), (3, "b"), (3, "a"), (4, "a"), (None, "a")
    )
    current = rows(
        column_names, (1, " a "), (2, "", True), (3, "A"), (3, None), (5, "a")
    )
    assert to_multiset(
        report(catalog.catalog_drift, prior, metadata=current)
    ) == to_multiset(
        [
            (2, "changed", "term_name", None, ""),
            (2, "changed", "critical_data_element_flag", "false", "true"),
            (3, "changed", "term_name", "a", "A"),
            (4, "removed", None, None, None),
            (5, "added", None, None, None),
        ]
    )


def test_compliance_transitions_count_each_column_once(report):
    column_names = "column_id system_id term_name"
    prior = rows(column_names, (1, 1), (2, 1), (3, 1, None), (4, 2), (6, 1))
    current = rows(
        column_names,
        *[(1, 1)] * 2,
        (2, 9),
        (2, 3, " "),
        (3, None),
        (5, None),
        (6, 1),
        (None,),
    )
    assert to_multiset(
        report(catalog.compliance_transitions, prior, metadata=current)
    ) == to_multiset(
        [
            (1, "compliant", "compliant", 2),
            (3, "compliant", "non_compliant", 1),
            (1, "non_compliant", "compliant", 1),
            (2, "compliant", "absent", 1),
            (None, "absent", "compliant", 1),
        ]
    )


def test_rollup_distinguishes_null_ids_from_subtotals(report):
    column_names = "system_id database_id schema_id table_id term_name"
    metadata = rows(
        column_names, (1, 1, 1, 1), (1, 1, 1, 1, None), (1, 1, None, 1), (1, 2, 1, None)
    )
    assert to_multiset(
        report(catalog.compliance_rollup, metadata=metadata)
    ) == to_multiset(
        [
            ("schema", 1, 1, 1, 2, 1, 1, 0.5, 93.75),
            ("schema", 1, 1, None, 1, 1, 1, 1.0, 100.0),
            ("schema", 1, 2, 1, 1, 0, 1, 1.0, 100.0),
            ("database", 1, 1, None, 3, 1, 2, 2 / 3, 287.5 / 3),
            ("database", 1, 2, None, 1, 0, 1, 1.0, 100.0),
            ("system", 1, None, None, 4, 1, 3, 0.75, 96.875),
            ("all", None, None, None, 4, 1, 3, 0.75, 96.875),
        ]
    )


def test_term_consistency_requires_one_description_and_classification(report):
    metadata = rows(
        "term_name term_description security_classification table_id",
        ("Email", "An address", "Public", 1),
        (" EMAIL", "an address ", None, 2),
        ("Phone", "", "Restricted", 1),
        ("Phone", None, "internal", None),
        ("Name", "Given", " ", 1),
        ("Name", "Family", None, 1),
        (" ", "No term", "Public", 1),
    )
    assert to_multiset(
        report(catalog.term_consistency, metadata=metadata)
    ) == to_multiset(
        [
            ("email", 2, 2, 1, "public", 0, 1),
            ("phone", 2, 1, 0, "internal", 1, 0),
            ("name", 2, 1, 2, None, 0, 0),
        ]
    )


def test_later_date_resolves_duplicate_conflict(report):
    payments = rows(
        "payment_id amount payment_date",
        *[(1, nan), (1, nan)],
        *[(2, 1.0), (2, 2.0, LATER_DATE)],
        *[(3, 1.0, LATER_DATE), (3, None, "2024-2-1 10:00")],
        *[(4, 1.0, "tbd"), (4, 2.0, " tbd")],
        *[(5, 1.0), (None, 1.0), (None, 2.0)],
    )
    result_df = report(quality.duplicate_conflicts, payments=payments)
    assert to_multiset(
        result_df.filter("table_name = 'bronze_payments'").drop("table_name")
    ) == to_multiset(
        [
            ("order_id", 4, 0, 0),
            ("amount", 4, 3, 2),
            ("payment_method", 4, 0, 0),
            ("payment_status", 4, 0, 0),
            ("payment_date", 4, 2, 1),
        ]
    )


def test_rolling_weekly_rate_uses_calendar_days(report):
    def make_daily_orders(day: int, num_passing: int, num_failing: int) -> list[dict]:
        received_at = datetime(2024, 3, day, 23, 59)
        return rows(
            "received_at quantity",
            *[(received_at, 1)] * num_passing,
            *[(received_at, 0)] * num_failing,
        )

    orders = (
        make_daily_orders(1, 9, 1)
        + make_daily_orders(7, 10, 0)
        + make_daily_orders(8, 0, 2)
    )
    assert to_multiset(
        report(quality.daily_quality_trend, orders=orders).drop("entity")
    ) == to_multiset(
        [
            (date(2024, 3, 1), 10, 1, 0.1, 0.1, 1),
            (date(2024, 3, 7), 10, 0, 0.0, 1 / 20, 0),
            (date(2024, 3, 8), 2, 2, 1.0, 2 / 12, 1),
        ]
    )


def test_approx_hot_keys_covers_all_monitored_columns(report):
    orders = [
        {"customer_id": 7 if n < 30 else n, "product_id": None} for n in range(2000)
    ]
    result_df = report(
        profiles.approx_hot_keys,
        orders=orders + rows("order_id customer_id product_id", *[(5, None, 3)] * 9),
        payments=rows("order_id", (4,), (4,), (None,)),
        billing_transactions=rows("transaction_id customer_id", ("a", 6)),
    )
    assert result_df.schema.simpleString() == (
        "struct<table_name:string,column_name:string,id_value:bigint,"
        "estimated_rows:bigint,value_count:bigint>"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("bronze_orders", "order_id", 5, 10, 2009),
            ("bronze_orders", "customer_id", 7, 30, 2000),
            ("bronze_orders", "product_id", 3, 9, 9),
            ("bronze_payments", "order_id", 4, 2, 2),
            ("bronze_billing_transactions", "customer_id", 6, 1, 1),
        ]
    )


def test_approx_quantiles_cover_all_validated_numeric_columns(report):
    orders = rows(
        "quantity unit_price total_amount", *((n, -1.0, nan) for n in range(1, 101))
    )
    result_df = report(
        profiles.approx_value_quantiles, orders=orders, payments=rows("amount", (2.5,))
    )
    assert result_df.schema.simpleString() == (
        "struct<table_name:string,column_name:string,percent:int,"
        "value_count:bigint,quantile_value:double>"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            row
            for percent in (1, 25, 50, 75, 99)
            for row in [
                ("bronze_orders", "quantity", percent, 100, percent),
                ("bronze_orders", "unit_price", percent, 100, -1.0),
                ("bronze_orders", "total_amount", percent, 0, None),
                ("bronze_products", "unit_price", percent, 0, None),
                ("bronze_products", "stock_quantity", percent, 0, None),
                ("bronze_payments", "amount", percent, 1, 2.5),
            ]
        ]
    )
