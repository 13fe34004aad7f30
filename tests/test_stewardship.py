"""Tests for stewardship jobs on stored layers: quarantine release, metadata harvest, key audits."""

from __future__ import annotations

import pytest

from assayer.operators.corrections import Corrections
from assayer.plans.harvest import harvest_catalog
from assayer.plans.release import release_quarantine
from assayer.plans.silver import refresh_silver
from assayer.plans.validation import (
    audit_stored_keys,
    find_duplicate_keys,
    quarantine_mismatches,
)
from assayer.queries import spot_checks
from assayer.standards.catalog import STANDARD_FIELDS
from assayer.standards.corrections import CORRECTIONS
from assayer.standards.entities import ENTITIES, ORDERS
from tests.comparing import to_multiset, collect_by_key, values
from tests.rows import CLOCK, table
from tests.test_refresh import inject_write_failures


@pytest.fixture
def stored(lakehouse):
    """Return a lakehouse with five silver orders, all quarantined except the first."""
    orders_df = table(
        "orders",
        {"order_status": "Shipped"},
        {"order_status": " SHP", "order_date": "05/03/2024"},
        {"order_status": "dlv", "quantity": 0},
        {"order_status": "shp\t", "order_date": "30/02/2024"},
        {"order_date": "02/01/2025"},
    )
    lakehouse.bronze.replace("bronze_orders", orders_df)
    refresh_silver(lakehouse, CLOCK, [ORDERS], catalog=False)
    return lakehouse


def test_quarantine_release_can_be_retried_after_failure(stored, monkeypatch):
    inject_write_failures(monkeypatch, "quarantine_orders", times=1)
    with pytest.raises(OSError):
        release_quarantine(stored, CORRECTIONS, CLOCK, [ORDERS])
    assert to_multiset(
        release_quarantine(stored, CORRECTIONS, CLOCK, [ORDERS]).drop("entity")
    ) == to_multiset(
        [
            (1, "order_date=2024-03-05, order_status=shipped", "", 1),
            (2, "order_status=delivered", "quantity_positive", 0),
            (
                3,
                "",
                "order_date_not_future, order_status_allowed, order_date_valid_type",
                0,
            ),
            (4, "order_date=2025-01-02", "order_date_not_future", 0),
        ]
    )
    silver_df = stored.silver.read("silver_orders")
    statuses = values(silver_df.orderBy("order_id"), "order_status")
    assert statuses == ["Shipped", "shipped", "delivered", "shp\t", "shipped"]
    assert to_multiset(stored.silver.read("quarantine_orders")) == to_multiset(
        silver_df.filter("order_id > 1")
    )


def test_rejects_chained_corrections():
    with pytest.raises(ValueError, match="both a correction and a mistake"):
        Corrections({"status": {"a": "B", "b": "c"}})


def test_invalid_rate_counts_each_row_once_per_failing_column(stored):
    harvested_df = harvest_catalog(stored, CLOCK, [ORDERS])
    invalid_rates = collect_by_key(
        harvested_df.filter("flag_dq_pass = 0"), "column_name", "dq_invalid_rate"
    )
    assert invalid_rates == {"quantity": 0.2, "order_date": 0.6, "order_status": 0.6}
    extract_df = stored.audit.read("harvested_metadata")
    assert (
        extract_df.dtypes == list(STANDARD_FIELDS.items()) and extract_df.count() == 9
    )


def test_audits_report_duplicate_keys_and_quarantine_mismatches(stored, tmp_path):
    layer = stored.silver
    assert audit_stored_keys(layer, [ORDERS]).isEmpty()
    silver_df = layer.read("silver_orders")
    quarantine_df = layer.read("quarantine_orders")
    duplicate_df = silver_df.filter("order_id = 0")
    layer.replace(
        "silver_orders", silver_df.filter("order_id <> 4").union(duplicate_df)
    )
    layer.replace("quarantine_orders", quarantine_df.filter("order_id <> 1"))

    assert to_multiset(
        audit_stored_keys(layer, [ORDERS]).drop("entity")
    ) == to_multiset(
        [
            ("0", 2, 0, 0, "DUPLICATES!", "OK"),
            ("1", 1, 1, 0, "OK", "MISMATCH!"),
            ("4", 0, 0, 1, "OK", "MISMATCH!"),
        ]
    )
    assert to_multiset(
        find_duplicate_keys(layer, "silver_orders", "order_id")
    ) == to_multiset([("0", 2)])
    mismatches_df = quarantine_mismatches(
        layer, "silver_orders", "quarantine_orders", "order_id"
    )
    assert to_multiset(mismatches_df) == to_multiset([("1", 1, 0), ("4", 0, 1)])

    for entity in set(ENTITIES) - {ORDERS}:
        stored.bronze.replace(entity.bronze_table, table(entity.name, {}))
    root = str(tmp_path / "lakehouse")
    failed_audits_df = spot_checks.audit_unique_keys(stored.spark, root).filter(
        "status = 'DUPLICATES!'"
    )
    assert values(failed_audits_df, "table_name") == ["silver_orders"]
    quarantine_df = collect_by_key(
        spot_checks.audit_quarantine(stored.spark, root), "entity", "quarantine_rows"
    )
    assert quarantine_df == {"customers": 0, "orders": 3, "products": 0, "payments": 0}
