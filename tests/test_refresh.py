"""Tests for scheduled job outputs, failure handling and recovery."""

from __future__ import annotations

import time
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from assayer import Layer
from assayer.frames import union_all
from assayer.plans.promotion import promote
from assayer.plans.silver import refresh_silver
from assayer.queries import catalog, jobs, quality
from assayer.standards.entities import ORDERS, PRODUCTS
from tests.comparing import to_multiset, values
from tests.rows import CLOCK


def inject_write_failures(monkeypatch, failing_table: str, times: int) -> list[str]:
    """Fail the next `times` writes to a table and return a list that records all write attempts."""
    attempts, original_replace = [], Layer.replace

    def replace_or_fail(layer, table, *args, **kwargs):
        attempts.append(table)
        if table == failing_table and attempts.count(table) <= times:
            raise OSError("storage is away")
        original_replace(layer, table, *args, **kwargs)

    monkeypatch.setattr(Layer, "replace", replace_or_fail)
    return attempts


def test_partial_refresh_preserves_other_metrics_and_uses_one_load_time(loaded):
    refresh_silver(loaded, CLOCK, [PRODUCTS], catalog=False)
    refresh_silver(loaded, entities=[ORDERS])
    load_times = dict(
        loaded.audit.read("rule_metrics").select("table_name", "loaded_at").collect()
    )
    assert (
        load_times["silver_products"] == CLOCK.loaded_at != load_times["silver_orders"]
    )

    tables = ["silver_orders", "quarantine_orders", "silver_metadata"]
    stored_df = union_all(
        loaded.silver.read(table).select("_silver_loaded_at") for table in tables
    )
    assert set(values(stored_df, "_silver_loaded_at")) == {load_times["silver_orders"]}


def test_promotion_copies_missing_tables_and_overwrites_only_on_refresh(
    spark, lakehouse
):
    source_layer = lakehouse.audit
    tables = {"bronze": ["raw"], "gold": ["scores"]}

    def run_promotion(**options):
        return to_multiset(
            promote(source_layer, lakehouse, tables, **options).drop(
                "layer", "column_count"
            )
        )

    source_layer.replace("raw", spark.range(1))
    with pytest.raises(AnalysisException, match="scores"):
        run_promotion()
    source_layer.replace("raw", spark.range(2))
    source_layer.replace("scores", spark.range(5), "Scores.", {"team": "quality"})

    assert run_promotion() == to_multiset(
        [("raw", "kept", 1), ("scores", "created", 5)]
    )
    assert run_promotion() == to_multiset([("raw", "kept", 1), ("scores", "kept", 5)])
    assert run_promotion(refresh=True) == to_multiset(
        [("raw", "created", 2), ("scores", "created", 5)]
    )
    assert lakehouse.gold.annotations("scores") == ("Scores.", {"team": "quality"})
