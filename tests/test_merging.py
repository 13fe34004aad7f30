"""Incremental merges must match a full rebuild, regardless of batch order, replays or failures."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from assayer.frames import union_all
from assayer.operators.cleansing import cleanse, quarantine
from assayer.operators.compliance import assess_metadata
from assayer.plans import gold
from assayer.plans.catalog_merge import merge_catalog
from assayer.plans.entity_upsert import EntityUpsert
from assayer.plans.silver import refresh_silver
from assayer.queries.snapshot import Snapshot
from assayer.session import overridden
from assayer.sources.scratch import make_unique_name
from assayer.sources.segments import SegmentedTable
from assayer.standards.entities import ORDERS
from assayer.streaming.matching import PaymentMatcher
from tests.comparing import to_multiset, collect_by_key, values
from tests.rows import CLOCK, reopened, table

DAYS = [datetime(2025, 1, day) for day in (1, 2, 3)]


def order(order_id: int, received_month: int, order_date: str, **overrides) -> dict:
    received_at = datetime(2024, received_month, 15)
    return {
        "order_id": order_id,
        "received_at": received_at,
        "order_date": order_date,
        **overrides,
    }


def upsert(lakehouse) -> EntityUpsert:
    return EntityUpsert(lakehouse, ORDERS, table("orders").schema, CLOCK)


def assert_equals_rebuild(lakehouse, *batches) -> None:
    expected_df = cleanse(union_all(batches), ORDERS, CLOCK)
    read_silver = lakehouse.silver.read
    assert to_multiset(read_silver("silver_orders")) == to_multiset(expected_df)
    assert to_multiset(read_silver("quarantine_orders")) == to_multiset(
        quarantine(expected_df)
    )


def make_sequential_rows(source: str, num_rows: int):
    """Build a DataFrame of valid rows with sequential keys starting at 0."""
    (key_col, *other_cols), template_df = table(source).columns, table(source, {})
    return template_df.select(
        F.expr(f"explode(sequence(0L, {num_rows - 1}))").alias(key_col), *other_cols
    )


def inject_publish_failure(monkeypatch, failing_table: str) -> None:
    """Fail a publish after the table's old segments are removed but before new ones are written."""
    original_replace = SegmentedTable.replace

    def delete_and_fail(target, df, *args):
        should_fail = target.table.name == failing_table
        original_replace(target, df.filter("false") if should_fail else df, *args)
        if should_fail:
            raise OSError("stopped")

    monkeypatch.setattr(SegmentedTable, "replace", delete_and_fail)


def measure_merge_io(monkeypatch, run_merge) -> tuple[Counter, Counter]:
    """Run a merge and return per-table row counts for the segments read and the rows written."""
    rows_read, rows_written = Counter(), Counter()
    original_read = SegmentedTable.read
    original_replace = SegmentedTable.replace

    def counting_read(target, *args):
        rows_read[target.table.name] += original_read(target, *args).count()
        return original_read(target, *args)

    def counting_replace(target, df, *args):
        rows_written[target.table.name] += df.count()
        original_replace(target, df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(SegmentedTable, "read", counting_read)
        patch.setattr(SegmentedTable, "replace", counting_replace)
        run_merge()
    return +rows_read, +rows_written


def test_upsert_matches_rebuild_after_unordered_and_replayed_batches(
    spark, lakehouse, awkward_dir
):
    bronze_df = Snapshot(spark, awkward_dir).bronze(ORDERS)
    batches = [bronze_df.filter(f"pmod(hash(*), 3) = {bucket}") for bucket in range(3)]
    for batch_index, batch_df in enumerate(batches):
        assert upsert(lakehouse).merge(str(batch_index), batch_df)
        assert_equals_rebuild(lakehouse, *batches[: batch_index + 1])

    assert not upsert(lakehouse).merge("0", batches[0])
    assert upsert(lakehouse).merge("resent", batches[0])
    assert_equals_rebuild(lakehouse, bronze_df)
    applied_df = upsert(lakehouse).tables.journal().filter("state = 'applied'")
    assert sorted(values(applied_df, "batch_id")) == ["0", "1", "2", "resent"]


def test_upsert_applies_corrections_and_deletes_and_ignores_stale_versions(lakehouse):
    def get_silver_files():
        return set(lakehouse.silver.read("silver_orders").inputFiles())

    first_df = table(
        "orders",
        order(1, 1, "2024-01-15"),
        order(2, 2, "2024-02-15", quantity=0),
        order(3, 2, "2024-02-15"),
    )
    upsert(lakehouse).merge("first", first_df)
    second_df = table(
        "orders", order(2, 3, "2024-03-15"), order(3, 3, "2024-03-15", customer_id=None)
    )
    upsert(lakehouse).merge("second", second_df)
    files_before = get_silver_files()
    stale_df = table(
        "orders", order(2, 4, "2024-01-01", quantity=0), order(3, 4, "2024-01-01")
    )
    upsert(lakehouse).merge("stale", stale_df)

    silver_df = lakehouse.silver.read("silver_orders")
    assert collect_by_key(silver_df, "order_id", "order_date") == {
        1: "2024-01-15",
        2: "2024-03-15",
    }
    assert lakehouse.silver.read("quarantine_orders").isEmpty()
    assert files_before and get_silver_files() == files_before


@pytest.mark.parametrize("next_batch", ["interrupted", "later"])
def test_new_session_recovers_interrupted_batch_first(
    lakehouse, monkeypatch, next_batch
):
    batches = {
        "first": table("orders", order(1, 1, "2024-01-01"), order(2, 1, "2024-01-01")),
        "interrupted": table("orders", order(2, 2, "2024-02-01", quantity=0)),
        "later": table("orders", order(3, 1, "2024-01-02")),
    }
    upsert(lakehouse).merge("first", batches["first"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "silver_orders")
        upsert(lakehouse).merge("interrupted", batches["interrupted"])
    assert lakehouse.silver.read("silver_orders").isEmpty()

    restarted = reopened(lakehouse)
    upsert(restarted).merge(next_batch, batches[next_batch])
    assert_equals_rebuild(
        restarted, batches["first"], batches["interrupted"], batches[next_batch]
    )


@pytest.mark.parametrize("history", [400, 4000])
def test_upsert_io_is_independent_of_history_size(lakehouse, monkeypatch, history):
    orders_upsert = EntityUpsert(
        lakehouse, ORDERS, table("orders").schema, CLOCK, segment_rows=100
    )
    orders_upsert.merge("history", make_sequential_rows("orders", history))
    updates = [order(key, 2, "2024-02-01", quantity=0) for key in (5, 250)]
    inserts = [order(10_000 + key, 2, "2024-02-01") for key in range(20)]
    batch_df = table("orders", *updates, order(350, 2, "2020-01-01"), *inserts)

    rows_read, rows_written = measure_merge_io(
        monkeypatch, lambda: orders_upsert.merge("day", batch_df)
    )
    # Three segments are scanned, and the two with an update are read again to be rewritten.
    assert rows_read["silver_orders"] <= 500
    assert (
        rows_written["silver_orders"] <= 220 and rows_written["quarantine_orders"] == 2
    )
    assert_equals_rebuild(lakehouse, make_sequential_rows("orders", history), batch_df)


@pytest.mark.parametrize("history", [400, 4000])
def test_payment_matcher_looks_up_only_orders_in_batch(lakehouse, monkeypatch, history):
    def make_events(orders_df, payments_df):
        payment_events_df = payments_df.selectExpr(
            "payment_id", "payment_id AS order_id", "received_at"
        )
        return union_all(
            [payment_events_df, orders_df.select("order_id", "received_at")], pad=True
        )

    matcher = PaymentMatcher(lakehouse, segment_rows=100)
    even_orders_df = make_sequential_rows("orders", history).filter("order_id % 2 = 0")
    matcher.merge(
        "history",
        make_events(even_orders_df, make_sequential_rows("payments", history)),
    )
    late_df = make_events(
        table("orders", {"order_id": 201}), table("payments", {"payment_id": 9001})
    )

    rows_read, rows_written = measure_merge_io(
        monkeypatch, lambda: matcher.merge("late", late_df)
    )
    assert rows_read["order_arrivals"] <= 102 and rows_written["order_arrivals"] == 2
    assert (
        rows_read["unmatched_payments"] <= 200
        and rows_written["unmatched_payments"] <= 100
    )
    unmatched_ids = set(
        values(lakehouse.audit.read("unmatched_payments"), "payment_id")
    )
    assert unmatched_ids == {*range(1, history, 2), 9001} - {201}


def test_full_refresh_and_upsert_can_alternate_on_same_tables(lakehouse):
    dropped_order = order(2, 1, "2024-01-15", customer_id=None)
    history_df = table("orders", order(1, 1, "2024-01-15"), dropped_order)
    batch_df = table(
        "orders", order(1, 2, "2024-02-01", quantity=0), order(2, 2, "2023-01-01")
    )
    lakehouse.bronze.replace("bronze_orders", history_df)
    for layers in (lakehouse, reopened(lakehouse)):
        refresh_silver(layers, CLOCK, [ORDERS], catalog=False)
        assert_equals_rebuild(reopened(layers), history_df)
        assert upsert(layers).merge(make_unique_name("batch"), batch_df)
        assert_equals_rebuild(layers, history_df, batch_df)
        assert_equals_rebuild(reopened(layers), history_df, batch_df)


@pytest.mark.parametrize("refreshed_meanwhile", [False, True])
def test_interrupted_migration_to_segments_loses_no_data(
    lakehouse, monkeypatch, refreshed_meanwhile
):
    first_df, second_df, rebuilt_df = (
        table("orders", order(key, 1, "2024-01-01")) for key in (1, 2, 3)
    )
    upsert(lakehouse).merge("first", first_df)
    lakehouse.silver.replace(
        "quarantine_orders", lakehouse.silver.read("quarantine_orders")
    )
    original_replace_all = SegmentedTable.replace_all

    def truncate_and_fail(target, df):
        original_replace_all(target, df.filter("false"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SegmentedTable, "replace_all", truncate_and_fail)
        upsert(lakehouse).merge("second", second_df)

    restarted = reopened(lakehouse)
    if refreshed_meanwhile:
        restarted.bronze.replace("bronze_orders", rebuilt_df)
        refresh_silver(restarted, CLOCK, [ORDERS], catalog=False)
    assert upsert(restarted).merge("second", second_df)
    assert_equals_rebuild(
        restarted, rebuilt_df if refreshed_meanwhile else first_df, second_df
    )


def test_schema_evolution_allows_new_columns_and_rejects_missing_columns(lakehouse):
    upsert(lakehouse).merge("first", table("orders", order(1, 1, "2024-01-01")))
    evolved_df = table("orders", order(2, 1, "2024-01-01")).withColumn(
        "note", F.lit("new")
    )
    EntityUpsert(lakehouse, ORDERS, evolved_df.schema, CLOCK).merge("wider", evolved_df)
    with pytest.raises(ValueError, match="note would be lost"):
        upsert(lakehouse).merge("narrower", table("orders", {}))
    assert collect_by_key(
        lakehouse.silver.read("silver_orders"), "order_id", "note"
    ) == {1: None, 2: "new"}


def test_single_update_rewrites_one_segment_per_affected_table(lakehouse, monkeypatch):
    def make_extract(edited_id: int):
        return make_sequential_rows("metadata", 1000).withColumns(
            {
                "pii_flag": F.expr("string(column_id % 2 = 0)"),
                "column_desc": F.expr(
                    f"if(column_id = {edited_id}, 'Edited.', 'Plain.')"
                ),
            }
        )

    merge_catalog(lakehouse, make_extract(-1), DAYS[0], segment_rows=100)
    _, rows_written = measure_merge_io(
        monkeypatch, lambda: merge_catalog(lakehouse, make_extract(333), DAYS[1])
    )
    assert max(rows_written.values()) <= 100 and gold.PII.name not in rows_written
    edited_df = lakehouse.gold.read(gold.TAGS.name).filter("day(_silver_loaded_at) = 2")
    assert collect_by_key(edited_df, "column_id", "column_desc") == {333: "Edited."}
    assert lakehouse.gold.read(gold.PII.name).count() == 500


def test_scattered_catalog_updates_write_few_files_per_segment(spark, lakehouse):
    def make_extract(description: str):
        description_col = F.expr(f"if(column_id % 10 = 0, '{description}', 'Plain.')")
        return make_sequential_rows("metadata", 2000).withColumn(
            "column_desc", description_col
        )

    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, large_table_conf):
        for description, day in zip(("Plain.", "Edited."), DAYS):
            merge_catalog(
                lakehouse, make_extract(description), day, 100, gold_tables=[gold.TAGS]
            )
    tags_df = lakehouse.gold.read(gold.TAGS.name)
    assert Counter(values(tags_df, "column_desc")) == {"Plain.": 1800, "Edited.": 200}
    assert (
        max(Counter(path.rpartition("/")[0] for path in tags_df.inputFiles()).values())
        <= 3
    )


def test_catalog_merge_matches_rebuild_after_failure(
    spark, lakehouse, awkward_dir, monkeypatch
):
    prior_df, current_df = map(
        Snapshot(spark, awkward_dir).read, ["prior_metadata", "bronze_metadata"]
    )
    merge_catalog(lakehouse, prior_df, DAYS[0])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, "gold_non_compliant_metadata")
        merge_catalog(lakehouse, current_df, DAYS[1])
    merge_catalog(lakehouse, current_df, DAYS[1])

    rebuilt_df = assess_metadata(current_df)
    ignored_cols = ["_silver_loaded_at"]
    stored_df = lakehouse.silver.read("silver_metadata")
    assert to_multiset(stored_df.drop(*ignored_cols)) == to_multiset(
        rebuilt_df.drop(*ignored_cols)
    )
    for view in gold.GOLD_TABLES:
        merged_df = lakehouse.gold.read(view.name)
        assert to_multiset(merged_df.drop(*ignored_cols)) == to_multiset(
            view.derive(rebuilt_df).drop(*ignored_cols)
        ), view.name

    files_before = set(stored_df.inputFiles())
    assert merge_catalog(lakehouse, current_df, DAYS[2])
    assert set(lakehouse.silver.read("silver_metadata").inputFiles()) == files_before


def test_catalog_merge_updates_load_time_only_for_changed_columns(
    lakehouse, small_hot_keys
):
    def make_extract(*rows: tuple):
        return table(
            "metadata", *({"column_id": key, **overrides} for key, overrides in rows)
        )

    null_key_rows = [(None, {"column_name": f"c{n}"}) for n in range(5)]
    prior_df = make_extract((1, {}), (2, {}), (3, {}), (4, {}), (5, {}), *null_key_rows)
    current_df = make_extract(
        (1, {"term_name": " text "}),
        (2, {"term_name": None}),
        *[(3, {})] * 2,
        (4, {"system_id": 77}),
        (6, {}),
        *null_key_rows[1:],
    )
    compliance_tables = [gold.COMPLIANT, gold.NON_COMPLIANT]
    merge_catalog(lakehouse, prior_df, DAYS[0], gold_tables=compliance_tables)
    merge_catalog(
        lakehouse, current_df, DAYS[1], segment_rows=2, gold_tables=compliance_tables
    )

    compliant, non_compliant = (
        to_multiset(
            lakehouse.gold.read(gold_table.name).selectExpr(
                "column_id", "day(_silver_loaded_at)"
            )
        )
        for gold_table in compliance_tables
    )
    assert compliant == to_multiset(
        [(1, 1), (3, 2), (3, 2), (4, 2), (6, 2), *[(None, 2)] * 4]
    )
    assert non_compliant == to_multiset([(2, 2)])
