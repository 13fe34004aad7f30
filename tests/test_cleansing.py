"""Test trimming, deduplication and the order of cleansing steps."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import nan

import pytest
from pyspark.sql import functions as F

from assayer import RunClock
from assayer.operators import versions
from assayer.operators.cleansing import (
    cleanse,
    dedup_latest,
    quarantine,
    add_load_timestamp,
    trim_strings,
)
from assayer.queries.snapshot import Snapshot
from assayer.standards.entities import BILLING, CUSTOMERS, ENTITIES, ORDERS
from tests.comparing import to_multiset, collect_by_key, values
from tests.rows import CLOCK, make_df, table, make_df_with_values

pytestmark = pytest.mark.usefixtures("spark")


def make_order_versions(*changes: dict):
    return table("orders", *({"order_id": 7, **change} for change in changes))


def test_trim_strings_strips_only_spaces_from_top_level_columns():
    schema = "`a.b` string, other string, blank string, nested array<string>, n int"
    df = make_df([(" a b ", "\tx\xa0 ", "  ", [" y "], 1)], schema)
    trimmed = trim_strings(df)
    assert trimmed.schema == df.schema
    assert trimmed.first() == ("a b", "\tx\xa0", "", [" y "], 1)


def test_dedup_keeps_latest_date_and_ranks_invalid_dates_last(either_sql_mode):
    dates = ["2024-01-01", None, "2024-2-1", "junk"]
    deduplicated_df = dedup_latest(
        make_order_versions(*({"order_date": d} for d in dates)),
        "order_id",
        "order_date",
    )
    assert values(deduplicated_df, "order_date") == ["2024-2-1"]


def test_dedup_breaks_same_day_ties_by_smallest_column_values():
    df = make_order_versions(
        {"order_date": "2024-01-01 23:00", "unit_price": nan},
        {"order_date": "2024-01-01 22:00", "unit_price": None},
        {"order_date": "2024-01-01 01:00", "unit_price": 1e308},
    )
    assert values(dedup_latest(df, "order_id", "order_date"), "unit_price") == [1e308]


def test_dedup_accepts_custom_tie_breakers_and_ignores_missing_date_column():
    df = make_order_versions(
        {"quantity": 1, "product_id": 9}, {"quantity": 2, "product_id": 8}
    )
    assert values(dedup_latest(df, "order_id", "no_such_date"), "quantity") == [1]
    assert values(
        dedup_latest(df, "order_id", tie_breakers=["product_id"]), "quantity"
    ) == [2]


def test_dedup_preserves_non_orderable_columns():
    df = make_order_versions({}, {}).select(
        "order_id", F.create_map(F.lit("k"), "quantity").alias("extra")
    )
    assert values(dedup_latest(df, "order_id"), "extra") == [{"k": 1}]


def test_dropping_latest_version_removes_entire_record():
    df = make_order_versions({}, {"order_date": "2024-02-01", "customer_id": None})
    assert cleanse(df, ORDERS, CLOCK).isEmpty()
    assert to_multiset(versions.dropped_records(df, ORDERS)) == to_multiset(
        [("7", "customer_id_not_null", 2, 1)]
    )
    assert versions.attrition(df, ORDERS).first() == (2, 0, 1, 1, 0, 0)


def test_keys_are_trimmed_before_dedup_and_blank_keys_are_valid():
    ids = [None, None, "", "  ", "T1", " T1 ", "t1"]
    silver = cleanse(
        make_df_with_values("billing_transactions", "transaction_id", *ids),
        BILLING,
        CLOCK,
    )
    assert collect_by_key(silver, "transaction_id", "_dq_passed") == {
        "": 1,
        "T1": 1,
        "t1": 1,
    }


def test_failing_rows_stay_in_silver_and_are_copied_to_quarantine():
    silver = cleanse(
        make_df_with_values("customers", "email", None, " ", "a@b", " a@b.c"),
        CUSTOMERS,
        CLOCK,
    )
    assert collect_by_key(silver, "email", "_dq_passed") == {
        None: 1,
        "": 0,
        "a@b": 0,
        "a@b.c": 1,
    }
    assert sorted(values(quarantine(silver), "email")) == ["", "a@b"]


def test_run_clock_sets_future_date_cutoff_and_load_timestamp():
    clock = RunClock(date(2024, 5, 1), datetime(2024, 5, 2, 6))
    silver = cleanse(
        make_df_with_values("orders", "order_date", "2024-05-01", "2024-05-02"),
        ORDERS,
        clock,
    )
    assert collect_by_key(silver, "order_date", "_dq_passed") == {
        "2024-05-01": 1,
        "2024-05-02": 0,
    }
    assert set(values(silver, "_silver_loaded_at")) == {clock.loaded_at}


def test_load_timestamp_defaults_to_current_time():
    (loaded_at,) = values(add_load_timestamp(table("orders", {})), "_silver_loaded_at")
    assert abs(loaded_at - RunClock.now().loaded_at) < timedelta(minutes=5)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleanse_is_invariant_to_row_order_duplicates_and_partitioning(
    spark, awkward_dir, entity
):
    bronze = Snapshot(spark, awkward_dir).bronze(entity)
    shuffled = bronze.unionAll(bronze).repartition(5).sortWithinPartitions(F.rand(1))
    assert to_multiset(cleanse(shuffled, entity, CLOCK)) == to_multiset(
        cleanse(bronze, entity, CLOCK)
    )


def test_history_has_one_version_per_day_and_ends_with_the_silver_row():
    names_by_date = {
        "junk": "z",
        None: "y",
        "2024-1-1": "b",
        "2024-01-01": "a",
        "2024-02-01": "",
    }
    df = table(
        "customers",
        *(
            {"customer_id": 1, "created_date": day, "first_name": names_by_date[day]}
            for day in names_by_date
        ),
    )
    history = versions.version_history(df, CUSTOMERS)
    columns = ["version_no", "valid_from", "valid_to", "first_name", "_dq_passed"]
    assert to_multiset(history.select(*columns)) == to_multiset(
        [
            (1, None, date(2024, 1, 1), "y", 1),
            (2, date(2024, 1, 1), date(2024, 2, 1), "a", 1),
            (3, date(2024, 2, 1), None, "", 0),
        ]
    )
    assert values(cleanse(df, CUSTOMERS, CLOCK), "first_name") == [""]
