"""Streaming tests for incremental input, out-of-order files and recovery of uncommitted batches."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assayer import Layer
from assayer.operators.cleansing import trim_strings
from assayer.queries import dialect, silver, streams
from assayer.queries.snapshot import Snapshot
from assayer.sources.scratch import make_unique_name
from assayer.standards.entities import BILLING, ORDERS, PAYMENTS
from assayer.streaming import cleansing, matching, monitors
from assayer.streaming.ingest import start_bronze_ingest
from assayer.streaming.runner import read_parquet_stream
from tests.comparing import assert_matches_sql, to_multiset, values
from tests.rows import CLOCK, make_df, reopened, table


@pytest.fixture
def run_with_stop(lakehouse, tmp_path):
    """Run a job on each feed's first file, clear its commit log, and restart it on all files.

    This simulates a failure after a write but before its commit. The remaining files have much
    older modification times. The restart uses new schemas over the same directories. Returns
    the lakehouse that the restarted job wrote to.
    """

    def run(start_query: Callable, *feeds: Sequence[Path]):
        inboxes = [tmp_path / f"inbox_{index}" for index in range(len(feeds))]

        def stage_and_process_files(
            target, file_slice: slice, modified_at: datetime
        ) -> None:
            for inbox, feed in zip(inboxes, feeds):
                inbox.mkdir(exist_ok=True)
                for file in feed[file_slice]:
                    os.utime(shutil.copy(file, inbox), (0, modified_at.timestamp()))
            start_query(target, *map(str, inboxes)).awaitTermination()

        stage_and_process_files(lakehouse, slice(1), datetime(2024, 6, 1))
        (commits_dir,) = tmp_path.glob("lakehouse/audit/_checkpoints/*/commits")
        for commit_file in commits_dir.iterdir():
            commit_file.unlink()
        reopened_lakehouse = reopened(lakehouse)
        stage_and_process_files(
            reopened_lakehouse, slice(1, None), datetime(2020, 6, 1)
        )
        return reopened_lakehouse

    return run


@pytest.fixture
def parts(awkward_dir):
    return lambda name: sorted(Path(awkward_dir, f"bronze_{name}.parquet").iterdir())


def test_csv_files_are_ingested_exactly_once(run_with_stop, tmp_path):
    contents = [
        'id,note\n1,"a\nb"\n1,x,extra\n',
        "id,note\n\n2\n",
        "id,note\n2\njunk,c\n",
    ]
    files = [tmp_path / f"{index}.csv" for index in range(3)]
    for file, content in zip(files, contents):
        file.write_text(content)
    schema = {"id": "bigint", "note": "string"}

    def start_query(target, inbox):
        return start_bronze_ingest(target, "items", inbox, schema, files_per_batch=1)

    result = run_with_stop(start_query, files)
    bronze_df = result.bronze.read("items")
    assert to_multiset(bronze_df) == to_multiset(
        [(1, "a\nb"), (2, None), (2, None), (None, "c")]
    )
    assert values(result.audit.read("items_rejects"), "record_text") == ["1,x,extra"]


def test_ingest_with_new_checkpoint_appends_to_existing_table(lakehouse, tmp_path):
    lakehouse.bronze.replace("items", make_df([(0,)], "id bigint"))
    for run_id in (1, 2):
        inbox = tmp_path / f"inbox_{run_id}"
        inbox.mkdir()
        (inbox / "items.csv").write_text(f"id\n{run_id}\n")
        # Checkpoints are stored in the audit layer, so a new layer gives each run a new checkpoint.
        audit = Layer.open(
            lakehouse.spark,
            make_unique_name("audit"),
            str(tmp_path / f"audit_{run_id}"),
        )
        start_query = partial(
            start_bronze_ingest, replace(lakehouse, audit=audit), stamp_arrivals=True
        )
        start_query("items", str(inbox), {"id": "bigint"}).awaitTermination()
    bronze_df = lakehouse.bronze.read("items").selectExpr(
        "id", "received_at IS NOT NULL"
    )
    assert to_multiset(bronze_df) == to_multiset([(0, False), (1, True), (2, True)])


def test_orders_are_routed_exactly_once(spark, run_with_stop, parts, awkward_dir):
    def start_query(target, inbox):
        orders_entity = ORDERS.as_of(CLOCK.run_date)
        return cleansing.start_routing(
            read_parquet_stream(spark, inbox, 1), target, orders_entity
        )

    result = run_with_stop(start_query, parts("orders"))
    trimmed_sql = dialect.ORDERS.trimmed()
    usable_predicate = dialect.ORDERS.usable
    expectations = [
        (result.silver.read("quarantined_orders"), streams.STREAM_ORDER_QUARANTINE_SQL),
        (
            result.silver.read("accepted_orders"),
            f"SELECT *, {dialect.ORDERS.verdict} FROM ({trimmed_sql}) WHERE {usable_predicate}",
        ),
        (
            result.audit.read("rejected_orders").drop("failed_rules"),
            f"FROM ({trimmed_sql}) WHERE NOT ({usable_predicate})",
        ),
    ]
    for actual_df, expected_sql in expectations:
        assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_payment_upserts_match_batch_rebuild(spark, run_with_stop, parts, awkward_dir):
    def start_query(target, inbox):
        return cleansing.start_upserts(
            read_parquet_stream(spark, inbox, 1), target, PAYMENTS, CLOCK
        )

    result = run_with_stop(start_query, parts("payments"))
    for table_name, expected_sql in [
        ("silver_payments", silver.SILVER_PAYMENTS_SQL),
        ("quarantine_payments", silver.QUARANTINE_PAYMENTS_SQL),
    ]:
        assert_matches_sql(result.silver.read(table_name), expected_sql, awkward_dir)
    batch_log_df = result.audit.read("silver_payments_batches")
    applied_ids = values(batch_log_df.filter("state = 'applied'"), "batch_id")
    assert len(applied_ids) == 3 and not any(
        batch_id.startswith("None") for batch_id in applied_ids
    )


@pytest.mark.parametrize("storms", [True, False])
def test_deduplication_emits_each_transaction_once(
    spark, run_with_stop, parts, awkward_dir, tmp_path, storms
):
    def start_query(target, inbox):
        billing_df = read_parquet_stream(spark, inbox, 1)
        return cleansing.start_deduplication(
            billing_df, target, BILLING, 3, expect_storms=storms
        )

    result = run_with_stop(start_query, parts("billing_transactions"))
    deduped_df = result.silver.read("unique_billing_transactions")
    snapshot = Snapshot(spark, awkward_dir)
    assert to_multiset(deduped_df.select(BILLING.key)) == to_multiset(
        snapshot.silver(BILLING).select(BILLING.key)
    )
    assert to_multiset(deduped_df) <= to_multiset(
        trim_strings(snapshot.bronze(BILLING)).dropna(subset="customer_id")
    )

    state_store_dirs = {
        log.parent for log in tmp_path.glob("lakehouse/**/state/**/*.changelog")
    }
    assert len(state_store_dirs) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_quality_alerts_count_late_payments_by_event_date(
    spark, run_with_stop, parts, awkward_dir
):
    def start_query(target, inbox):
        return monitors.start_quality_alerts(
            read_parquet_stream(spark, inbox, 1), target, PAYMENTS
        )

    alerts_df = run_with_stop(start_query, parts("payments")).audit.read(
        "payments_quality_alerts"
    )
    assert_matches_sql(alerts_df, streams.STREAM_QUALITY_ALERTS_SQL, awkward_dir)


def test_no_catalog_row_is_counted_twice(spark, run_with_stop, parts, awkward_dir):
    def start_query(target, inbox):
        return monitors.start_compliance_summary(
            read_parquet_stream(spark, inbox, 1), target
        )

    summary_df = run_with_stop(start_query, parts("metadata")).audit.read(
        "catalog_compliance"
    )
    assert_matches_sql(summary_df, streams.STREAM_CATALOG_COMPLIANCE_SQL, awkward_dir)


def start_matching(target, *inboxes):
    orders_df, payments_df = (
        read_parquet_stream(target.spark, inbox, 1) for inbox in inboxes
    )
    return matching.start_payment_matching(orders_df, payments_df, target)


def test_matching_is_independent_of_batch_boundaries(
    run_with_stop, parts, awkward_dir, small_hot_keys
):
    result = run_with_stop(start_matching, parts("orders"), parts("payments"))
    unmatched_df = result.audit.read("unmatched_payments")
    assert_matches_sql(unmatched_df, streams.STREAM_UNMATCHED_PAYMENTS_SQL, awkward_dir)


@pytest.mark.parametrize("orders_first", [True, False])
def test_matching_window_bounds_are_inclusive_on_any_day(
    run_with_stop, tmp_path, orders_first
):
    epsilon = timedelta(microseconds=1)
    min_offset = timedelta(days=-30)
    max_offset = timedelta(days=1)
    cases = [
        (datetime(2024, 3, 1, hour) + timedelta(days=day), offset)
        for day in range(32)
        for hour in (0, 23)
        for offset in (
            min_offset - epsilon,
            min_offset,
            -epsilon,
            max_offset,
            max_offset + epsilon,
        )
    ]
    orders = [{"received_at": paid_at + offset} for paid_at, offset in cases]
    payments = [
        {"order_id": index, "received_at": paid_at}
        for index, (paid_at, _) in enumerate(cases)
    ]

    def write_feed(source: str, rows: list[dict], in_first_batch: bool) -> list[Path]:
        files = [tmp_path / f"{source}_{index}.parquet" for index in range(2)]
        for file, batch_rows in zip(
            files, [rows, []] if in_first_batch else [[], rows]
        ):
            pq.write_table(table(source, *batch_rows).toArrow(), file)
        return files

    feeds = write_feed("orders", orders, orders_first), write_feed(
        "payments", payments, not orders_first
    )
    unmatched_df = run_with_stop(start_matching, *feeds).audit.read(
        "unmatched_payments"
    )
    expected_ids = [
        index
        for index, (_, offset) in enumerate(cases)
        if not min_offset <= offset <= max_offset
    ]
    assert sorted(values(unmatched_df, "payment_id")) == expected_ids
