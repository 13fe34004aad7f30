"""Tests for the physical plan properties that let queries scale to large tables."""

from __future__ import annotations

import re

import pytest

from assayer.operators import governance
from assayer.operators.cleansing import quarantine
from assayer.plans.gold import GOLD_TABLES, GOVERNED_CATALOG
from assayer.plans.silver import refresh_silver
from assayer.queries import (
    catalog,
    ingest,
    jobs,
    profiles,
    quality,
    relations,
    spot_checks,
)
from assayer.queries.registry import all_queries
from assayer.queries.snapshot import Snapshot
from assayer.session import overridden
from assayer.standards.entities import ENTITIES, ORDERS

REPORT_MODULES = {module.__name__ for module in (catalog, profiles, quality)}
REPORTS = [
    *(query for query in all_queries().values() if query.__module__ in REPORT_MODULES),
    ingest.csv_schema_violations,
    relations.orphan_references,
    relations.order_payment_reconciliation,
    relations.customer_quality_summary,
]


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with overridden(spark, conf):
        yield explain


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleansing_shuffles_once_after_partial_deduplication(
    spark, small_dir, plan_of, entity
):
    _, before_shuffle = plan_of(Snapshot(spark, small_dir).silver(entity)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize(
    "table", [*GOLD_TABLES, GOVERNED_CATALOG], ids=lambda table: table.name
)
def test_gold_tables_need_one_scan_and_no_shuffle(spark, small_dir, plan_of, table):
    plan = plan_of(table.derive(Snapshot(spark, small_dir).catalog()))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_flag_filters_are_pushed_down_to_parquet_scan(loaded, plan_of):
    refresh_silver(loaded, entities=[ORDERS])
    read_silver = loaded.silver.read
    assert "EqualTo(_dq_passed,0)" in plan_of(quarantine(read_silver("silver_orders")))
    assert "EqualTo(is_compliant,1)" in plan_of(
        governance.compliant(read_silver("silver_metadata"))
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (spot_checks.gold_row_counts, 1),
        (spot_checks.compliance_counts, 1),
        (jobs.silver_validation, 10),
        (jobs.gold_validation, 9),
    ],
)
def test_checks_scan_each_table_once(spark, small_dir, plan_of, query, tables):
    assert plan_of(query(spark, small_dir)).count("FileScan") == tables


def test_report_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(catalog.sensitive_by_table(spark, small_dir))
    assert "ReadSchema: struct<column_name:string,table_name:string>" in plan


def test_reports_prune_irrelevant_tie_breaker_columns(spark, small_dir, plan_of):
    assert "received_at" not in plan_of(quality.entity_rule_metrics(spark, small_dir))
    assert "total_amount" not in plan_of(quality.dropped_records(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.csv_schema_violations, 0),
        (catalog.catalog_drift, 2),
        (relations.order_payment_reconciliation, 3),
    ],
)
def test_joins_reuse_deduplication_partitioning(
    spark, small_dir, plan_of, query, shuffles
):
    assert plan_of(query(spark, small_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|Broadcast", plan)
