"""Test the CLI end to end, from CSV ingestion to validated lakehouse layers."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from assayer.cli import main
from assayer.queries import layers, quality
from assayer.queries.registry import all_queries
from assayer.queries.snapshot import Snapshot
from assayer.sources.scratch import make_unique_name
from assayer.standards.deliveries import LAYOUTS
from tests.comparing import to_multiset, values
from tests.rows import table


@pytest.fixture
def run(spark, tmp_path):
    """Run each command with a unique schema prefix to simulate a separate session per call."""
    return lambda *args: main(
        [*args, "--root", str(tmp_path), "--prefix", make_unique_name("cli")]
    )


def test_load_merge_and_report_end_to_end(spark, run, tmp_path):
    for source, schema in LAYOUTS.items():
        (tmp_path / "delivery" / source).mkdir(parents=True)
        rows = "\n" + "," * (len(schema) - 1) + "1,new" if source == "products" else ""
        header = ",".join([*reversed(schema), "note"])
        (tmp_path / "delivery" / source / "export.csv").write_text(header + rows)
    run("load", "--delivery", str(tmp_path / "delivery"), "--loaded-at", "2024-06-01")

    batch = (
        table("products", {"product_id": 2})
        .drop("received_at")
        .withColumn("note", F.lit("x"))
    )
    batch.write.parquet(str(tmp_path / "batch"))
    options = ["--batch-id", "1", "--loaded-at", "2024-06-02"]
    run("merge", "products", str(tmp_path / "batch"), *options)
    silver = Snapshot(spark, str(tmp_path)).read("silver_products")
    merged = silver.selectExpr("product_id", "note", "day(received_at)", "_dq_passed")
    assert to_multiset(merged) == to_multiset([(1, "new", 1, 0), (2, "x", 2, 1)])

    trend = quality.daily_quality_trend(spark, str(tmp_path))
    assert to_multiset(trend) == to_multiset(
        [("products", date(2024, 6, 1), 1, 1, 1.0, 1.0, 1)]
    )


def test_merge_is_idempotent(run, small_dir, capsys):
    products_path, catalog_path = (
        f"{small_dir}/bronze_{name}.parquet" for name in ("products", "metadata")
    )
    for _ in range(2):
        run("merge", "products", products_path, "--batch-id", "monday")
        run("merge-catalog", catalog_path, "--loaded-at", "2025-01-01")
    assert (
        capsys.readouterr().out.splitlines() == ["merged"] * 2 + ["already merged"] * 2
    )


def test_query_uses_as_of_date(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data", small_dir, "--as-of", "2020-02-02", "--output", output_path]
    assert main(["query", "rule_not_future", *options]) == 0
    assert set(
        values(spark.read.parquet(output_path).filter("_dq_passed = 1"), "order_date")
    ) == {None}


def test_set_option_overrides_proposed_rules(spark, small_dir, capsys):
    main(
        [
            "query",
            "proposed_rule_impact",
            "--data",
            small_dir,
            "--set",
            "single",
            "quantity = 1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "single" in stdout and "total_matches_price" not in stdout


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == all_queries().keys()
        and "None" not in descriptions.values()
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
