"""Skew joins must match a plain join while distributing hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayer.operators.skew import HotKeys, blocked_join, salted_join
from assayer.queries import copies, quality, relations
from assayer.queries.registry import get_reference_sql
from assayer.session import overridden
from tests.comparing import assert_matches_sql, to_multiset, collect_by_key, values
from tests.rows import make_df


@pytest.fixture
def no_shortcuts(spark):
    """Disable auto-broadcast and adaptive query execution to simulate large-table plans."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, conf):
        yield


def compute_max_task_share(df) -> float:
    rows_per_task = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(rows_per_task) / sum(rows_per_task)


def test_detects_hot_keys_in_high_cardinality_column(spark):
    df = spark.range(900_000).selectExpr(
        "CASE id % 6 WHEN 0 THEN -1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key",
        "id",
    )
    salt_counts = collect_by_key(HotKeys(df, ["key", "id"]).lanes, "_hot", "_lanes")
    hot_hash, null_hash = spark.sql("SELECT xxhash64(-1L), xxhash64(NULL)").first()
    assert salt_counts.keys() == {hot_hash, null_hash} and salt_counts[
        hot_hash
    ] / salt_counts[null_hash] == pytest.approx(2, 0.25)
    assert HotKeys(df, ["id"]).lanes is None


def test_salts_key_exceeding_task_row_limit_regardless_of_share(
    spark, no_shortcuts, monkeypatch
):
    monkeypatch.setattr("assayer.operators.skew.TASK_ROWS", 200)
    left = spark.range(1_000_000).selectExpr("if(id < 500, 0, id) AS key", "id")
    joined_df = salted_join(left, spark.range(1).selectExpr("int(id) AS key"), "key")
    assert joined_df.count() == 500 and compute_max_task_share(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, small_hot_keys, how):
    keys = ["it's"] * 9 + ["unmatched"] * 5 + [None] * 5 + ["rare", "rarer"]
    left = make_df(
        [(key, n % 3) for n, key in enumerate(keys)], "key string, n int"
    ).repartition(3)
    right = make_df(
        [("it's", 1), ("it's", 2), ("rare", 3), (None, 4)], "key string, m int"
    )
    assert to_multiset(salted_join(left, right, "key", how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize(
    "columns",
    [("if(id < 150000, 0, id) AS key", "id"), ("if(id % 3 = 0, 0, id) AS key",)],
    ids=["hot rows in a few partitions", "exact copies everywhere"],
)
def test_salted_join_distributes_hot_key_across_tasks(spark, no_shortcuts, columns):
    left = spark.range(450_000, numPartitions=3 if len(columns) > 1 else 48).selectExpr(
        *columns
    )
    right = spark.range(450_000).toDF("key")
    assert compute_max_task_share(left.join(right, "key")) > 0.4
    assert compute_max_task_share(salted_join(left, right, "key")) < 0.2


def test_salts_are_deterministic_after_shuffle_output_loss(
    spark, no_shortcuts, small_hot_keys
):
    left = (
        spark.range(4000)
        .selectExpr("id % 2 AS key", "id % 50 AS n")
        .repartition(6, "n")
    )
    joined_df = salted_join(left, spark.range(2).toDF("key"), "key")
    with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
    first_run = with_partition_id_df.collect()

    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert to_multiset(with_partition_id_df.collect()) == to_multiset(first_run)


def test_blocked_join_matches_plain_join(spark, small_hot_keys):
    left = make_df(list(enumerate([1] * 11 + [2] * 7 + [3, 4, None])), "a int, key int")
    right = make_df(list(enumerate([1] * 8 + [3] * 5 + [2, 4, None])), "b int, key int")
    assert to_multiset(blocked_join(left, right, "key")) == to_multiset(
        left.join(right, "key")
    )


def test_blocked_join_distributes_hot_key_across_tasks(
    spark, no_shortcuts, monkeypatch
):
    monkeypatch.setattr("assayer.operators.skew.BLOCK_ROWS", 50)
    left, right = (
        spark.range(600).selectExpr("id % 1 AS key", f"id AS {side}") for side in "ab"
    )
    joined_df = blocked_join(left, right, "key")
    assert joined_df.count() == 600 * 600
    assert compute_max_task_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "query",
    [
        relations.trusted_orders,
        relations.customer_identity_clusters,
        quality.duplicate_conflicts,
        copies.pii_inheritance,
        copies.column_change_impact,
    ],
)
def test_queries_match_reference_sql_with_hot_keys(
    spark, small_dir, small_hot_keys, query
):
    assert_matches_sql(query(spark, small_dir), get_reference_sql(query), small_dir)
