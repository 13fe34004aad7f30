"""Tests that sketches and samples match exact results within their error bounds."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from assayer.operators import profiling
from assayer.operators.violations import review_sample
from assayer.queries import profiles, quality
from tests.comparing import to_multiset, collect_by_key, run_sql, values
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("snapshot", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_cardinality_is_within_tolerance_for_all_raw_columns(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    estimates_df = profiles.approx_column_cardinality(spark, snapshot_dir)
    estimates = {row[:2]: row for row in estimates_df.collect()}
    exact_profiles = run_sql(profiles.COLUMN_PROFILE_SQL, snapshot_dir).to_pylist()
    assert len(estimates) == len(exact_profiles) == 62
    for profile in exact_profiles:
        estimate = estimates[profile["table_name"], profile["column_name"]]
        assert (
            estimate.non_null_count == profile["record_count"] - profile["null_count"]
        )
        assert estimate.distinct_estimate == pytest.approx(
            profile["distinct_count"], rel=0.03
        )


def test_approx_cardinality_is_within_tolerance_above_sketch_size(spark):
    df = spark.range(600_000).selectExpr(
        "id % 400000 AS number", "string(id % 70000) AS text"
    )
    estimates = collect_by_key(
        profiling.approx_cardinality(df), "column_name", "distinct_estimate"
    )
    assert estimates == pytest.approx({"number": 400_000, "text": 70_000}, rel=0.03)


def test_approx_quantiles_are_finite_and_within_rank_error():
    rng = random.Random(2)
    finite_values = [
        rng.choice([0.0, -rng.random(), rng.lognormvariate(0, 3)])
        for _ in range(30_000)
    ]
    invalid_values = [None, math.nan, math.inf, -math.inf] * 500
    df = make_df(
        [(x, None) for x in finite_values + invalid_values], "x double, nothing bigint"
    ).repartition(7)
    quantiles = profiling.approx_quantiles(df, ["x", "nothing"]).collect()

    finite_values.sort()
    assert [row.percent for row in quantiles] == [1, 25, 50, 75, 99] * 2
    for _, percent, count, value in quantiles[:5]:
        assert count == len(finite_values) and value in finite_values
        assert bisect_left(finite_values, value) <= (percent + 0.2) / 100 * count
        assert bisect_right(finite_values, value) >= (percent - 0.2) / 100 * count
    assert {row[2:] for row in quantiles[5:]} == {(0, None)}


def test_detects_hot_ids_when_cardinality_exceeds_sketch_size():
    exact_counts = Counter(
        {-1: 60_000, -2: 410, -3: 300, -4: 190, **dict.fromkeys(range(139_100), 1)}
    )
    ids = [*exact_counts.elements(), *[None] * 50_000]
    random.Random(4).shuffle(ids)
    hot_ids_df = profiling.approx_hot_ids(
        make_df([(i,) for i in ids], "id bigint").repartition(3), ["id"]
    )

    estimates = collect_by_key(hot_ids_df, "id_value", "estimated_rows")
    assert {-1, -2} <= estimates.keys() <= {-1, -2, -3}
    assert all(
        0 <= estimates[key] - exact_counts[key] <= 0.0005 * 200_000 for key in estimates
    )
    assert set(values(hot_ids_df, "value_count")) == {200_000}


def test_review_sample_is_unbiased_and_deterministic():
    stratum_sizes = {f"rule_{i}": size for i, size in enumerate([3, 25, *[400] * 20])}
    rows = [
        ("orders", key, rule)
        for rule, size in stratum_sizes.items()
        for key in range(size)
    ]
    violations_df = make_df(rows, "entity string, record_key bigint, rule string")
    sample_df = review_sample(violations_df)

    assert Counter(values(sample_df, "rule")) == {
        rule: min(size, 25) for rule, size in stratum_sizes.items()
    }
    assert dict(sample_df.select("rule", "stratum_size").collect()) == stratum_sizes
    sampled_keys = values(sample_df.filter("stratum_size = 400"), "record_key")
    assert (
        mean(sampled_keys) == pytest.approx(200, abs=20)
        and len(set(sampled_keys)) > 250
    )
    assert to_multiset(review_sample(violations_df.repartition(5))) == to_multiset(
        sample_df
    )
    assert to_multiset(review_sample(violations_df, seed=1)) != to_multiset(sample_df)


def test_review_sample_is_subset_of_violations(spark, medium_dir):
    sample_df = quality.quarantine_review_sample(spark, medium_dir)
    population = run_sql(quality.RULE_VIOLATIONS_SQL, medium_dir)
    assert to_multiset(sample_df.select("entity", "record_key", "rule")) < to_multiset(
        population
    )
