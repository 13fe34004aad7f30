"""Check near-duplicate table detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from assayer.operators import similarity
from assayer.operators.similarity import choose_lsh_params, redundant_table_pairs
from assayer.queries.snapshot import Snapshot
from tests.comparing import to_multiset
from tests.rows import make_df


def find_expected_similar_pairs(catalog_df) -> list[tuple]:
    columns = defaultdict(set)
    for table_id, name in (
        catalog_df.select("table_id", "column_name").dropna().collect()
    ):
        columns[table_id] |= {name.strip(" ").lower()} - {""}
    eligible_ids = sorted(
        table_id for table_id in columns if len(columns[table_id]) >= 10
    )
    pairs = (
        (
            a,
            b,
            len(columns[a] & columns[b]),
            len(columns[a] & columns[b]) / len(columns[a] | columns[b]),
        )
        for a, b in combinations(eligible_ids, 2)
    )
    return [pair for pair in pairs if pair[-1] >= 0.8]


def test_matches_brute_force_on_sample_catalog(spark, medium_dir):
    catalog_df = Snapshot(spark, medium_dir).read("bronze_metadata")
    expected = find_expected_similar_pairs(catalog_df)
    assert len(expected) > 50
    assert to_multiset(redundant_table_pairs(catalog_df)) == to_multiset(expected)


def test_handles_many_duplicates_threshold_boundary_and_dirty_names(
    spark, small_hot_keys
):
    def make_columns(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    tables = {
        **{copy_id: make_columns("a", 12) for copy_id in range(9)},
        **{copy_id: make_columns("a", 15) for copy_id in range(-5, 0)},
        **{
            variant_id: [*make_columns("b", 20), f"own{variant_id}"]
            for variant_id in range(20, 28)
        },
        30: [*make_columns(" A", 12), "a0", "", "  ", None],
        31: make_columns("a", 16),
        40: make_columns("small", 9),
        41: make_columns("small", 9),
        50: make_columns("wide", 700),
        51: make_columns("wide", 600),
        None: make_columns("a", 12),
    }
    rows = [(table_id, name) for table_id, names in tables.items() for name in names]
    catalog_df = make_df(rows, "table_id bigint, column_name string")
    assert to_multiset(redundant_table_pairs(catalog_df)) == to_multiset(
        find_expected_similar_pairs(catalog_df)
    )


def test_splitting_lsh_buckets_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BUCKET_SETS", 1)
    rng = random.Random(8)
    rows = [
        (t, f"c{n}")
        for t in range(250)
        for n in rng.sample(range(21), rng.randint(10, 20))
    ]
    catalog_df = make_df(rows, "table_id bigint, column_name string")
    expected = find_expected_similar_pairs(catalog_df)
    assert sum(pair[-1] == 0.8 for pair in expected) > 100
    assert to_multiset(
        redundant_table_pairs(catalog_df, miss_rate=1e-7)
    ) == to_multiset(expected)


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = similarity._with_shared_names

    def count_and_verify(candidates_df, names_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, names_df)

    monkeypatch.setattr(similarity, "_with_shared_names", count_and_verify)
    # Each table has 12 template columns and 2 unique ones, for a Jaccard similarity of 0.75.
    catalog_df = spark.range(3000 * 14).selectExpr(
        "id DIV 14 AS table_id", "string(if(id % 14 < 12, id % 14, -id)) AS column_name"
    )
    assert redundant_table_pairs(catalog_df).isEmpty()
    assert candidate_counts == [0]


@pytest.mark.parametrize("set_count", [0, 1_000, 10**6, 10**9])
def test_lsh_params_bound_miss_rate_and_keep_false_positives_linear(set_count):
    rows_per_band, num_bands = choose_lsh_params(
        set_count, threshold=0.8, miss_rate=0.001
    )
    assert (1 - 0.8**rows_per_band) ** num_bands <= 0.001
    assert set_count * 0.2**rows_per_band <= 1
