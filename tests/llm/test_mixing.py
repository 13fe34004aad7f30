"""Test data mixing against per-source word budgets computed with exact fractions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from assayer.frames import create_small_df
from assayer.llm.mixing import MixConfig, mix_documents, plan_mix
from assayer.operators.prefix_sums import with_exclusive_prefix_sum
from assayer.llm.queries import DEFAULT_MIX_CONFIG
from assayer.session import overridden
from assayer.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)


def corpus(spark, rows):
    return add_conflicting_columns(documents(spark, rows, ", source string"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * word_counts.total() - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        newly_capped = {
            name: 2 * word_counts[name]
            for name in targets
            if targets[name] > 2 * word_counts[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["web"] * 6 + ["Z", "a", "a1", "", "null", "é", "\uffff", "😀", None]
    regular_rows = [
        (n, prose(n, rng.randint(1, 60)), rng.choice(sources)) for n in range(300)
    ]
    edge_cases = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (1, None, "silent"),
        (2, prose(2, 9000), "long"),
    ]
    return (
        regular_rows
        + edge_cases
        + [(7, "three\tsame words", source) for source in "xyz"] * 900
    )


def test_prefix_sums_across_range_partitions(spark):
    values = [("big" if n % 3 else f"g{n % 7}", n, n % 11) for n in range(500)]
    df = create_small_df(spark, values, "name string, place int, value int")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums_df = with_exclusive_prefix_sum(
            df, ["name"], ["place"], "value", ScratchDirectory(spark, "test")
        )
        result = prefix_sums_df.collect()
    for name in {name for name, _, _ in values}:
        group = sorted(
            (row.place, row.value, row.before) for row in result if row.name == name
        )
        assert [row[2] for row in group] == [0, *accumulate(row[1] for row in group)][
            :-1
        ]
    assert len(result) == len(values)


def test_plan_allocates_exact_budget_per_source(spark, rows, small_hot_keys):
    plan_df = plan_mix(corpus(spark, rows), DEFAULT_MIX_CONFIG)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(plan_df)
    )
    result = plan_df.collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        (n, s, len(words(t))) for n, t, s in rows
    )
    for source, target in compute_expected_targets(rows).items():
        source_rows = [row for row in result if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(1 for row in source_rows if row.size and row.taken % row.size) <= 1
    assert sort_rows(
        plan_mix(corpus(spark, rows[::-1]).repartition(5), DEFAULT_MIX_CONFIG)
    ) == sort_rows(result)


def test_mixed_word_counts_match_budgets(spark, rows):
    docs = corpus(spark, rows)
    mixed_df = mix_documents(docs, DEFAULT_MIX_CONFIG)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    word_counts, input_rows = Counter(), set(rows)
    for row in mixed_df.collect():
        assert (
            row.taken == len(words(row.text)) > 0
            and row.epoch < 2
            and row.pool == "mine"
        )
        assert any(
            n == row.doc_id and (t or "").startswith(row.text) for n, t, _ in input_rows
        )
        word_counts[row.source] += row.taken
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in compute_expected_targets(rows).items()
    )


def test_explicit_weights_and_budget_exceeding_corpus_size(spark):
    docs = corpus(
        spark, [(1, "a b c d", "x"), (2, "a b c d", None), (3, "a b c d", "unnamed")]
    )

    def get_word_allocations(**config_kwargs):
        plan_df = plan_mix(docs, MixConfig({"x": 3, None: 1}, **config_kwargs))
        return dict(plan_df.select("doc_id", "taken").collect())

    assert get_word_allocations() == {1: 9, 2: 3, 3: 0}
    assert get_word_allocations(scale=10, max_epochs=2.5) == {1: 10, 2: 10, 3: 0}


def test_empty_corpus_and_null_text(spark):
    assert plan_mix(corpus(spark, []), DEFAULT_MIX_CONFIG).collect() == []
    assert sort_rows(
        plan_mix(corpus(spark, [(1, None, None)]), DEFAULT_MIX_CONFIG)
    ) == [(1, None, 0, 0, 0, 0)]
