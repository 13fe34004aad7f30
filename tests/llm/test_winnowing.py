"""Test winnowing against a reference implementation and verify its matching guarantees."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayer.frames import create_small_df
from assayer.llm import winnowing
from assayer.llm.arrays import mix64
from assayer.llm.winnowing import (
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    find_matching_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)


def find_rightmost_minima(hashes, window_size):
    starts = range(len(hashes) - window_size + 1)
    return sorted(
        {min(range(s, s + window_size), key=lambda i: (hashes[i], -i)) for s in starts}
    )


def winnow(text, ngram_size, window_size):
    positions = [index for index, char in enumerate(text or "") if not char.isspace()]
    if not positions:
        return []
    values = [
        ord(text[pos].lower() if text[pos].isascii() else text[pos]) + 1
        for pos in positions
    ]
    ngram_size = min(ngram_size, len(values))
    powers = [
        pow(winnowing._HASH_BASE, ngram_size - 1 - index, 1 << 64)
        for index in range(ngram_size)
    ]
    polynomial_hashes = [
        sum(
            value * power
            for value, power in zip(values[start : start + ngram_size], powers)
        )
        % (1 << 64)
        for start in range(len(values) - ngram_size + 1)
    ]
    hashes = mix64(np.array(polynomial_hashes, np.uint64))
    minima_indices = find_rightmost_minima(
        hashes.tolist(), min(window_size, len(polynomial_hashes))
    )
    return [
        (int(hashes.view(np.int64)[index]), positions[index])
        for index in minima_indices
    ]


@given(st.lists(st.integers(0, 3), min_size=12, max_size=40), st.integers(1, 12))
def test_window_minima_selects_rightmost_on_ties(hashes, window_size):
    actual = winnowing.window_minima(np.array(hashes, np.uint64), window_size)
    assert actual.tolist() == find_rightmost_minima(hashes, window_size)


@pytest.mark.parametrize(("gram", "window"), [(25, 40), (3, 4), (1, 1)])
def test_fingerprints_match_reference_implementation(spark, gram, window):
    long_gap = "start" + " " * 70_000 + prose(3, 30)
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 200)),
        (2, prose(2, 12_000)),
        (3, long_gap),
        (4, "a" * 300),
    ]
    result = fingerprint_documents(
        add_conflicting_columns(documents(spark, rows)), gram, window
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.fingerprint))) for row in result]
    assert sort_rows(actual) == sort_rows(
        (doc_id, winnow(text, gram, window)) for doc_id, text in rows
    )


def test_locates_long_shared_passages_and_ignores_short_ones(spark):
    def make_text_pair(seed, length):
        passage = prose(seed, 40).replace(" ", "")[:length]
        return (
            seed,
            f"{prose(seed, 50, 'αβγδ')}{passage}α",
            f"{prose(seed, 9, 'жзик')}{passage}ж",
        )

    rows = [make_text_pair(seed, 64) for seed in range(40)] + [
        make_text_pair(seed, 24) for seed in range(40, 80)
    ]
    docs = documents(spark, rows, ", other string")
    fingerprints_df = docs.withColumns(
        {"a": fingerprint("text"), "b": fingerprint("other")}
    )
    for row in fingerprints_df.withColumn(
        "found", find_matching_positions(F.col("a"), F.col("b"))
    ).collect():
        assert bool(row.found) == (row.doc_id < 40)
        for left, right in row.found:
            assert row.text[left : left + 25] == row.other[right : right + 25]


def test_jaccard_similarity_measures_overlap_ignoring_case_and_whitespace(spark):
    text, other_text = prose(1, 2000), prose(2, 2000)
    rows = [
        (0, text, text.upper().replace(" ", "\n\n")),
        (1, text, text[: len(text) // 2] + other_text[: len(text) // 2]),
        (2, text, other_text),
        (3, None, ""),
        (4, text, None),
    ]
    similarity = jaccard_similarity(fingerprint("text"), fingerprint("other"))
    actual = dict(
        documents(spark, rows, ", other string").select("doc_id", similarity).collect()
    )
    assert actual == {0: 1, 1: pytest.approx(1 / 3, abs=0.05), 2: 0, 3: 1, 4: 0}


def test_fingerprinting_avoids_shuffle_and_handles_empty_input(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert "Exchange" not in get_executed_plan(fingerprint_documents(docs))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_matches_use_first_position_of_each_shared_hash(spark):
    long_text = prose(1, 200_000)
    short_text = prose(2, 500)
    texts = [
        (
            f"{short_text} {long_text} {short_text}",
            f"{long_text} {short_text} {short_text}",
        ),
        (None, short_text),
        ("", ""),
    ]
    pairs = create_small_df(spark, texts, "one string, other string").select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    for *fingerprints, actual in pairs.select(
        "*", find_matching_positions(F.col("one"), F.col("other"))
    ).collect():
        left, right = (dict(reversed(entries)) for entries in fingerprints)
        assert actual == sorted(
            (left[hash_value], right[hash_value])
            for hash_value in left.keys() & right.keys()
        )
