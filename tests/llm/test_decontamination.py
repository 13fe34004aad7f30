"""Test spaced-seed matching against a brute-force search over all documents, items and offsets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex

from assayer.frames import create_small_df
from assayer.llm import decontamination
from assayer.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (n, prose(500 + n, num_words))
    for n, num_words in enumerate([40, 25, 16, 13, 9, 8, 7])
]
MIN_MATCHES_BY_LENGTH = {8: 7, 9: 7, 10: 8, 11: 9, 12: 10, 13: 10, 14: 11, 15: 12}


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def compute_expected_overlap(text, item_text):
    doc_words, item_words = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (t or "").lower())
        for t in (text, item_text)
    )
    windows = []
    for offset in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else ()
    ):
        matches = [
            pos
            for pos, w in enumerate(item_words, offset)
            if pos >= 0 and doc_words[pos : pos + 1] == [w]
        ]
        windows += (
            [pos for pos in matches if start <= pos < start + 16] for start in matches
        )
    windows = [
        window
        for window in windows
        if len(window) >= MIN_MATCHES_BY_LENGTH.get(len(item_words), 12)
    ]
    return windows and (
        min(map(min, windows)),
        max(map(max, windows)),
        max(map(len, windows)),
    )


def generate_contaminated_text(seed):
    """Embed a benchmark passage, with random word substitutions, in filler text."""
    rng = random.Random(seed)
    words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 3]) :]
    substitution_rate = rng.choice([0, 0.15, 0.25, 0.35])
    passage = ", ".join(
        "changed" if rng.random() < substitution_rate else word.title()
        for word in words
    )
    prefix = prose(seed, rng.choice([0, 20]))
    suffix = prose(-seed, rng.choice([0, 9]))
    return f"{prefix} {passage}.\n{suffix}"


@pytest.mark.parametrize("broadcast_seeds", [0, 10**6])
def test_overlaps_match_brute_force(
    spark, monkeypatch, small_hot_keys, broadcast_seeds
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_seeds)
    monkeypatch.setattr(
        decontamination, "_STRETCH_WORDS", 4096 if broadcast_seeds else 7
    )
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_contaminated_text(seed)) for seed in range(1, 200)),
        (300, "la " * 60),
    ]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (None, BENCHMARK_ITEMS[1][1]),
        (20, None),
        (21, ""),
        (22, "la " * 20),
    ]
    pairs = (
        (doc_id, item_id, compute_expected_overlap(text, item_text))
        for doc_id, text in rows
        for item_id, item_text in items
    )
    expected = {
        (doc_id, item_id, *overlap) for doc_id, item_id, overlap in pairs if overlap
    }
    assert {overlap[-1] for overlap in expected} >= {8, 9, 12, 13, 14, 15, 16}
    docs = add_conflicting_columns(documents(spark, rows))
    benchmark_df = add_conflicting_columns(benchmark(spark, items))
    assert sort_rows(find_overlaps(docs, benchmark_df)) == sort_rows(expected)


def test_detects_short_items_with_substitutions_at_any_position(spark):
    items = [(length, prose(700 + length, length)) for length in MIN_MATCHES_BY_LENGTH]
    rows = []
    expected = []
    for length, text in items:
        max_substitutions = length - MIN_MATCHES_BY_LENGTH[length]
        for positions in [
            *combinations(range(length), max_substitutions),
            range(max_substitutions + 1),
        ]:
            if len(positions) == max_substitutions:
                expected.append((len(rows), length))
            words = (
                "changed" if pos in positions else word
                for pos, word in enumerate(text.split())
            )
            rows.append((len(rows), " ".join(words)))
    overlaps_df = find_overlaps(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(overlaps_df.select("doc_id", "item_id")) == sort_rows(expected)


def test_scripts_without_spaces_are_compared_by_character(spark):
    # The questions and their modified copies are synthetic.
    chinese = "小明有五个苹果，吃了两个以后还剩下几个"
    thai = "แมวสามตัวกินปลาวันละกี่ตัว"
    clean_rows = [(1, "小明有五个朋友，他们每天一起去学校上课")]
    contaminated_rows = [
        (2, f"请问{chinese.replace('两', '三')}呢"),
        (3, f"ถามว่า{thai}ครับ"),
    ]
    benchmark_df = benchmark(spark, [(1, chinese), (2, thai)])
    assert (
        sort_rows(
            drop_contaminated(
                documents(spark, clean_rows + contaminated_rows), benchmark_df
            )
        )
        == clean_rows
    )


def test_rows_are_checked_independently_without_truncation(spark):
    passage = BENCHMARK_ITEMS[0][1]
    contaminated_rows = [
        (903, passage),
        (None, passage),
        (1, f"{prose(1, 60_000)} {passage}"),
        (903, passage),
    ]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows))
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    expected_flags = [(doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, True, 1) for doc_id, _ in contaminated_rows
    ]
    assert sort_rows(flag_contaminated(docs, benchmark_df)) == sort_rows(expected_flags)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(EDGE_CASE_ROWS)


def test_repeated_word_does_not_cause_join_explosion(spark):
    docs = documents(spark, [(1, "la " * 300_000)])
    benchmark_df = benchmark(spark, [(2, "la " * 3000)])
    assert sort_rows(find_overlaps(docs, benchmark_df)) == [(1, 2, 0, 299_999, 16)]


def test_prompt_shared_by_many_items_is_compared_once(spark, monkeypatch):
    prompt = prose(900, 14)
    items = [
        *BENCHMARK_ITEMS,
        *((100 + n, f"{prompt} {prose(1000 + n, 12)}") for n in range(70)),
    ]
    prompt_rows = [(1000 + n, f"{prose(2000 + n, 5)} {prompt}") for n in range(10)]
    rows = [
        *EDGE_CASE_ROWS,
        *prompt_rows,
        *((seed, generate_contaminated_text(seed)) for seed in range(1, 30)),
    ]
    # Eleven prompt words are below the match threshold. Odd ids get a twelfth matching word that
    # is not part of any common seed.
    for n in range(1, 9):
        words = items[-n][1].split()
        rows.append(
            (2000 + n, " ".join(words[3:14] + ["changed"] * 4 + words[18 : 18 + n % 2]))
        )

    compared_ids = []
    original_verify = decontamination._verified

    def verify_spy(hits, *args):
        compared_ids.append({row.doc_id for row in hits.select("key.doc_id").collect()})
        return original_verify(hits, *args)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    expected = [
        row
        for row in rows
        if not any(compute_expected_overlap(row[1], text) for _, text in items)
    ]
    assert sort_rows(clean_df) == sort_rows(expected) and {2001, 2002} & dict(
        expected
    ).keys() == {2002}
    assert {2001, 2002} <= compared_ids[1] and compared_ids[1].isdisjoint(
        dict(prompt_rows)
    )


def test_empty_tables(spark):
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_ROWS), benchmark(spark, []))
    assert sort_rows(clean_df) == sort_rows(EDGE_CASE_ROWS)
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    plan = get_executed_plan(
        find_overlaps(
            documents(spark, EDGE_CASE_ROWS), benchmark(spark, BENCHMARK_ITEMS)
        )
    )
    assert not regex.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("111111",))
    assert OverlapRule(window=13, substitutions=1, masks=("111111",))
