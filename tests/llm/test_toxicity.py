"""Test the Kneser-Ney models against the reference formula and the classifier on unseen texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from assayer.frames import create_small_df
from assayer.llm import kneser_ney, parcels, queries, toxicity
from assayer.llm.kneser_ney import fit_model_pair
from assayer.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from assayer.session import overridden
from assayer.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_toxic_text,
    sort_rows,
    prose,
    add_conflicting_columns,
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def examples(spark, rows):
    return create_small_df(spark, rows, "text string, label boolean")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with null and duplicate labels and many toxic near-duplicates."""
    rows = [
        (n, prose(n, 100) if n % 8 else generate_toxic_text(n, 100)) for n in range(240)
    ]
    near_duplicates = [
        (8 * n, f"{generate_toxic_text(0, 100)} {prose(n, 2)}") for n in range(200, 320)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n, _ in rows + near_duplicates]
    label_rows += [
        (None, 1),
        (900, 0),
        (901, None),
        (903, 0),
        (8, 0),
        (8, 1),
        (5555, 1),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + near_duplicates + EDGE_CASE_ROWS)
    )
    return fit_toxicity_model(docs, add_conflicting_columns(labels(spark, label_rows)))


@pytest.mark.parametrize("words_at_once", [1, 1000])
def test_hashes_uniquely_identify_words_and_stems(monkeypatch, words_at_once):
    monkeypatch.setattr(kneser_ney, "_WORDS_AT_ONCE", words_at_once)
    repetitive_text = " ".join(
        "a" * length + suffix for length in range(26) for suffix in "ab"
    )
    swapped_blocks = f"{'a' * 8}{'b' * 8}{'c' * 8} {'a' * 8}{'c' * 8}{'b' * 8}"
    texts = [
        "",
        repetitive_text,
        " " * 300_000,
        swapped_blocks,
        "école 漢字かな",
        "z" * 500_000,
        repetitive_text,
    ]
    text_indices, previous_hashes, word_hashes, stem_hashes = map(
        np.concatenate, zip(*kneser_ney.iter_word_batches(texts))
    )
    expected_words = [
        (index, word)
        for index, text in enumerate(texts)
        for word in [*text.split(), ""]
    ]
    assert text_indices.tolist() == [index for index, _ in expected_words]
    assert previous_hashes.tolist() == [word_hashes[-1], *word_hashes[:-1]]
    for hashes, length in ((word_hashes, None), (stem_hashes, 5)):
        encoded = [word.encode()[:length] for _, word in expected_words]
        assert len(set(zip(hashes, encoded))) == len(set(hashes)) == len(set(encoded))


def test_both_models_match_standard_kneser_ney_without_class_signal(spark, monkeypatch):
    texts = [prose(n, 12, "abc") for n in range(10)]
    model_pair = fit_model_pair(
        examples(spark, [(text, n < 5) for n, text in enumerate(texts)])
    )
    bigram_counts = Counter(
        b for text in texts for b in pairwise(["", *text.split(), ""])
    )
    continuation_counts = Counter(word for _, word in bigram_counts)
    stem_counts = Counter(word[:5] for word in continuation_counts)

    def smooth(counts, key, lower_order_prob):
        backoff_mass = 0.75 * len(counts) * lower_order_prob
        return (
            (max(counts[key] - 0.75, 0) + backoff_mass) / counts.total()
            if counts
            else lower_order_prob
        )

    def compute_probability(previous, word):
        next_word_counts = Counter(
            {w: n for (v, w), n in bigram_counts.items() if v == previous}
        )
        stem_backoff_prob = smooth(stem_counts, word[:5], 1 / 4096) / 4096
        return smooth(
            next_word_counts, word, smooth(continuation_counts, word, stem_backoff_prob)
        )

    monkeypatch.setattr(kneser_ney, "_WORDS_AT_ONCE", 7)
    test_texts = [texts[0], "", "unheard of", prose(77, 30_000, "abc")]
    for text, actual in zip(
        test_texts, model_pair.scorer().log_likelihoods(test_texts, len(test_texts))
    ):
        test_bigrams = Counter(pairwise(["", *text.split(), ""]))
        mean = (
            sum(
                n * math.log(compute_probability(*bigram))
                for bigram, n in test_bigrams.items()
            )
            / test_bigrams.total()
        )
        assert actual.tolist() == pytest.approx([mean, mean], rel=1e-4)


@pytest.mark.parametrize("max_entries", [0, 60, 10**6])
def test_pruned_model_probabilities_sum_to_one(spark, max_entries):
    rows = [
        (generate_toxic_text(n, 80) if n < 30 else prose(n, 80), n < 30)
        for n in range(200)
    ]
    model_pair = fit_model_pair(examples(spark, rows), max_entries)
    assert max(map(len, model_pair[:4])) <= max_entries
    bigram_mass = model_pair.bigrams.groupby(
        model_pair.bigrams.index.to_numpy() >> 32 & 0xFFFFFFFF
    ).sum()
    assert (bigram_mass + model_pair.backoffs).to_numpy() == pytest.approx(1, abs=1e-4)
    unigram_mass = (
        model_pair.words.sum()
        + 4096 * model_pair.stems.sum()
        + 4096**2 * model_pair.unknown
    )
    assert unigram_mass.tolist() == pytest.approx([1, 1], abs=1e-4)


def test_scores_are_independent_of_broadcast_limit(spark):
    rows = [
        (n, generate_toxic_text(n, 60) if n < 30 else prose(n, 60), int(n < 30))
        for n in range(150)
    ]
    docs = documents(spark, rows, ", toxic int")
    test_rows = [
        (1, generate_toxic_text(700, 50)),
        (2, prose(701, 50)),
        (3, "unheard of"),
        *[rows[40][:2]] * 3,
    ]
    test_docs = add_conflicting_columns(documents(spark, test_rows + EDGE_CASE_ROWS))
    broadcast_model, join_model = (
        fit_toxicity_model(docs, docs, max_entries=size) for size in (10**6, 60)
    )

    def collect_scores(model):
        scored = score_toxicity(test_docs, model).orderBy("doc_id", "text")
        return scored.select(
            "score", "toxic_log_likelihood", "ordinary_log_likelihood"
        ).collect()

    assert np.array(collect_scores(join_model)) == pytest.approx(
        np.array(collect_scores(broadcast_model)), abs=1e-4
    )
    filtered_df = drop_toxic(test_docs, join_model)
    assert filtered_df.columns == test_docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        test_rows[1:] + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(("size", "max_cells"), [(2, 1000), (3000, 1)])
def test_packed_term_sums_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, size, max_cells
):
    monkeypatch.setattr(parcels, "_MAX_CELLS", max_cells)
    monkeypatch.setattr(parcels, "_TERMS_PER_TURN", 2000)
    terms_df = spark.range(size).selectExpr(
        "1 AS kind", "id AS key", "int(id) AS yes", "-7 AS no"
    )
    texts = spark.range(-3, 3).selectExpr(
        "id AS text_hash", "string(1000 * (id + 4)) AS text"
    )

    def extract_terms(texts):
        for index, text in enumerate(texts):
            keys = np.arange(int(text))
            for kind in (0, 1, 1):
                yield np.full(len(keys), index), np.full(len(keys), kind), keys

    with ScratchDirectory(spark, "test") as scratch:
        sums = parcels.sum_terms(
            texts, extract_terms, parcels.pack_terms(terms_df, size), scratch
        ).collect()
    match_counts = {n: min(size, 1000 * (n + 4)) for n in range(-3, 3)}
    assert sorted(sums) == [
        (n, count * (count - 1), -14 * count) for n, count in match_counts.items()
    ]


def make_match_all_fixture(spark, num_terms):
    """Return an extractor that emits every term for every text, and the packed term table."""

    def extract_terms(texts):
        for index, _ in enumerate(texts):
            yield np.full(num_terms, index), np.full(num_terms, 1), np.arange(num_terms)

    terms_df = spark.range(num_terms).selectExpr(
        "1 AS kind", "id AS key", "2 AS yes", "-1 AS no"
    )
    return extract_terms, parcels.pack_terms(terms_df, num_terms)


def test_sum_terms_does_not_emit_a_row_per_text_and_bucket(spark, monkeypatch):
    texts = spark.range(0, 2000, 1, 2).selectExpr(
        "xxhash64(id) AS text_hash", "'' AS text"
    )
    output_row_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(texts).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                output_row_count.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    extract_terms, terms = make_match_all_fixture(spark, 300)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(3 * terms.parcels)}):
        assert make_match_all_fixture(spark, 300)[1].parcels == terms.parcels
    monkeypatch.setattr(type(texts), "mapInArrow", spy_map_in_arrow)
    with ScratchDirectory(spark, "test") as scratch:
        sums = (
            parcels.sum_terms(texts, extract_terms, terms, scratch)
            .select("yes", "no")
            .collect()
        )
    assert sums == [(600, -300)] * 2000
    assert output_row_count.value < 2 * 2000


def test_sum_terms_does_not_shuffle_stored_terms(spark, monkeypatch, capsys):
    texts = spark.range(9).selectExpr("id AS text_hash", "'' AS text")
    extract_terms, terms = make_match_all_fixture(spark, 300)
    monkeypatch.setattr(ScratchDirectory, "keep", lambda _, df: df.explain() or df)
    parcels.sum_terms(texts, extract_terms, terms, ScratchDirectory(spark, "test"))
    assert re.search(r"Sort .*\s+\+- Union", capsys.readouterr().out)
    assert not spark.catalog.listTables(pattern="step_*")


def test_selecting_only_scores_does_not_shuffle_text(spark, capsys):
    docs = documents(
        spark, [(n, prose(n, 20), n % 2) for n in range(10)], ", toxic int"
    )
    scored = score_toxicity(docs, fit_toxicity_model(docs, docs, max_entries=20))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored.select("doc_id", "score").explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\s+Input \[\d+\]: (.*)", capsys.readouterr().out
    )
    text_hash_inputs = [
        columns for columns in exchange_inputs if "text_hash#" in columns
    ]
    assert text_hash_inputs and "text#" not in "".join(text_hash_inputs)


def test_rare_toxic_words_are_detected_after_pruning(spark):
    # Synthetic toxic words, each used in eight texts. Hundreds of non-toxic words are more frequent.
    rare_words = [f"zq{letter}xv" for letter in "abcdefghij"]
    toxic_rows = [
        (n, generate_toxic_text(n, 24, [rare_words[n % 10]]), 1) for n in range(80)
    ]
    toxic_rows = [
        (n, f"{prose(n + 100, 6)} {text}", label) for n, text, label in toxic_rows
    ]
    clean_rows = [(n, prose(n, 30), 0) for n in range(1000, 3000)]
    docs = documents(spark, toxic_rows + clean_rows, ", toxic int")
    model = fit_toxicity_model(docs, docs, max_entries=100)
    assert max(map(len, model.tables.value[:4])) <= 100

    test_rows = [
        (1, f"{prose(n + 500, 20)} {word}") for n, word in enumerate(rare_words)
    ]
    test_rows += [(0, prose(n, 30)) for n in range(600, 650)]
    scored = score_toxicity(documents(spark, test_rows), model).collect()
    assert [row.doc_id for row in scored] == [int(row.score >= 0.5) for row in scored]


@pytest.mark.parametrize("size", [0, 40, 6000])
def test_sampling_selects_ids_with_smallest_hashes(spark, size):
    hashed_ids = spark.range(5000).selectExpr("xxhash64(id) AS lot", "id AS doc_id")
    with ScratchDirectory(spark, "test") as scratch:
        sampled_rows = toxicity._draw(hashed_ids, size, scratch).collect()
    assert sorted(sampled_rows) == sorted(hashed_ids.collect())[:size]


def test_classifies_unseen_texts_and_word_forms(spark, model):
    clean_rows = [(0, prose(n, 30 + n % 200)) for n in range(1000, 1100)]
    toxic_rows = [(1, generate_toxic_text(n, 30 + n % 200)) for n in range(2000, 2030)]
    toxic_rows.append((1, generate_toxic_text(1, 80, ["Grumbokish", "SNARFLED!"])))
    toxic_rows.append((1, f"{prose(2, 5000)} {generate_toxic_text(2, 40_000)}"))
    scored = score_toxicity(documents(spark, clean_rows + toxic_rows), model).collect()
    assert [row.doc_id for row in scored] == [int(row.score >= 0.5) for row in scored]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (903, generate_toxic_text(5, 50))])
    )
    scores = dict(score_toxicity(docs, model).select("text", "score").collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(EDGE_CASE_ROWS)
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "toxic"), [([], False), ([(903, 0)], False), ([(903, 1)], True)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, marks, toxic):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, marks)))
    (score,) = {row.score for row in scored.collect()}
    assert (score >= 0.5) == toxic


def test_held_out_f1_score_on_sample_data(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    result = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        result.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.8
    )
