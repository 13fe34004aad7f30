"""Test language identification against a reference naive Bayes model and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from assayer.llm import language_id, queries
from assayer.llm.language_id import (
    CharNGramHasher,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    add_conflicting_columns,
)

ALPHABETS = {
    "aa": "abcdeilmnor",
    "bb": "abcdeilmnst",
    "cc": "abcdéèçuvxy",
    "dd": "жзиклмнопрс",
}


def make_labelled_documents(spark, rows):
    return documents(spark, rows, ", lang string")


def grams(text, max_n):
    padded = " " * (max_n - 1) + text + " "
    ends = range(max_n, len(padded) + 1)
    return Counter(
        padded[end - size : end] for end in ends for size in range(1, max_n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 80, ALPHABETS[lang]), lang)
        for n in range(10)
        for lang in ALPHABETS
    ]
    edge_cases = [
        (None, None, "ee"),
        (1, "no label", None),
        (2, "", "aa"),
        (2, "", "aa"),
    ]
    return fit_language_model(
        add_conflicting_columns(make_labelled_documents(spark, rows + edge_cases))
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_LANGUAGES_AT_ONCE", 1)
    rows = [(1, "abab ba", "x"), (2, "aab", "x"), (3, "bcb ab", "y")]
    fitted_model = fit_language_model(
        make_labelled_documents(spark, rows).coalesce(1), CharNGramHasher(2, 20), 0.5
    )

    def compute_joint_score(text, lang):
        doc_ngrams = [grams(example, 2) for _, example, label in rows if label == lang]
        ngram_counts = sum(doc_ngrams, Counter())
        likelihoods = (
            (ngram_counts[ngram] + 0.5) / (ngram_counts.total() + 2**19)
            for ngram in grams(text, 2).elements()
        )
        return len(doc_ngrams) * math.prod(likelihoods)

    test_df = documents(spark, [(1, "ab"), (2, "cb b"), (3, "zz")])
    for row in identify_languages(test_df, fitted_model).collect():
        joint_scores = {lang: compute_joint_score(row.text, lang) for lang in "xy"}
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_counts_all_ngrams_in_long_texts():
    text = prose(1, 40_000, "ab")
    totals = Counter()
    for batch in CharNGramHasher(3, 24).count([text]):
        for bucket, count in zip(batch.buckets.tolist(), batch.counts.tolist()):
            totals[bucket] += count
    assert sorted(totals.values()) == sorted(grams(text, 3).values())


def test_classifies_unseen_documents_using_only_text(spark, model):
    rows = [
        (n, prose(n, 15, ALPHABETS[lang]), lang)
        for n in range(50, 80)
        for lang in ALPHABETS
    ]
    rows.append(
        (
            1,
            f"{prose(1, 9000, ALPHABETS['aa'])} {prose(1, 30_000, ALPHABETS['bb'])}",
            "bb",
        )
    )
    docs = make_labelled_documents(spark, rows).selectExpr(
        "doc_id", "text", "lang AS truth", "'aa' AS lang"
    )
    assert all(
        row.truth == row.lang_pred for row in identify_languages(docs, model).collect()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(ALPHABETS)
    result = identify_languages(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(EDGE_CASE_ROWS)
    for row in result:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS and 0 < row.score <= 1) == has_letters
        assert ((row.lang_pred, row.score) == ("und", 0)) != has_letters


def test_ties_and_empty_tables(spark, model):
    docs = documents(spark, [(1, "same")])
    tied_model = fit_language_model(
        make_labelled_documents(spark, [(1, "same", "y"), (2, "same", "x")])
    )
    assert identify_languages(docs, tied_model).first()[2:] == ("x", 0.5)
    empty_model = fit_language_model(make_labelled_documents(spark, []))
    assert identify_languages(docs, empty_model).first()[2:] == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    labelled_df = queries.read_table(spark, medium_dir, "documents")
    result = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert result.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
