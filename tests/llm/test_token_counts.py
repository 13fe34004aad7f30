"""Test transducer token counts against the SentencePiece library."""

from __future__ import annotations

import os
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from assayer.llm import queries, token_counts, transducer
from assayer.llm.token_counts import count_tokens_per_text, count_tokens
from assayer.llm.transducer import Transducer, read_sentencepiece
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_sentencepiece(path)


@pytest.fixture(scope="module")
def assert_exact(library, vocabulary):
    tokenizer = Transducer(vocabulary.ranks)

    def assert_counts_match(texts):
        actual = count_tokens_per_text(
            tokenizer, (t and vocabulary.prefix + t for t in texts), len(texts)
        )
        assert actual.tolist() == [
            len(ids) for ids in library.encode(texts, num_threads=1)
        ]

    return assert_counts_match


def test_counts_match_for_all_pieces_and_random_concatenations(
    assert_exact, vocabulary
):
    rng = random.Random(0)
    pieces = list(vocabulary.ranks)
    ascii_pieces = [piece for piece in pieces if piece.isascii()]
    assert_exact(
        pieces + ["".join(rng.choices(ascii_pieces, k=5)) for _ in range(6000)]
    )


def test_counts_match_for_short_texts_with_tied_merge_ranks(assert_exact):
    assert_exact(["".join(chars) for chars in product(" =-a\r", repeat=6)])
    assert_exact(
        [
            prefix + char * n + suffix
            for prefix, char, n, suffix in product("x ", " .*", range(70), "t}")
        ]
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("the ▁<s>\n")),
        max_size=8,
    )
)
def test_counts_match_for_arbitrary_text(assert_exact, texts):
    assert_exact(texts)


@pytest.mark.parametrize("period", ["a", " ", "=", "ab", "the", "é", " \r"])
def test_counts_match_for_periodic_text_where_speculation_never_converges(
    assert_exact, period
):
    assert_exact([prefix + period * 20_011 for prefix in ("", "x", "xyz ")])


def test_state_is_preserved_across_batches_and_table_resets(assert_exact, monkeypatch):
    monkeypatch.setattr(token_counts, "_SYMBOLS_AT_ONCE", 333)
    monkeypatch.setattr(transducer, "_MAX_TABLE_BYTES", 0)
    assert_exact([prose(1, 700), "", "a" * 1500, prose(2, 300).replace(" ", "")])


def test_count_tokens_handles_edge_cases(spark, library, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<s> special </s><unk> <0x41>"),
        (2, prose(2, 120_000)),
    ]
    actual = count_tokens(add_conflicting_columns(documents(spark, rows)), vocabulary)
    expected = ((doc_id, len(library.encode(text or ""))) for doc_id, text in rows)
    assert sort_rows(actual.select("doc_id", "n_tokens")) == sort_rows(expected)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_token_query_matches_sentencepiece_on_sample_data(spark, library, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = (
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in rows
    )
    expected = ((*row, row[2] > 4096) for row in counts)
    assert sort_rows(queries.document_tokens(spark, medium_dir)) == sort_rows(expected)


def test_rejects_vocabulary_with_out_of_order_merges():
    with pytest.raises(ValueError, match="ranks before"):
        Transducer({"a": 9, "b": 9, "abb": 1, "ab": 2})
