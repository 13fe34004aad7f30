"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import queries
from assayer.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii, redact_pii, scan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    add_conflicting_columns,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn_check(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[n] if i % 2 else n for i, n in enumerate(reversed(digits))) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 16 <= len(extract_digits(s)) <= 19
        and passes_luhn_check(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(extract_digits(s)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.._+-( 01😀",
                "a@b.c",
                "1.2",
                "256",
                "4111 1111",
                "11111111",
                " order ",
            ]
        ),
        max_size=25,
    )
)
def test_high_confidence_recognizers_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in scan(text, HIGH_CONFIDENCE_RECOGNIZERS)
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("pay to GB82 WEST 1234 5698 7654 32 now", ["iban"]),
        ("pay to GB83 WEST 1234 5698 7654 32 now", []),
        ("my amex is 378282246310005", ["payment_number"]),
        ("my amex is 378282246310006", []),
        ("part 378282246310005", []),
        ("card 4111 1111 1111 1111 1229", ["payment_number"]),
        ("Call (020) 555-0142", ["local_number"]),
        ("call about order 020 555-0142", []),
        ("SSN: 123-45-6789", ["ssn"]),
        ("SSN: 000-45-6789", []),
        ('token = "0123456789abcdef0123456789abcdef"', ["secret"]),
        ("commit 0123456789abcdef0123456789abcdef", []),
        (
            'a@example.org token = "0123456789abcdef0123456789abcdef"',
            ["email", "secret"],
        ),
        ('an example token = "0123456789abcdef0123456789abcdef"', []),
        ("+1 (020) 555-0142", ["phone"]),
        ("+1 (020) 555-0142 192.168.100.200", ["ip", "dialled_number"]),
        ("4111111111111111", ["card"]),
        ("4111111111111112 4111111111111111", ["payment_number"]),
        ("+44 20 7946 0018 4111 1111 1111 1112", ["dialled_number"]),
        ("example version 10.0.0.1, a@b.c_d@e.f", ["email", "email", "ip"]),
    ],
)
def test_scan_validates_checksums_and_context(text, kinds):
    assert [span.kind for span in scan(text)] == kinds


def test_scan_handles_repetitive_input_in_linear_time():
    for fragment in ("1", "a", "1 ", "a.", "+1", "0.", "a@"):
        assert scan(fragment * 200_000 + " ,x@y.zz")[0].kind == "email"


def test_spans_use_code_point_offsets_and_redaction_preserves_other_text(spark):
    text = (
        "😀 a@b.cc é 4111111111111111@10.0.0.1, +1 (020) 555-0142"
        + " x" * 100_000
        + " 1.2.3.4"
    )
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, text), (1, text)])
    )
    actual = (
        (doc_id, [s[:3] for s in spans]) for doc_id, spans in detect_pii(docs).collect()
    )
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, find_reference_spans(text))
    ] * 2
    assert sort_rows(actual) == sort_rows(expected)

    expected_text = "😀 [EMAIL] é [EMAIL], [PHONE]" + " x" * 100_000 + " [IP]"
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    assert sort_rows(redacted.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS + [(1, expected_text)] * 2
    )
    assert detect_pii(documents(spark, [])).collect() == []


def test_pii_query_matches_reference_on_sample_data(spark, medium_dir):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.personal_data(spark, medium_dir).drop("spans")
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)
