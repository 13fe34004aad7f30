"""Detect and redact personally identifiable information (PII) in text.

A regular expression finds candidate spans, a validator such as Luhn or mod-97 confirms them, and
context words raise or lower their scores. Each text is scanned within its input partition, in time
linear in its length, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.arrays import iter_values
from assayer.llm.columns import sanitize_text

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words that suggest a match is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial sku version".split()
)
_WORD = re.compile(r"[^\W\d_]+")
# Excludes words inside a nearby email address or domain, which should not lower a span's score.
_STANDALONE_WORD = re.compile(r"(?<![^\W\d_]|@)(?<!\w\.)[^\W\d_]++(?!@|\.[^\W\d_])")
_NON_DIGITS = re.compile(r"[^0-9]+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": "float64"}
)


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """The pattern, validator and context words used to detect one kind of PII.

    If ``needs`` is set, ``pattern`` only runs on texts containing at least one of its characters.
    If the pattern starts with a repeated character class, set ``opening`` to that class to avoid
    restarting the search at every character of a long run; this does not affect the matches.
    A ``fallback`` recognizer only reports spans that earlier recognizers missed.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool
    needs: str = ""
    opening: str = ""
    fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        if self.needs and not any(map(text.__contains__, self.needs)):
            return
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.opening}){self.pattern}")
            if self.opening
            else match_regex
        )
        pos = 0
        while pos < len(text) and (
            match := match_regex.match(text, pos) or search_regex.search(text, pos)
        ):
            if self.confirm(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))
            pos = max(match.end(), pos + 1)

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        window = f"{before} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
        has_positive = not set(_WORD.findall(window)).isdisjoint(self.context.split())
        has_negative = not _NEGATIVE_CONTEXT_WORDS.isdisjoint(
            _STANDALONE_WORD.findall(window)
        )
        return round(
            min(1.0, self.score + _SUPPORT * has_positive - _DOUBT * has_negative), 2
        )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str, fewest: int = 16) -> bool:
    digits = _NON_DIGITS.sub("", found)
    return fewest <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(_NON_DIGITS.sub("", found)) <= 15


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(found: str) -> bool:
    return (
        len(set(found)) >= 10
        and any(map(str.isdigit, found))
        and any(map(str.isalpha, found))
    )


_DIGITS = "0123456789"
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# Patterns reported in any context: negative context cannot lower their score below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        score=0.85,
        context="contact correo courriel email mail mailto write",
        needs="@",
        opening="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.7,
        context="address client host ip login server",
        confirm=_is_ip_address,
        needs=_DIGITS,
        opening="[0-9]",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_WORDS, _is_card, needs=_DIGITS
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_WORDS, _is_phone, needs="+"
    ),
)

# Ambiguous patterns that require a strong checksum or supporting context words.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        confirm=passes_mod97,
        needs=_DIGITS,
    ),
    # Short card numbers, and card numbers adjacent to other digits such as an expiry date.
    Recognizer(
        "payment_number",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})\b",
        score=0.4,
        context=_CARD_WORDS,
        confirm=lambda found: _is_card(found, fewest=13),
        needs=_DIGITS,
    ),
    Recognizer(
        "local_number",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        score=0.3,
        context=_PHONE_WORDS,
        confirm=_is_phone,
        needs=_DIGITS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        score=0.4,
        context="security social ssn taxpayer",
        confirm=_is_social_security_number,
        needs=_DIGITS,
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_-]{24,}+",
        score=0.3,
        context="apikey bearer key passwd password secret token",
        confirm=_looks_random,
        needs=_DIGITS,
        opening="[A-Za-z0-9_-]",
    ),
)

# Fallbacks for high-confidence matches that fail validation because they include adjacent digits.
UNDELIMITED_RECOGNIZERS = (
    Recognizer(
        "payment_number",
        r"\b(?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b",
        score=0.6,
        context=_CARD_WORDS,
        confirm=_is_card,
        needs=_DIGITS,
        fallback=True,
    ),
    Recognizer(
        "dialled_number",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{3,4}){2}\b",
        score=0.6,
        context=_PHONE_WORDS,
        confirm=_is_phone,
        needs="+",
        fallback=True,
    ),
)

RECOGNIZERS = (
    HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS + UNDELIMITED_RECOGNIZERS
)


def scan(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the spans scoring at least ``min_score``, ordered by recognizer, then position."""
    spans: list[Span] = []
    for recognizer in recognizers:
        seen_starts = {span.start for span in spans} if recognizer.fallback else ()
        candidates = (
            span for span in recognizer.spans(text) if span.score >= min_score
        )
        spans += (span for span in candidates if span.start not in seen_starts)
    return spans


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every input row, including duplicates.

    ``spans`` is an array of ``(kind, start, end, score)``, and is empty for null or empty text.
    Spans of different kinds may overlap.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            scan(text, recognizers, min_score) for text in iter_values(texts)
        ]
        return pa.array(spans_per_text, pa.list_(_SPAN_TYPE))

    return docs.select(
        "doc_id", detect_spans(_prefilter_text(recognizers)).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Text without PII, including null
    text, is unchanged. All rows and columns are preserved.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        results = [
            _redact(text, scan(text, recognizers, min_score))
            for text in iter_values(texts)
        ]
        return pa.array(results, pa.string())

    return docs.withColumn(
        "text", F.coalesce(redact_texts(_prefilter_text(recognizers)), "text")
    )


def _prefilter_text(recognizers: Sequence[Recognizer]) -> Column:
    """Replace texts no recognizer can match with empty strings, so most never leave the JVM."""
    if not recognizers or not all(recognizer.needs for recognizer in recognizers):
        return sanitize_text()
    trigger_codes = sorted(
        {ord(char) for recognizer in recognizers for char in recognizer.needs}
    )
    trigger_pattern = "[" + "".join(f"\\x{{{code:x}}}" for code in trigger_codes) + "]"
    return F.when(F.col("text").rlike(trigger_pattern), sanitize_text()).otherwise("")


def _redact(text: str, spans: list[Span]) -> str | None:
    """Return the text with spans replaced by placeholders, or None if there are no spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if spans else None
