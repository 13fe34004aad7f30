"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.frames import create_small_df

# Nulls, blanks, a duplicate row, a duplicate id, non-Latin scripts and non-BMP characters.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "one"),
    (903, "one"),
    (903, "Two  WORDS"),
    (None, "a text that has no id of its own"),
    (None, None),
    (-904, "ÉCOLE İstanbul ΣΊΣΥΦΟΣ 漢字かな 😀😀 \x00 no\u00a0break"),
    (1 << 62, "12345 !!! ..."),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key score size row pool before taken epoch fingerprint component label words start "
    "seed host path labels keys classes page count n_tokens lang_pred spans target"
).split()

# Made-up words that stand in for toxic terms.
TOXIC_TERMS = ("grumbok", "snarfle", "vexling")


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate text with Zipf-like word frequencies from a vocabulary seeded by ``alphabet``."""
    vocab_rng = random.Random(alphabet)
    rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(600)
    ]
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    return " ".join(rng.choices(vocabulary, weights, k=num_words))


def generate_toxic_text(
    seed: int, num_words: int, toxic_terms: Sequence[str] = TOXIC_TERMS
) -> str:
    """Generate text in which every 25th word is a toxic term."""
    rng = random.Random(seed)
    words = prose(seed, num_words).split()
    for pos in range(0, num_words, 25):
        words[pos] = rng.choice(toxic_terms)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with any ``extra_schema`` columns."""
    return create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def sort_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to tuples, sorted in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
