"""Glossary term suggestions based on existing steward assignments.

The glossary grows with the catalog, so there are far too many classes for a classifier. Instead,
the model is a lookup table that maps each feature to its most frequent term in the training data.
Rows with identical text and training label are deduplicated into one *case*, which is scored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.frames import union_all
from assayer.functions.numeric import commonest
from assayer.functions.text import folded, singular, words
from assayer.learning.holdout import IS_TRAIN, with_split
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory, materialize

_TEXT_COLUMNS = ("column_name", "column_desc", "table_name")
_FEATURE_KINDS = ("meaning", "full_name", "name")

# A stop word occurs at least this often, but is in the row's term in at most this share of uses.
_MIN_STOP_WORD_COUNT = 5
_MAX_STOP_WORD_SHARE_IN_TERMS = 0.05

# Case ID, training label (null outside the training split) and row count.
_CASE_COLUMNS = ("case_id", "lesson", "n")


def suggest_terms(catalog: DataFrame) -> DataFrame:
    """Return each row's ID, name, label and split with a ``suggested_term`` and ``score`` up to 1.

    There are three kinds of feature: description keywords, the column name qualified by a table
    name keyword, and the column name alone. The highest-confidence feature of each kind votes for
    one term, and matching votes increase the score. Rows with no known features get null.
    """
    df = with_split(catalog, folded("term_name"))
    df = df.withColumn("lesson", F.expr(f"if({IS_TRAIN}, label, NULL)"))
    df = df.withColumn(
        "case_id", F.unhex(F.md5(F.to_json(F.struct(*_TEXT_COLUMNS, "lesson"))))
    )
    with ScratchDirectory(catalog.sparkSession, "glossary") as scratch:
        cases = scratch.keep(
            df.groupBy("case_id", "lesson", *_TEXT_COLUMNS)
            .agg(F.count("*").alias("n"))
            .select(
                *_CASE_COLUMNS,
                words("lesson").alias("term"),
                *(words(c).alias(c) for c in _TEXT_COLUMNS),
            )
        )
        features = scratch.keep(_extract_features(cases, scratch))
        model = scratch.keep(
            _best_term_per_feature(features.filter("lesson IS NOT NULL"))
        )
        top_vote_exprs = (
            f"max(struct(confidence, term)) FILTER (WHERE kind = '{k}') {k}"
            for k in _FEATURE_KINDS
        )
        suggestions = materialize(
            salted_join(
                features.filter(F.col("kind").isin(*_FEATURE_KINDS)), model, "clue"
            )
            .groupBy("case_id")
            .agg(*map(F.expr, top_vote_exprs))
            .select("case_id", _top_voted_term().alias("best")),
            "terms",
        )
    base_cols = ("column_id", "column_name", "label", "split")
    return salted_join(
        df.select(*base_cols, "case_id"), suggestions, "case_id", "left"
    ).select(*base_cols, "best.suggested_term", "best.score")


def _extract_features(cases: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Extract each case's features as rows with a ``kind`` and a feature hash (``clue``).

    A term's own tokens are treated as a description of it. Both name features share one key space,
    so ``status`` in ``orders`` matches ``order_status`` in any table.
    """

    def explode_tokens(tokens: Column | str) -> DataFrame:
        return cases.select("*", F.explode(F.array_distinct(tokens)).alias("word"))

    def hash_keywords(tokens_df: DataFrame, stop_words: DataFrame) -> DataFrame:
        keywords = salted_join(
            tokens_df.select(*_CASE_COLUMNS, "word"), stop_words, "word", "left_anti"
        )
        return keywords.groupBy(*_CASE_COLUMNS).agg(
            F.expr("bit_xor(xxhash64('meaning', word)) AS clue")
        )

    desc_tokens = explode_tokens("column_desc")
    table_tokens = explode_tokens(F.transform("table_name", singular)).filter(
        "size(column_name) > 0"
    )
    desc_stop_words, table_stop_words = (
        scratch.keep(_find_stop_words(df)) for df in (desc_tokens, table_tokens)
    )
    name_parts = table_tokens.select(*_CASE_COLUMNS, "word", "column_name")
    table_keywords = salted_join(name_parts, table_stop_words, "word", "left_anti")
    full_name_hash = "xxhash64('name', array_union(array(word), column_name)) AS clue"
    features_by_kind = {
        "meaning": hash_keywords(desc_tokens, desc_stop_words),
        "term": hash_keywords(explode_tokens("term"), desc_stop_words),
        "full_name": table_keywords.selectExpr(*_CASE_COLUMNS, full_name_hash),
        "name": cases.filter("size(column_name) > 0").selectExpr(
            *_CASE_COLUMNS, "xxhash64('name', column_name) AS clue"
        ),
    }
    return union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in features_by_kind.items()
    )


def _find_stop_words(tokens_df: DataFrame) -> DataFrame:
    """Find words that are frequent in training rows but rarely appear in the assigned term."""
    return (
        tokens_df.filter("lesson IS NOT NULL")
        .groupBy("word")
        .agg(
            F.sum("n").alias("uses"),
            F.expr("sum(n * int(array_contains(term, word))) AS hits"),
        )
        .filter(
            f"uses >= {_MIN_STOP_WORD_COUNT} AND hits <= uses * {_MAX_STOP_WORD_SHARE_IN_TERMS}"
        )
        .select("word")
    )


def _best_term_per_feature(train_df: DataFrame) -> DataFrame:
    """Return the most frequent term for each feature as ``(clue, term, confidence)``.

    Confidence is smoothed by adding 1 to the denominator, so a single example cannot score 1.
    """
    return (
        train_df.drop("kind")
        .distinct()
        .groupBy("clue", "lesson")
        .agg(F.sum("n").alias("n"))
        .groupBy("clue")
        .agg(
            commonest("lesson", "n").alias("term"),
            F.expr("max(n) / (sum(n) + 1) AS confidence"),
        )
    )


def _top_voted_term() -> Column:
    """Select the highest-scoring term, combining its features' confidences with noisy-OR."""
    votes = []
    for kind in _FEATURE_KINDS:
        error_prob = " * ".join(
            f"if({other}.term = {kind}.term, 1 - {other}.confidence, 1)"
            for other in _FEATURE_KINDS
        )
        vote = f"struct(1 - {error_prob} AS score, {kind}.term AS suggested_term)"
        votes.append(F.expr(f"if({kind} IS NULL, NULL, {vote})"))
    return F.greatest(*votes)
