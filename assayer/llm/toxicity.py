"""Toxicity scoring with two Kneser-Ney language models, for toxic and ordinary (non-toxic) text.

A text's margin is its mean per-word log-likelihood under the toxic model minus that under the
ordinary model. A logistic regression fitted to the training margins converts it to a score. Model
entries are broadcast up to a size limit, and any remaining entries are joined on bigram hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.arrays import to_list_array, mix64, iter_values
from assayer.llm.columns import unique_column_name, sanitize_text
from assayer.llm.kneser_ney import (
    MAX_ENTRIES,
    Scorer,
    StoredLogProbTables,
    fit_full_model,
    iter_word_batches,
    compute_log_likelihoods,
)
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory

# Maximum number of labelled documents used for training. Their ids are broadcast.
MAX_EXAMPLES = 250_000

THRESHOLD = 0.5

_ROUNDING_ERROR = 1e-6
_SKETCH_BINS = 16
_EMPTY_BIN = np.iinfo(np.int64).max


class ToxicityModel(NamedTuple):
    """Broadcast tables, stored overflow tables (``rest``) and margin-to-log-odds coefficients."""

    tables: Broadcast
    slope: float
    intercept: float
    rest: StoredLogProbTables | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train on the full text of the documents that have a ``(doc_id, toxic)`` label.

    At most ``max_examples`` labelled ids are used, sampled by hash. Null ids and labels are
    ignored, and an id with conflicting labels is treated as toxic. Only the first of any exact or
    near duplicates is used, so that repeated wording is not overrepresented in its class. If the
    classes are indistinguishable, every text gets the same score, favouring the majority class.

    ``max_entries`` limits the bigrams, words and stems that are broadcast. The rest are stored in
    the shared checkpoint directory and joined, so the limit affects performance but not scores.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("label"))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with ScratchDirectory(docs.sparkSession, "examples") as scratch:
        sampled_labels = _draw(doc_labels, max_examples, scratch)
        deduped_labels = scratch.keep(
            _deduplicate_examples(texts.join(F.broadcast(sampled_labels), "doc_id"))
        )
        examples = texts.join(F.broadcast(deduped_labels), "doc_id")

        scorer, overflow = fit_full_model(examples, max_entries)
        tables = docs.sparkSession.sparkContext.broadcast(scorer.to_arrays())
        train_margins = (
            _with_log_likelihoods(examples, "logs", tables, overflow, at_once=True)
            .groupBy("doc_id", "label")
            .agg(F.expr("max(logs.toxic - logs.ordinary) AS margin"))
            .toArrow()
            .sort_by("doc_id")
        )
    coefficients = _calibrate(
        train_margins["margin"].to_numpy(), train_margins["label"].to_numpy()
    )
    return ToxicityModel(tables, *coefficients, overflow)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the two per-word log-likelihoods it is based on.

    These are ``toxic_log_likelihood`` and ``ordinary_log_likelihood``; existing columns with the
    same names are replaced. Scoring uses only the text, untruncated. Null text is scored as empty.
    """
    temp_col = unique_column_name(docs, "logs")
    scored_docs = _with_log_likelihoods(docs, temp_col, model.tables, model.rest)
    log_likelihoods = F.col(temp_col)
    return scored_docs.withColumns(
        {
            "score": _score(log_likelihoods, model),
            "toxic_log_likelihood": log_likelihoods["toxic"],
            "ordinary_log_likelihood": log_likelihoods["ordinary"],
        }
    ).drop(temp_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    temp_col = unique_column_name(docs, "logs")
    scored_docs = _with_log_likelihoods(docs, temp_col, model.tables, model.rest)
    return scored_docs.filter(_score(F.col(temp_col), model) < threshold).drop(temp_col)


def _score(log_likelihoods: Column, model: ToxicityModel) -> Column:
    return 1 / (
        1
        + F.exp(
            -(
                model.slope * (log_likelihoods["toxic"] - log_likelihoods["ordinary"])
                + model.intercept
            )
        )
    )


def _with_log_likelihoods(
    docs: DataFrame,
    output_col: str,
    tables: Broadcast,
    overflow: StoredLogProbTables | None,
    at_once: bool = False,
) -> DataFrame:
    """Add a struct column with the ``toxic`` and ``ordinary`` per-word log-likelihoods."""
    if overflow is None:
        return docs.withColumn(output_col, _log_likelihoods(tables))

    join_key = unique_column_name(docs, "text_hash")
    scores = compute_log_likelihoods(
        docs.select(sanitize_text().alias("text")), tables, overflow, at_once
    )
    scores = scores.selectExpr(
        "text_hash", "struct(yes AS toxic, no AS ordinary)"
    ).toDF(join_key, output_col)
    # Hash the text before the join, so it is only shuffled if the caller selects it.
    return salted_join(
        docs.withColumn(join_key, F.xxhash64(sanitize_text())), scores, join_key, "left"
    ).drop(join_key)


def _log_likelihoods(tables: Broadcast) -> Column:
    @F.arrow_udf("toxic double, ordinary double")
    def score_texts(texts: pa.Array) -> pa.Array:
        log_likelihoods = Scorer.from_arrays(tables.value).log_likelihoods(
            iter_values(texts), len(texts)
        )
        return pa.StructArray.from_arrays(
            list(log_likelihoods.T), ["toxic", "ordinary"]
        )

    return score_texts(sanitize_text())


def _draw(labels: DataFrame, sample_size: int, scratch: ScratchDirectory) -> DataFrame:
    """Sample up to ``sample_size`` rows, taking the smallest id hashes. Ids must be distinct."""
    stored = scratch.keep_counted(labels)
    if stored.size <= sample_size:
        return stored.rows
    # The final limit runs in a single task, so prefilter to about twice the sample size.
    id_hash = F.xxhash64("doc_id")
    candidates = stored.rows.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / stored.size
    )
    return scratch.keep(candidates.orderBy(id_hash).limit(sample_size))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate the examples within each label using MinHash, returning ``(doc_id, label)``.

    An example is kept if it has the smallest id for more than half of its MinHash values.
    """

    @F.arrow_udf("array<bigint>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        minhashes = np.full(len(texts) * _SKETCH_BINS, _EMPTY_BIN)
        for batch in iter_word_batches(iter_values(texts)):
            bigrams = mix64(batch.bigrams().view(np.uint64))
            # Combine the bigrams at positions i and i + 2 into a 4-gram.
            same_text = batch.texts == np.r_[batch.texts[2:], -1, -1][: len(bigrams)]
            ngrams = mix64(bigrams + 3 * np.roll(bigrams, -2) * same_text).view(
                np.int64
            )
            np.minimum.at(
                minhashes, batch.texts * _SKETCH_BINS + ngrams % _SKETCH_BINS, ngrams
            )
        filled = minhashes != _EMPTY_BIN
        return to_list_array(
            pa.array(minhashes[filled]), filled.reshape(-1, _SKETCH_BINS).sum(axis=1)
        )

    return (
        examples.select("doc_id", "label", compute_minhashes("text").alias("sketch"))
        .selectExpr(
            "doc_id", "label", "size(sketch) AS size", "explode_outer(sketch) AS gram"
        )
        .groupBy("label", "gram")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias("size"))
        .groupBy("doc_id", "label")
        .agg((2 * F.count("*") > F.max("size")).alias("original"))
        .filter("original")
        .drop("original")
    )


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to the margins and return its slope and intercept.

    Uses Newton's method with weak L2 (ridge) regularization.
    """
    medians = [
        np.median(group)
        for group in (margins[~is_toxic], margins[is_toxic])
        if len(group)
    ]
    gap = medians[-1] - medians[0] if medians else 0
    if gap < _ROUNDING_ERROR:
        return 0.0, float(np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)))
    # Clip margins far beyond either class median, so that outliers do not skew the fit.
    midpoint = np.mean(medians)
    features = np.c_[np.clip((margins - midpoint) / gap, -1, 1), np.ones(len(margins))]
    ridge, weights = 0.01 * np.eye(2), np.zeros(2)

    def loss(weights: np.ndarray) -> float:
        error_logits = np.where(is_toxic, -1, 1) * (features @ weights)
        return np.logaddexp(0, error_logits).sum() + weights @ ridge @ weights / 2

    while True:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - ridge @ weights
        )
        while np.abs(step).max() > _ROUNDING_ERROR and loss(weights + step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= _ROUNDING_ERROR:
            return float(weights[0] / gap), float(
                weights[1] - weights[0] * midpoint / gap
            )
        weights += step
