"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Tasks pre-aggregate their counts, so the data
shuffled, collected and broadcast is bounded by the number of languages times the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.arrays import (
    to_code_points,
    normalize_letters,
    find_run_starts,
    iter_values,
    iter_word_chunks,
)
from assayer.llm.columns import sanitize_text

UNDETERMINED = "und"

# Maximum number of log-probabilities that a model may hold and broadcast (256 MB).
MAX_MODEL_CELLS = 1 << 26

_CHARACTERS_AT_ONCE = 1 << 15
_LANGUAGES_AT_ONCE = 32
_MULTIPLIER = np.uint32(0x9E3779B1)


class _SparseCounts(NamedTuple):
    """N-gram counts in compressed sparse rows. Each row is a chunk of the text ``texts[row]``."""

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CharNGramHasher:
    """Hashes n-grams of one to ``longest`` characters into ``2 ** bits`` buckets.

    Case is ignored, and each run of ASCII whitespace, digits and punctuation counts as one space.
    """

    longest: int = 4
    bits: int = 18

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError("longest must be positive, and bits between 1 and 24")

    def count(self, texts: Iterable[str]) -> Iterator[_SparseCounts]:
        """Yield the n-gram counts of the full texts in batches of bounded size."""
        text_indices, chunks, num_chars = [], [], 0
        for index, text in enumerate(texts):
            parts = [
                b" ".join(words) + b" "
                for words in iter_word_chunks(normalize_letters(text))
            ]
            padded = " " * (self.longest - 1) + b"".join(parts).decode()
            for start in range(self.longest - 1, len(padded), _CHARACTERS_AT_ONCE):
                text_indices.append(index)
                chunks.append(
                    padded[start - self.longest + 1 : start + _CHARACTERS_AT_ONCE]
                )
                num_chars += len(chunks[-1])
                if num_chars >= _CHARACTERS_AT_ONCE or len(text_indices) == 1 << (
                    32 - self.bits
                ):
                    yield self._count_batch(text_indices, chunks)
                    text_indices, chunks, num_chars = [], [], 0
        if text_indices:
            yield self._count_batch(text_indices, chunks)

    def _count_batch(self, text_indices: list[int], chunks: list[str]) -> _SparseCounts:
        """Count each chunk's n-grams, skipping those that end in its leading overlap or padding."""
        code_points = to_code_points("".join(chunks))
        lengths = np.array([len(chunk) for chunk in chunks])
        row_offsets = np.repeat(
            np.arange(len(text_indices), dtype=np.uint32) << self.bits, lengths
        )
        is_valid_end = np.ones(len(code_points), bool)
        is_valid_end[
            (np.cumsum(lengths) - lengths)[:, None] + np.arange(self.longest - 1)
        ] = False

        hashes, cells = np.zeros_like(code_points), []
        for lag in range(self.longest):
            hashes ^= hashes >> 15
            hashes[lag:] += code_points[: len(code_points) - lag]
            hashes *= _MULTIPLIER
            cells.append((row_offsets | hashes >> (32 - self.bits))[is_valid_end])
        sorted_cells = np.sort(np.concatenate(cells))
        run_starts = find_run_starts(sorted_cells)
        distinct_cells = sorted_cells[run_starts]
        return _SparseCounts(
            texts=np.array(text_indices),
            starts=find_run_starts(distinct_cells >> self.bits),
            buckets=(distinct_cells & ((1 << self.bits) - 1)).astype(np.intp),
            counts=np.diff(run_starts, append=len(sorted_cells)),
        )


class LanguageModel(NamedTuple):
    """A naive Bayes model with a log prior and a row of bucket log-probabilities per language."""

    grams: CharNGramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, hasher: CharNGramHasher = CharNGramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on all rows with non-null ``text`` and ``lang``, without deduplicating."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    num_buckets = 1 << hasher.bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages do not fit the model; use fewer bucket bits"
        )
    languages = sorted(doc_counts)
    language_ids = {language: index for index, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals_by_language: dict[str, np.ndarray] = {}

        def flush(language: str) -> pa.RecordBatch:
            totals = totals_by_language.pop(language)
            nonzero = np.flatnonzero(totals)
            return pa.record_batch(
                [language_ids[language] * num_buckets + nonzero, totals[nonzero]],
                ["cell", "n"],
            )

        for batch in batches:
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for language in set(labels):
                totals = totals_by_language.setdefault(
                    language, np.zeros(num_buckets, np.int64)
                )
                for ngrams in hasher.count(
                    iter_values(batch["text"].filter(labels == language))
                ):
                    np.add.at(totals, ngrams.buckets, ngrams.counts)
                if len(totals_by_language) > _LANGUAGES_AT_ONCE:
                    yield flush(language)
        yield from map(flush, list(totals_by_language))

    partial_counts = labelled.mapInArrow(count_partition, "cell bigint, n bigint")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), num_buckets), smoothing, np.float32)
    counts.ravel()[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(hasher, languages, np.log(priors), np.log(counts, out=counts))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to every row, replacing columns of those names.

    Only the text is read. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages. Ties are broken alphabetically by language.
    """
    hasher, log_priors = model.grams, model.log_priors
    labels = np.array([*model.languages, UNDETERMINED], object)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predicted_ids = np.full(len(texts), -1)
        posterior = np.zeros(len(texts))
        if len(log_priors):
            scores = np.tile(log_priors, (len(texts), 1))
            for ngrams in hasher.count(iter_values(texts)):
                for language_id, log_probs in enumerate(broadcast_log_probs.value):
                    sums = np.add.reduceat(
                        log_probs[ngrams.buckets] * ngrams.counts, ngrams.starts
                    )
                    np.add.at(scores[:, language_id], ngrams.texts, sums)
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in iter_values(texts)], bool
            )
            scores = scores[has_letters]
            predicted_ids[has_letters] = scores.argmax(axis=1)
            posterior[has_letters] = 1 / np.exp(
                scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        fields = pa.array(labels[predicted_ids], pa.string()), pa.array(posterior)
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    prediction = predict(sanitize_text())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
