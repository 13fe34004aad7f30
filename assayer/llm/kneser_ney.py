"""A pair of interpolated Kneser-Ney word bigram models, one for each class of text.

For a class, a word ``w`` after ``v`` has the probability

    (c(v, w) - discount) / c(v) + backoff(v) * P(w)

where ``P(w)`` is estimated the same way from the number of distinct words that precede ``w``, and
backs off to the word's stem, counted by its distinct word forms (Kneser and Ney, 1995).

Two independently fitted models would differ mostly by noise, because more neutral words are unseen
in the smaller class. Counts are therefore pooled. A stem, word or bigram gets its own class split
only when the evidence is significant; a rare one inherits the split of its backoff.

Spark counts and splits every entry, and ``fit_full_model`` keeps them all. If there are too many to
broadcast, it decomposes each log probability into additive terms for the bigram, the word, its stem
and the previous word. The most frequent terms are broadcast, and the rest are stored for a join.

``fit_model_pair`` instead returns a compact model for use without Spark. It keeps discriminative
entries first, then the most frequent. The probability mass of a pruned entry goes to its backoff.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.frames import union_all
from assayer.llm.arrays import (
    normalize_letters,
    to_list_array,
    find_run_starts,
    mix64,
    iter_text_chunks,
    iter_values,
)
from assayer.llm.lookup_table import LookupTable
from assayer.llm.parcels import (
    SPARING_DISK,
    PartialSums,
    TermBuckets,
    pack_terms,
    sum_terms,
)
from assayer.operators.skew import HotKeys, salted_join
from assayer.session import overridden
from assayer.sources.scratch import ScratchDirectory, materialize

# Maximum number of in-memory entries per order (bigrams, words, stems): at most 40 MB in total.
MAX_ENTRIES = 1 << 19

DISCOUNT = 0.75

# An entry is discriminative if its class odds differ from its backoff's by this factor, in either
# direction, with a margin of this many standard errors.
_CLEAR_ODDS, _CLEAR_ERRORS = 3.0, 3.0

_STEM_BYTES = 5
# Unknown stems and the suffixes of unknown words are modelled as uniform over this many values.
_SPELLINGS = 1 << 12
# The boundary token, which surrounds every text and never occurs inside one, and its hash.
_END, _BOUNDARY = b"\0", 0
# Masks that select the first zero to eight bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Keep word batches small, because a worker retains the memory allocated for its largest arrays.
_WORDS_AT_ONCE = 1 << 15
_READS_PER_TALLY = 16
_PARCELS_PER_TASK = 8
# Maximum number of frequent words whose statistics are broadcast-joined to the bigrams.
_COMMON_WORDS = 1 << 17
# Pruning priority: eight grades per doubling of the count, with discriminative entries ranked first.
_GRADE = "floor(8 * log2(n)) + if(telling, 8 * 64, 0)"

# Bigram columns: the hashes, then the occurrence count and the document frequency in each class.
_HASHES = ["stem", "word", "previous"]
_COUNTS = ["n", "yes", "no"]

# Each class's share of an entry's count.
_SHARES = {"yes": "share", "no": "(1 - share)"}
# Log-probability terms are stored as integer multiples of this, so sums do not depend on row order.
_GAIN_UNIT = 2.0**-20


class WordBatch(NamedTuple):
    """A batch of 32-bit word hashes, each with its text index, previous word and stem."""

    texts: np.ndarray
    previous: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    def bigrams(self) -> np.ndarray:
        return self.previous << 32 | self.words


class ModelPair(NamedTuple):
    """Probability tables indexed by hash, with columns for class 1 and class 0, in that order."""

    bigrams: pd.DataFrame
    backoffs: pd.DataFrame
    words: pd.DataFrame
    stems: pd.DataFrame
    unknown: np.ndarray

    def scorer(self) -> Scorer:
        """Convert the tables to a compact ``Scorer`` for broadcasting."""

        def to_lookup_table(table: pd.DataFrame, default: float) -> LookupTable:
            keys = table.index.to_numpy(np.int64)
            rows = table.to_numpy(np.float32)
            return LookupTable.build(keys, rows, default)

        ngram_tables = (
            to_lookup_table(table, 0)
            for table in (self.bigrams, self.words, self.stems)
        )
        return Scorer(*ngram_tables, to_lookup_table(self.backoffs, 1), self.unknown)


class Scorer(NamedTuple):
    """The tables of a ``ModelPair`` as flat arrays, so workers do not have to build an index."""

    bigrams: LookupTable
    words: LookupTable
    stems: LookupTable
    backoffs: LookupTable
    unknown: np.ndarray

    def to_arrays(self) -> tuple:
        """Return plain tuples of arrays, which a worker can unpickle without this package."""
        return (*map(tuple, self[:-1]), self.unknown)

    @classmethod
    def from_arrays(cls, arrays: tuple) -> Scorer:
        return cls(*(LookupTable(*table) for table in arrays[:-1]), arrays[-1])

    def log_likelihoods(self, texts: Iterable[str], size: int) -> np.ndarray:
        """Return per-class mean token log-likelihoods for ``size`` texts, including end tokens."""
        sums = np.zeros((2, size))
        lengths = np.zeros(size)
        for batch in iter_word_batches(texts):
            unigram_probs = self.words.get(batch.words) + self.stems.get(batch.stems)
            unigram_probs += self.unknown
            bigram_probs = self.bigrams.get(batch.bigrams())
            log_probs = np.log(
                bigram_probs + self.backoffs.get(batch.previous) * unigram_probs
            )
            sums += [np.bincount(batch.texts, column, size) for column in log_probs.T]
            lengths += np.bincount(batch.texts, minlength=size)
        return (sums / lengths).T


class LogProbTables(Scorer):
    """Tables of additive log-probability terms. Keys that may be stored externally map to NaN."""

    def terms(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all log-probability terms of the texts in a single pass.

        In-memory terms are yielded as partial sums per text and class, along with the word count.
        Missing terms are yielded as arrays of text indices, table indices and keys.
        """
        for batch in iter_word_batches(texts):
            word_sums = np.zeros((len(batch.texts), 2))
            for table_index, keys in enumerate(
                (batch.bigrams(), batch.words, batch.stems, batch.previous)
            ):
                log_terms = self[table_index].get(keys)
                if len(missing := np.flatnonzero(np.isnan(log_terms[:, 0]))):
                    log_terms[missing] = 0
                    yield batch.texts[missing], np.full(
                        len(missing), table_index, np.int32
                    ), keys[missing]
                word_sums += log_terms
            starts = find_run_starts(batch.texts)
            quantized_sums = np.rint(
                np.add.reduceat(word_sums, starts).T / _GAIN_UNIT
            ).astype(np.int64)
            yield PartialSums(
                batch.texts[starts],
                np.vstack([quantized_sums, np.diff(starts, append=len(word_sums))]),
            )


class StoredLogProbTables(NamedTuple):
    """Terms missing from ``LogProbTables``, and the base log probabilities all terms are added to."""

    terms: TermBuckets
    unknown: list[float]


def iter_word_batches(texts: Iterable[str]) -> Iterator[WordBatch]:
    """Yield hashed words in bounded batches, ignoring case, digits and ASCII punctuation."""
    text_offset, last_word = 0, _BOUNDARY
    for data in _batches(texts):
        prefixes, fingerprints = _pack_words(data)
        if len(prefixes):
            packed, is_end = (
                fingerprints,
                prefixes & _FIRST_BYTES[_STEM_BYTES],
            ), fingerprints == _BOUNDARY
            words, stems = ((mix64(values) >> 32).view(np.int64) for values in packed)
            yield WordBatch(
                text_offset + np.cumsum(is_end) - is_end,
                np.r_[last_word, words[:-1]],
                words,
                stems,
            )
            text_offset = text_offset + is_end.sum()
            last_word = words[-1]


def fit_full_model(
    examples: DataFrame, max_entries: int = MAX_ENTRIES
) -> tuple[Scorer, StoredLogProbTables | None]:
    """Fit both models, without pruning, on rows with a non-null ``text`` and a boolean ``label``.

    If no n-gram order exceeds ``max_entries``, the scorer holds the full model. Otherwise it is a
    ``LogProbTables`` with up to that many entries per table, returned together with the stored
    remainder for ``compute_log_likelihoods``.
    """
    spark = examples.sparkSession
    with overridden(spark, SPARING_DISK), ScratchDirectory(
        spark, "gains"
    ) as table_scratch:
        with ScratchDirectory(spark, "ngrams") as scratch:
            ngram_tables, word_types, bigram_types, prior_share = _count_ngrams(
                examples, scratch
            )
            if bigram_types <= max_entries:
                local_tables = [
                    _prune_entries(entries, bigram_types) for entries in ngram_tables
                ]
                return (
                    _estimate_model_pair(
                        *local_tables, word_types, bigram_types, prior_share
                    ).scorer(),
                    None,
                )
            tables, unknown = _build_log_prob_tables(
                *ngram_tables, min(max_entries, _COMMON_WORDS), scratch
            )
            tables = [_store_compact_table(table, table_scratch) for table in tables]
        return _split_by_frequency(tables, unknown, max_entries)


def fit_model_pair(examples: DataFrame, max_entries: int = MAX_ENTRIES) -> ModelPair:
    """Like ``fit_full_model``, but return an in-memory model pruned to ``max_entries`` per order."""
    with ScratchDirectory(examples.sparkSession, "ngrams") as scratch:
        ngram_tables, *totals = _count_ngrams(examples, scratch)
        pruned_tables = [
            _prune_entries(entries, max_entries) for entries in ngram_tables
        ]
    return _estimate_model_pair(*pruned_tables, *totals)


def compute_log_likelihoods(
    texts: DataFrame, tables: Broadcast, rest: StoredLogProbTables, at_once: bool
) -> DataFrame:
    """Materialize ``(text_hash, yes, no)``, the per-word log-likelihoods of each distinct ``text``."""

    def lookup_terms(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, ...]]:
        return LogProbTables.from_arrays(tables.value).terms(texts)

    spark = texts.sparkSession
    hashed = texts.select("text", F.xxhash64("text").alias("text_hash"))
    # Duplicates of a text scale its term sums and word count equally, so the mean is unaffected.
    means = (
        (F.col(c) / F.col("words") * _GAIN_UNIT + unknown).alias(c)
        for c, unknown in zip(_SHARES, rest.unknown)
    )
    with overridden(spark, SPARING_DISK), ScratchDirectory(spark, "terms") as scratch:
        sums = sum_terms(hashed, lookup_terms, rest.terms, scratch, ["words"], at_once)
        return materialize(sums.select("text_hash", *means), "logs")


def _count_ngrams(
    examples: DataFrame, scratch: ScratchDirectory
) -> tuple[tuple, int, int, float]:
    """Return class-split n-gram tables, distinct word and bigram counts, and class 1's overall share."""
    bigrams = scratch.keep(_count_bigrams(examples))
    # Continuation counts, which are not inflated by duplicate texts.
    words = scratch.keep(
        bigrams.groupBy("word").agg(
            F.min("stem").alias("stem"),
            F.count("*").alias("n"),
            F.count_if(F.col("yes") > 0).alias("yes"),
            F.count_if(F.col("no") > 0).alias("no"),
            F.sum("n").alias("uses"),
        )
    )
    stems = scratch.keep(
        words.groupBy("stem").agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in ("yes", "no")),
        )
    )
    totals = (
        words.selectExpr("count(*)", "sum(n)", "sum(yes)", "sum(no)").fillna(0).first()
    )
    word_types, bigram_types, positives, negatives = totals
    prior_share = (positives + 1) / (positives + negatives + 2)
    return (
        _split_orders_by_class(bigrams, words, stems, prior_share, scratch),
        word_types,
        bigram_types,
        prior_share,
    )


def _build_log_prob_tables(
    bigrams: DataFrame,
    words: DataFrame,
    stems: DataFrame,
    max_broadcast_words: int,
    scratch: ScratchDirectory,
) -> tuple[list[DataFrame], np.ndarray]:
    """Build the four unpruned tables for ``LogProbTables`` and the unknown-word log probabilities."""

    def per_class_exprs(template: str, **params: np.ndarray) -> list[Column]:
        return [
            F.expr(
                template.format(
                    c=c, share=share, **{k: f"{v[i]}D" for k, v in params.items()}
                )
            )
            for i, (c, share) in enumerate(_SHARES.items())
        ]

    def grade_expr(count_col: str) -> Column:
        return F.expr(f"int(8 * log2({count_col})) AS grade")

    def build_table(
        entries: DataFrame, key_sql: str, count_col: str, term_sql: str, **params
    ) -> DataFrame:
        term_cols = per_class_exprs(
            f"int(rint({term_sql} / {_GAIN_UNIT}D)) AS {{c}}", **params
        )
        return entries.select(
            F.expr(f"{key_sql} AS key"), grade_expr(count_col), *term_cols
        )

    mass_aggs = per_class_exprs("sum({share} * n) AS size_{c}")
    mass_aggs += per_class_exprs(f"{DISCOUNT} * sum({{share}}) AS left_{{c}}")
    words = scratch.keep(words)
    word_total, word_backoff_mass = np.reshape(words.agg(*mass_aggs).first(), (2, 2))
    stem_total, stem_backoff_mass = np.reshape(stems.agg(*mass_aggs).first(), (2, 2))
    stem_scale = word_backoff_mass / word_total / stem_total / _SPELLINGS
    unknown = stem_scale * stem_backoff_mass / _SPELLINGS

    discounted_sql = f"{{share}} * (n - {DISCOUNT})"
    stem_probs = per_class_exprs(
        discounted_sql + " * {unit} + {unknown} AS spelled_{c}",
        unit=stem_scale,
        unknown=unknown,
    )
    stems = scratch.keep(stems.select("stem", F.col("n").alias("forms"), *stem_probs))
    unigram_probs = per_class_exprs(
        discounted_sql + " / {size} + spelled_{c} AS alone_{c}", size=word_total
    )
    words = salted_join(words, stems, "stem").select("*", *unigram_probs)
    unigrams = scratch.keep(
        words.select("word", grade_expr("uses"), *per_class_exprs("alone_{c}"))
    )
    contexts = scratch.keep(
        bigrams.groupBy("previous").agg(F.sum("n").alias("uses"), *mass_aggs)
    )
    backoffs = contexts.select(
        "previous", grade_expr("uses"), *per_class_exprs("left_{c}")
    )
    bigrams = _join_ngram_stats(
        bigrams, {"previous": backoffs, "word": unigrams}, max_broadcast_words
    )

    low_mask = f"& {0xFFFFFFFF}L"
    bigram_key = f"shiftleft(bigint(previous), 32) | (word {low_mask})"
    tables = [
        build_table(
            bigrams,
            bigram_key,
            "n",
            f"log1p({discounted_sql} / left_{{c}} / alone_{{c}})",
        ),
        build_table(words, f"word {low_mask}", "uses", "ln(alone_{c} / spelled_{c})"),
        build_table(
            stems,
            f"stem {low_mask}",
            "forms",
            "ln(spelled_{c} / {unknown})",
            unknown=unknown,
        ),
        build_table(
            contexts, f"previous {low_mask}", "uses", "ln(left_{c} / size_{c})"
        ),
    ]
    return tables, np.log(unknown)


def _join_ngram_stats(
    bigrams: DataFrame, stats_by_key: dict[str, DataFrame], limit: int
) -> DataFrame:
    """Join bigrams to a graded statistics table per join key, shuffling only rows with a rare key."""
    joined = bigrams
    for key, table in stats_by_key.items():
        frequent = table.where(_top_grades_filter(table, limit)[0]).drop("grade")
        joined = joined.join(
            F.broadcast(frequent.withColumn(f"has_{key}", F.lit(1))), key, "left"
        )
    flag_cols = [f"has_{key}" for key in stats_by_key]
    all_matched = F.expr(" + ".join(flag_cols)).isNotNull()
    rare = joined.where(~all_matched).select(bigrams.columns)
    hot_keys = HotKeys(bigrams, list(stats_by_key))
    for key, table in stats_by_key.items():
        rare = salted_join(rare, table.drop("grade"), key, hot=hot_keys)
    return joined.where(all_matched).drop(*flag_cols).unionByName(rare)


def _store_compact_table(log_terms: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Store a table of terms as lower-cardinality columns, which nearly halves its size on disk."""
    key_halves = "int(key >> 32) AS high", "int(key << 32 >> 32) AS low"
    stored = scratch.keep(
        log_terms.selectExpr(*key_halves, "grade", "yes", "no - yes AS gap")
    )
    key_sql = f"shiftleft(bigint(high), 32) | (low & {0xFFFFFFFF}L) AS key"
    return stored.selectExpr(key_sql, "grade", "yes", "yes + gap AS no")


def _top_grades_filter(table: DataFrame, limit: int) -> tuple[Column, int]:
    """Return a filter for the top grades that fit in ``limit`` rows, and the excluded row count."""
    grade_counts = (
        table.groupBy("grade").count().toArrow().to_pandas().set_index("grade")["count"]
    )
    within_limit = grade_counts.sort_index(ascending=False).cumsum() <= limit
    return F.col("grade").isin(within_limit.index[within_limit].tolist()), int(
        grade_counts[~within_limit].sum()
    )


def _split_by_frequency(
    tables: list[DataFrame], unknown: np.ndarray, limit: int
) -> tuple[LogProbTables, StoredLogProbTables]:
    """Collect up to ``limit`` of each table's most frequent rows into memory and store the rest."""
    lookup_tables = []
    overflow_tables = []
    overflow_size = 0
    for table_index, table in enumerate(tables):
        is_frequent, num_excluded = _top_grades_filter(table, limit)
        rows = table.where(is_frequent).toArrow().to_pandas()
        log_terms = (rows[list(_SHARES)] * _GAIN_UNIT).to_numpy(np.float32)
        default = np.nan if num_excluded else 0
        lookup_tables.append(
            LookupTable.build(rows["key"].to_numpy(np.int64), log_terms, default)
        )
        overflow_tables.append(
            table.where(~is_frequent).select(
                F.lit(table_index).alias("kind"), "key", *_SHARES
            )
        )
        overflow_size += num_excluded
    stored = pack_terms(union_all(overflow_tables), overflow_size)
    return LogProbTables(*lookup_tables, unknown), StoredLogProbTables(
        stored, unknown.tolist()
    )


def _batches(texts: Iterable[str]) -> Iterator[bytes]:
    """Yield batches of space-separated words, with the boundary token after each text."""
    chunks, size = [], 0
    for text in texts:
        for chunk in chain(iter_text_chunks(normalize_letters(text)), [_END]):
            chunks.append(chunk)
            size += 1 + max(chunk.count(b" "), len(chunk) // 8)
            if size >= _WORDS_AT_ONCE:
                yield b" ".join(chunks)
                chunks, size = [], 0
    yield b" ".join(chunks)


def _pack_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's first eight bytes as an integer, and a fingerprint of the whole word."""
    padded = b" " + data + b" " * 8
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(padded, np.uint8) != ord(" "))) + 1
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return byte_windows[starts] & _FIRST_BYTES.take(ends - starts, mode="clip")

    extra_blocks = (ends - starts - 1) >> 3
    word_indices = np.repeat(np.arange(len(starts)), extra_blocks)
    block_indices = (
        np.arange(len(word_indices))
        - (np.cumsum(extra_blocks) - extra_blocks)[word_indices]
        + 1
    )
    prefixes = read_blocks(starts, ends)
    tails = read_blocks(starts[word_indices] + 8 * block_indices, ends[word_indices])
    fingerprints = prefixes.copy()
    np.add.at(
        fingerprints, word_indices, mix64(mix64(tails) + block_indices.view(np.uint64))
    )
    return prefixes, fingerprints


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Return one row per distinct bigram, with its hashes and counts.

    Each task pre-aggregates its counts, hashes them into evenly sized buckets, and emits each
    bucket as a few arrays. This shuffles half as many bytes as one row per bigram.
    """
    column_names = _HASHES + _COUNTS
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(_PARCELS_PER_TASK * num_partitions, 1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for occurrences in _iter_bigram_occurrences(iter_values(batch["text"])):
                bigram_keys, *columns = _aggregate_bigrams(*occurrences, labels)
                bucket_ids = (mix64(bigram_keys.view(np.uint64)) % num_buckets).astype(
                    np.uint16
                )
                order = np.argsort(bucket_ids, kind="stable")
                unique_buckets, sizes = np.unique(
                    bucket_ids.astype(np.int32), return_counts=True
                )
                list_arrays = (
                    to_list_array(pa.array(column[order]), sizes) for column in columns
                )
                yield pa.record_batch(
                    [unique_buckets, *list_arrays], ["parcel", *column_names]
                )

    return (
        examples.select("text", "label")
        .mapInArrow(
            count_partition,
            ", ".join(["parcel int", *(f"{name} array<int>" for name in column_names)]),
        )
        .repartition(num_partitions, "parcel")
        .selectExpr("*", "explode(sequence(0, size(n) - 1)) AS i")
        .groupBy("parcel", *(F.expr(f"{name}[i] AS {name}") for name in _HASHES))
        .agg(*(F.expr(f"sum({name}[i]) AS {name}") for name in _COUNTS))
        .drop("parcel")
        .sortWithinPartitions("word")
    )


def _iter_bigram_occurrences(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bigram keys, stems and text indices in compact arrays long enough to pre-aggregate."""
    compact_batches = (
        (
            batch.words << 32 | batch.previous,
            batch.stems.astype(np.int32),
            batch.texts.astype(np.int32),
        )
        for batch in iter_word_batches(texts)
    )
    while columns := tuple(
        map(np.concatenate, zip(*islice(compact_batches, _READS_PER_TALLY)))
    ):
        yield columns


def _aggregate_bigrams(
    bigram_keys: np.ndarray, stems: np.ndarray, texts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct bigrams, sorted by second word, with their 32-bit hashes and counts."""
    order = np.argsort(bigram_keys, kind="stable")
    starts = find_run_starts(bigram_keys[order])
    texts = texts[order]
    first_in_text = np.zeros(len(order), bool)
    first_in_text[starts] = first_in_text[find_run_starts(texts)] = True
    indicators = (
        np.ones_like(first_in_text),
        first_in_text & labels[texts],
        first_in_text & ~labels[texts],
    )
    bigram_keys, stems = bigram_keys[order[starts]], stems[order[starts]]
    return (
        bigram_keys,
        stems,
        *(half.astype(np.int32) for half in (bigram_keys >> 32, bigram_keys)),
        *(np.add.reduceat(flags, starts, dtype=np.int32) for flags in indicators),
    )


def _split_orders_by_class(
    bigrams: DataFrame,
    words: DataFrame,
    stems: DataFrame,
    prior_share: float,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add class shares to the bigrams, words and stems, each backing off to the next lower order."""

    def with_backoff_share(
        entries: DataFrame, lower_order: DataFrame, key: str
    ) -> DataFrame:
        non_default_shares = lower_order.where(
            F.col("share") != prior_share
        ).selectExpr(key, "share AS backoff")
        return salted_join(
            entries, scratch.keep(non_default_shares), key, "left"
        ).fillna(prior_share, "backoff")

    stems = _with_class_share(stems.withColumn("backoff", F.lit(prior_share)))
    words = _with_class_share(with_backoff_share(words, stems, "stem"))
    bigrams = _with_class_share(with_backoff_share(bigrams, words, "word"))
    # A bigram's probability needs the count of its first word, so that word must survive pruning too.
    context_words = (
        bigrams.where("telling")
        .selectExpr("previous AS word", "true AS opens")
        .distinct()
    )
    words = words.join(scratch.keep(context_words), "word", "left")
    return (
        bigrams,
        words.withColumn("telling", F.coalesce("opens", "telling")).drop("opens"),
        stems,
    )


def _with_class_share(entries: DataFrame) -> DataFrame:
    """Add class 1's ``share``: estimated if discriminative (``telling``), otherwise ``backoff``."""
    positives = F.col("yes")
    total = F.col("yes") + F.col("no")
    backoff = F.col("backoff")

    def z_score(odds_ratio: float) -> Column:
        rate = backoff * odds_ratio / (backoff * odds_ratio + 1 - backoff)
        return (positives - total * rate) / F.sqrt(total * rate * (1 - rate) + 0.25)

    significantly_higher = z_score(_CLEAR_ODDS) > _CLEAR_ERRORS
    significantly_lower = z_score(1 / _CLEAR_ODDS) < -_CLEAR_ERRORS
    share = F.when(F.col("telling"), (positives + backoff) / (total + 1)).otherwise(
        backoff
    )
    with_share = entries.withColumn(
        "telling", significantly_higher | significantly_lower
    ).withColumn("share", share)
    return with_share.drop("yes", "no", "backoff")


def _prune_entries(entries: DataFrame, limit: int) -> pd.DataFrame:
    """Collect the entries of the highest grades that together fit within ``limit`` rows."""
    graded = entries.withColumn("grade", F.expr(_GRADE))
    top_entries = (
        graded.where(_top_grades_filter(graded, limit)[0])
        .drop("grade")
        .toArrow()
        .to_pandas()
    )
    hash_cols = top_entries.columns.intersection(_HASHES).tolist()
    top_entries[hash_cols] = top_entries[hash_cols].astype(np.int64) & 0xFFFFFFFF
    return top_entries.sort_values(hash_cols, ignore_index=True)


def _estimate_model_pair(
    bigrams: pd.DataFrame,
    words: pd.DataFrame,
    stems: pd.DataFrame,
    word_types: int,
    bigram_types: int,
    prior_share: float,
) -> ModelPair:
    stems = stems.set_index("stem")
    words = words.set_index("word")
    bigrams = bigrams[bigrams["previous"].isin(words.index)]

    def estimate_order(
        entries: pd.DataFrame, contexts: np.ndarray, totals
    ) -> tuple[pd.DataFrame, ...]:
        """Return each entry's discounted probability and each context's backoff weight."""
        shares = np.c_[entries["share"], 1 - entries["share"]]
        excess_counts = pd.DataFrame(
            (shares - [prior_share, 1 - prior_share]) * entries[["n"]].to_numpy()
        )
        prior_totals = np.outer(totals, [prior_share, 1 - prior_share])
        class_totals = excess_counts.groupby(contexts).transform("sum") + prior_totals
        probs = shares * (entries[["n"]].to_numpy() - DISCOUNT) / class_totals
        return probs, 1 - probs.groupby(contexts).sum()

    def estimate_lower_order(
        entries: pd.DataFrame, total: int
    ) -> tuple[pd.DataFrame, np.ndarray]:
        probs, _ = estimate_order(
            entries, np.zeros(len(entries)), np.full(len(entries), total)
        )
        return probs.set_axis(entries.index), 1 - probs.to_numpy().sum(axis=0)

    previous = bigrams["previous"].to_numpy()
    context_counts = words["uses"].reindex(previous)
    bigram_probs, backoffs = estimate_order(bigrams, previous, context_counts)
    word_probs, word_backoff = estimate_lower_order(words, bigram_types)
    stem_probs, stem_backoff = estimate_lower_order(stems, word_types)
    return ModelPair(
        bigrams=bigram_probs.set_axis(
            previous << 32 | bigrams["word"].to_numpy()
        ).astype(np.float32),
        backoffs=backoffs.astype(np.float32),
        words=word_probs.astype(np.float32),
        stems=(stem_probs * word_backoff / _SPELLINGS).astype(np.float32),
        unknown=word_backoff * stem_backoff / _SPELLINGS**2,
    )
