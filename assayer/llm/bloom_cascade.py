"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. Each subsequent level stores the false positives of the
previous one, alternating between non-members and members, until a level has no false positives. A
key is a member if it passes an odd number of levels. Lookups are exact for every key in the
universe used to build the cascade, which takes a few bytes per member regardless of universe size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from assayer.llm.arrays import to_list_array, mix64, iter_values
from assayer.sources.scratch import ScratchDirectory, MaterializedResult

# The levels are broadcast, so their total size is capped. This fits about 100 million member keys.
MAX_CASCADE_BYTES = 512 << 20

# Each level is sized for this ratio of stored keys to false positives.
_SHRINKAGE = 16
_MAX_LEVELS = 64


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels, each a hash function count and a broadcast bitset of 64-bit words."""

    levels: tuple[tuple[int, Broadcast], ...]

    def contains(self, keys: Column) -> Column:
        """Map an array of non-null keys to an array of membership flags."""
        levels = self.levels

        @F.arrow_udf("array<boolean>")
        def check_membership(key_lists: pa.Array) -> pa.Array:
            encoded = pc.list_flatten(key_lists).dictionary_encode()
            digests = _hash_keys(encoded.dictionary)
            is_member = np.zeros(len(digests), bool)
            candidates = np.arange(len(digests))
            for depth, (num_hashes, words) in enumerate(levels):
                candidates = candidates[
                    _probe_level(digests[candidates], depth, num_hashes, words.value)
                ]
                is_member[candidates] = depth % 2 == 0
            lengths = pc.list_value_length(key_lists).fill_null(0).to_numpy()
            return to_list_array(pa.array(is_member).take(encoded.indices), lengths)

        return check_membership(keys)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, shrink_factor: float = _SHRINKAGE
) -> BloomCascade:
    """Build a cascade that separates the keys in ``members_df`` from the rest of ``universe_df``.

    Both need a non-null string column ``key``, which may contain duplicates. The universe is
    scanned twice, to count and to filter it, and only keys that pass the first level are shuffled.
    Bits are set on the executors, so keys are never collected to the driver.
    """
    spark = members_df.sparkSession
    levels: list[tuple[int, Broadcast]] = []
    remaining_bytes = MAX_CASCADE_BYTES
    with ScratchDirectory(spark, "cascade") as scratch:
        included = scratch.keep_counted(members_df.select("key").distinct())
        excluded_df, excluded_count = universe_df.select("key"), universe_df.count()
        while included.size:
            # Each hash function halves the false positive rate and costs 1 / ln 2 bits per key.
            num_hashes = math.ceil(
                math.log2(
                    max(2, shrink_factor * max(1, excluded_count / included.size))
                )
            )
            num_words = 1 + math.ceil(included.size * num_hashes / math.log(2) / 64)
            remaining_bytes -= 8 * num_words
            if remaining_bytes < 0 or len(levels) == _MAX_LEVELS:
                raise ValueError(
                    f"the list does not fit a cascade of {MAX_CASCADE_BYTES} bytes"
                )
            words = spark.sparkContext.broadcast(
                _build_level_bitset(included, len(levels), num_hashes, num_words)
            )
            false_positives_df = (
                _filter_by_level(excluded_df, len(levels), num_hashes, words)
                .distinct()
                .subtract(included.rows)
            )
            levels.append((num_hashes, words))
            included, excluded_df, excluded_count = (
                scratch.keep_counted(false_positives_df),
                included.rows,
                included.size,
            )
    return BloomCascade(tuple(levels))


def _build_level_bitset(
    keys: MaterializedResult, depth: int, num_hashes: int, num_words: int
) -> np.ndarray:
    """Build one level's bitset of ``num_words`` words, setting the bits of every key."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.int64)
        for batch in batches:
            digests = _hash_keys(batch["key"])
            for hash_idx in range(num_hashes):
                np.bitwise_or.at(
                    words, *_bit_positions(digests, depth, hash_idx, num_words)
                )
        nonzero_idx = np.flatnonzero(words)
        yield pa.record_batch([nonzero_idx, words[nonzero_idx]], ["word", "bits"])

    partial_df = keys.rows.mapInArrow(set_bits, "word bigint, bits bigint")
    merged = partial_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bitset


def _filter_by_level(
    keys_df: DataFrame, depth: int, num_hashes: int, words: Broadcast
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            accepted_idx = _probe_level(
                _hash_keys(distinct_keys), depth, num_hashes, words.value
            )
            yield pa.record_batch([distinct_keys.take(accepted_idx)], ["key"])

    return keys_df.mapInArrow(filter_batches, "key string")


def _probe_level(
    digests: np.ndarray, depth: int, num_hashes: int, words: np.ndarray
) -> np.ndarray:
    """Return the indices of the keys that pass this level's Bloom filter."""
    candidates = np.arange(len(digests))
    for hash_idx in range(num_hashes):
        word_idx, bitmask = _bit_positions(
            digests[candidates], depth, hash_idx, len(words)
        )
        candidates = candidates[words[word_idx] & bitmask != 0]
    return candidates


def _hash_keys(keys: pa.Array) -> np.ndarray:
    packed = b"".join(xxh3_128_digest(key.encode()) for key in iter_values(keys))
    return np.frombuffer(packed, np.uint64).reshape(-1, 2)


def _bit_positions(
    digests: np.ndarray, depth: int, hash_idx: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask for the given level and hash function."""
    hashes = mix64(
        digests[:, 0] ^ mix64(digests[:, 1] + np.uint64(depth << 32 | hash_idx))
    )
    word_idx, bit_idx = np.divmod((hashes % (64 * num_words)).astype(np.int64), 64)
    return word_idx, 1 << bit_idx
