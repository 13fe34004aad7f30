"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-tree search.

Texts are read once to compute fingerprints. The search then runs on distinct fingerprints, so any
number of exact duplicates is processed as a single entry.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assayer.llm.arrays import iter_values, iter_word_chunks
from assayer.llm.bk_tree import BITS, find_spanning_edges
from assayer.llm.columns import row_key, unique_column_name, sanitize_text
from assayer.operators.graph import connected_components
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. Text shorter than ``shingle_words`` forms one shingle; null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(data, shingle_words) for data in iter_values(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size)`` per row, including duplicates.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, so null and
    blank texts are duplicates of each other. ``component_id`` is the smallest id in the connected
    component, or null if all of its ids are null. Sharing an id does not link rows.
    """
    return _assign_groups(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by row content, so the result is deterministic. All columns are preserved.
    """
    temp_col = unique_column_name(docs, "key")
    duplicate_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("group_size > 1")
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    stored = ScratchDirectory(docs.sparkSession, "copies").keep_counted(
        duplicate_keys, F.col("leads")
    )

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            keys.select(F.col("key").alias(temp_col)), row_key() == F.col(temp_col), how
        )

    unique_docs = join_on_row_key(stored.rows, "left_anti")
    if not stored.matching:
        return unique_docs
    dedup_window = Window.partitionBy(row_key()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    return unique_docs.union(
        join_on_row_key(stored.rows.filter("leads"), "left_semi")
        .withColumn(temp_col, F.row_number().over(dedup_window))
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's ``leader`` key and size."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    results_dir = ScratchDirectory(docs.sparkSession, "simhash")
    hashed = results_dir.keep_counted(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    with ScratchDirectory(docs.sparkSession, "forest") as scratch:
        distinct = scratch.keep_counted(
            hashed.rows.groupBy("fingerprint").agg(
                F.expr("min(struct(key.doc_id IS NULL AS nameless, key)) AS first"),
                F.count("*").alias("copies"),
            )
        )
        edges = find_spanning_edges(distinct.rows, distinct.size, max_distance, scratch)
        components = connected_components(edges).selectExpr(
            "node AS fingerprint", "component"
        )
        members = scratch.keep(
            distinct.rows.join(components, "fingerprint", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        leaders = scratch.keep(
            members.groupBy("component").agg(
                F.expr("min(first).key AS leader"), F.sum("copies").alias("group_size")
            )
        )
        membership = members.select("fingerprint", "component")
        groups = results_dir.keep(
            salted_join(membership, leaders, "component", size=distinct.size)
        )
    return salted_join(
        hashed.rows, groups, "fingerprint", "left", size=hashed.size
    ).selectExpr(
        "key",
        "fingerprint",
        "coalesce(leader, key) AS leader",
        "coalesce(group_size, 1) AS group_size",
    )


def _compute_simhash(data: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in iter_word_chunks(data.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return np.uint64(xxh64_intdigest(b" ".join(words), _SEED)).tobytes()
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
