"""Find tables with near-duplicate column sets using MinHash LSH instead of an all-pairs comparison.

1. Deduplicate tables with identical column name sets to one representative per set.
2. Generate candidate pairs of distinct sets with MinHash banding. Band length grows with the
   catalog so that false positives between unrelated tables do not grow quadratically.
3. Split oversized buckets by each table's rarest names (the prefix filter of Xiao et al., 2008),
   which adds no false negatives. Tables created from one template produce such buckets even when
   they are below the similarity threshold.
4. Verify each candidate pair by counting its shared names, so reported similarities are exact.
5. Expand the verified pairs to all tables with the same name sets.

Names are stored one per row throughout, so a very wide table is distributed over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.text import folded
from assayer.operators.prefix_sums import with_exclusive_prefix_sum
from assayer.operators.skew import blocked_join, salted_join
from assayer.sources.scratch import ScratchDirectory, MaterializedResult
from assayer.standards.catalog import MIN_TABLE_COLUMNS

# Baseline similarity of unrelated tables, due to common column names such as id and created_at.
_BACKGROUND_SIMILARITY = 0.2

# Buckets with more sets than this are split before generating candidate pairs.
MAX_BUCKET_SETS = 50


def redundant_table_pairs(
    catalog: DataFrame,
    threshold: float = 0.8,
    min_columns: int = MIN_TABLE_COLUMNS,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Find table pairs whose column name sets have a Jaccard similarity of at least ``threshold``.

    Returns ``(table_id_a, table_id_b, shared_names, similarity)`` for tables with at least
    ``min_columns`` distinct names. ``miss_rate`` is the false negative probability for a pair at
    the threshold. More similar pairs are missed far less often, and identical sets never are.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    result_scratch = ScratchDirectory(catalog.sparkSession, "similar_tables")
    with ScratchDirectory(catalog.sparkSession, "minhash") as scratch:
        names = scratch.keep(_hash_column_names(catalog))
        tables = result_scratch.keep_counted(
            _compute_fingerprints(names).filter(F.col("size") >= min_columns)
        )
        name_sets = tables.rows.groupBy("fingerprint", "size").agg(
            F.min("table_id").alias("table_id"), F.count("*").alias("copies")
        )
        band_length, num_bands = choose_lsh_params(tables.size, threshold, miss_rate)
        buckets = scratch.keep_counted(
            _assign_lsh_buckets(names, name_sets, band_length, num_bands)
        )
        entries = _split_oversized_buckets(buckets, names, threshold, scratch)
        candidates = scratch.keep(_find_candidate_pairs(entries, threshold))
        similar_pairs = _with_shared_names(candidates, names).filter(
            F.col("similarity") >= threshold
        )
        set_pairs = result_scratch.keep(
            _build_fingerprint_pairs(scratch.keep(similar_pairs), name_sets)
        )
    return _expand_to_table_pairs(set_pairs, tables.rows)


def choose_lsh_params(
    set_count: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the hashes per band and the number of bands needed to meet ``miss_rate``."""
    band_length = max(
        3, math.ceil(math.log(max(set_count, 1), 1 / _BACKGROUND_SIMILARITY))
    )
    return band_length, math.ceil(
        math.log(miss_rate) / math.log(1 - threshold**band_length)
    )


def _hash_column_names(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(table_id, name)`` rows, with each name as a 64-bit hash.

    Range partitioning colocates a table's names, so later aggregations can reduce them before
    the shuffle, while still splitting a very wide table across partitions.
    """
    return (
        catalog.select("table_id", folded("column_name").alias("name"))
        .dropna()
        .withColumn("name", F.xxhash64("name"))
        .distinct()
        .orderBy("table_id", "name")
    )


def _compute_fingerprints(names: DataFrame) -> DataFrame:
    """Compute the size and an order-independent 128-bit fingerprint of each table's name set."""
    hash_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "name"))) for seed in (-1, -2)
    )
    return names.groupBy("table_id").agg(
        F.count("*").alias("size"), F.concat_ws("-", *hash_parts).alias("fingerprint")
    )


def _assign_lsh_buckets(
    names: DataFrame, name_sets: DataFrame, band_length: int, num_bands: int
) -> DataFrame:
    """Return one ``(table_id, size, bucket)`` row per distinct set and band."""
    minhashes = (
        f"min(xxhash64(band * {band_length} + {i}, name))" for i in range(band_length)
    )
    return (
        names.withColumn("band", F.expr(f"explode(sequence(0, {num_bands - 1}))"))
        .groupBy("table_id", "band")
        .agg(F.expr(f"xxhash64({', '.join(minhashes)}) AS bucket"))
        .join(name_sets, "table_id")
        .select("table_id", "size", "bucket")
    )


def _split_oversized_buckets(
    buckets: MaterializedResult,
    names: DataFrame,
    threshold: float,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the entries of buckets with multiple sets, splitting oversized ones by rare name.

    ``as_smaller`` marks entries that can also be used for the smaller set of a candidate pair.
    """
    shared_buckets = buckets.rows.groupBy("bucket").count().filter("count > 1")
    is_oversized = F.col("count") > MAX_BUCKET_SETS
    entries = scratch.keep_counted(
        salted_join(buckets.rows, shared_buckets, "bucket", size=buckets.size),
        is_oversized,
    )
    unsplit_df = entries.rows.filter(~is_oversized).withColumn(
        "as_smaller", F.lit(True)
    )
    if not entries.matching:
        return unsplit_df

    oversized_df = entries.rows.filter(is_oversized)
    member_names = salted_join(
        names, oversized_df.select("table_id", "size").distinct(), "table_id"
    )
    prefix_names = _rarest_names(scratch.keep(member_names), threshold, scratch)
    split_df = salted_join(scratch.keep(prefix_names), oversized_df, "table_id")
    split_df = split_df.withColumn("bucket", F.xxhash64("bucket", "name")).drop("name")
    return scratch.keep(unsplit_df.unionByName(split_df))


def _rarest_names(
    names: DataFrame, threshold: float, scratch: ScratchDirectory
) -> DataFrame:
    """Select each table's least frequent names as its prefix for the prefix filter.

    The prefix has one more name than a similar table could be missing, so the prefixes of similar
    tables always overlap. The smaller table of a pair must share a larger fraction of its names,
    so it needs a shorter prefix. Ranking by prefix sum avoids sorting all the names of a very wide
    table in a single task.
    """
    name_counts = salted_join(names, names.groupBy("name").count(), "name").withColumn(
        "one", F.lit(1)
    )
    ranked = with_exclusive_prefix_sum(
        name_counts, ["table_id"], ["count", "name"], "one", scratch
    )
    # Fraction of the table's names at or after this rank. The epsilon adds at most one extra name.
    remaining_fraction = 1 - F.col("before") / F.col("size") + 1e-9
    return (
        ranked.select("table_id", "name", remaining_fraction.alias("remaining"))
        .filter(F.col("remaining") >= threshold)
        .withColumn("as_smaller", F.col("remaining") >= 2 * threshold / (1 + threshold))
        .drop("remaining")
    )


def _find_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets that share a bucket and are close enough in size to meet the threshold."""
    smaller = entries.filter("as_smaller").selectExpr(
        "bucket", "table_id AS a", "size AS size_a"
    )
    larger = entries.selectExpr("bucket", "table_id AS b", "size AS size_b")
    return (
        blocked_join(smaller, larger, "bucket")
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(F.expr("size_a / size_b") >= threshold)
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )


def _with_shared_names(candidates: DataFrame, names: DataFrame) -> DataFrame:
    candidate_names = blocked_join(
        candidates, names.withColumnRenamed("table_id", "a"), "a"
    )
    return (
        candidate_names.join(
            names.withColumnRenamed("table_id", "b"), ["b", "name"], "left_semi"
        )
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared_names"))
        .withColumn("similarity", F.expr("shared_names / (sizes - shared_names)"))
    )


def _build_fingerprint_pairs(
    similar_pairs: DataFrame, name_sets: DataFrame
) -> DataFrame:
    """Key similar pairs by fingerprint and add a self-pair for each set that has duplicates."""
    for side in "ab":
        fingerprints = name_sets.selectExpr(
            f"table_id AS {side}", f"fingerprint AS set_{side}"
        )
        similar_pairs = salted_join(similar_pairs, fingerprints, side)
    self_pairs = name_sets.filter("copies > 1").selectExpr(
        "fingerprint AS set_a",
        "fingerprint AS set_b",
        "size AS shared_names",
        "1D AS similarity",
    )
    return similar_pairs.select(*self_pairs.columns).unionByName(self_pairs)


def _expand_to_table_pairs(set_pairs: DataFrame, tables: DataFrame) -> DataFrame:
    """Expand each pair of name sets into its unique table pairs."""
    pairs = set_pairs
    for side in "ab":
        table_ids = tables.selectExpr(
            f"fingerprint AS set_{side}", f"table_id AS {side}"
        )
        pairs = blocked_join(pairs, table_ids, f"set_{side}")
    return pairs.filter("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS table_id_a",
        "greatest(a, b) AS table_id_b",
        "shared_names",
        "similarity",
    )
