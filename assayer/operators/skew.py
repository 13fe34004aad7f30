"""Join strategies for skewed data.

Spark's adaptive skew join optimization applies only when both sides come directly from a shuffle.
Here one side is usually a deduplication or an aggregation, so hot keys are split explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.sql_text import quoted
from assayer.sources.scratch import ScratchDirectory, materialize

# Row count above which a key is hot, regardless of its share of the table.
TASK_ROWS = 100_000

# Hot key detection samples about this many rows per TASK_ROWS input rows.
_SAMPLED_ROWS = 200

# Caps the broadcast hot key table (12 bytes per key). Only the most frequent keys are retained.
_MAX_HOT_KEYS = 1 << 20

# Salt buckets are hash partitioned, so each task needs many of them for an even load.
_LANES_PER_TASK = 64

# Exclude floating-point columns from the salt: a recomputed sum can differ in its last bits.
_SALT_TYPES = ("int", "bigint", "string", "date", "timestamp", "timestamp_ntz")

# Target rows per side in each grid cell of a many-to-many join.
BLOCK_ROWS = 1024

# A single task merges all partial sketches, so their number must not grow with the table.
_MAX_SKETCH_TASKS = 8192


def sketch(df: DataFrame, *aggregates: str) -> DataFrame:
    """Compute one row of fixed-size aggregates over the whole table in a single pass."""
    return df.coalesce(_MAX_SKETCH_TASKS).selectExpr(*aggregates)


def frequent_items(value: str, share: float) -> str:
    """Build a SQL aggregate that returns frequent non-null values as ``(item, count)`` structs.

    Every value with a relative frequency above ``share`` is included. Counts are overestimated by
    at most ``share / 2`` times the number of non-null values.
    """
    top_k = int(1 / share) + 1
    return f"filter(approx_top_k({value}, {top_k}, {6 * top_k}), seen -> seen.item IS NOT NULL)"


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Values of the given columns that have too many rows for a single task.

    Detection runs lazily, when a join first needs it, and is skipped if ``size`` is small.
    """

    rows: DataFrame
    columns: Sequence[str]
    size: int | None = None

    @cached_property
    def lanes(self) -> DataFrame | None:
        """Hot key hashes (``_hot``) and their salt bucket counts (``_lanes``).

        Bucket counts scale with each key's row count. None if there are no hot keys.
        """
        if self.size is not None and self.size < TASK_ROWS:
            return None
        fraction = min(1.0, _SAMPLED_ROWS / TASK_ROWS)
        hashes = F.array(*(F.xxhash64(quoted(name)) for name in self.columns))
        num_tasks = F.least(
            F.col("count") / (fraction * TASK_ROWS),
            F.lit(_get_shuffle_partitions(self.rows)),
        )
        scratch = ScratchDirectory(self.rows.sparkSession, "hot_keys")
        hot_keys = scratch.keep_counted(
            self.rows.sample(fraction, seed=0)
            .select(F.explode(hashes).alias("_hot"))
            .groupBy("_hot")
            .count()
            .filter(num_tasks >= 1)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
            .select("_hot", (num_tasks * _LANES_PER_TASK).cast("int").alias("_lanes"))
        )
        if hot_keys.size:
            return hot_keys.rows
        scratch.discard()
        return None


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check Spark's size estimate against ``max_bytes`` (default: the auto-broadcast threshold)."""
    if max_bytes is None:
        max_bytes = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join a skewed left side to a right side with few rows per key.

    For each hot value of the first join key, left rows are distributed over salt buckets and right
    rows are replicated to every bucket. The result matches a regular join, which is used instead
    if Spark will broadcast the right side. Unless ``hot`` is given, hot keys are detected on the
    left side; ``size`` is its row count, if known.

    The salt is a hash of the row and its input partition ID, which also spreads exact duplicates.
    Unlike a random salt, it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied right rows")
    join_keys = [on] if isinstance(on, str) else list(on)
    hot = hot or HotKeys(left, join_keys[:1], size)
    if fits_broadcast(right) or hot.lanes is None:
        return left.join(right, join_keys, how)

    skew_key = F.col(quoted(join_keys[0]))
    # Cast to the left key's type because equal numbers of different widths hash differently.
    is_hot = F.xxhash64(skew_key.try_cast(left.schema[join_keys[0]].dataType)) == F.col(
        "_hot"
    )

    def add_salt(df: DataFrame, condition: Column, salt_expr: str) -> DataFrame:
        joined_df = df.join(F.broadcast(hot.lanes), condition, "left")
        return joined_df.withColumn("_lane", F.expr(salt_expr)).drop("_hot", "_lanes")

    salt_columns = [
        quoted(name) for name, data_type in left.dtypes if data_type in _SALT_TYPES
    ]
    salt = f"hash({', '.join(['spark_partition_id()', *salt_columns])})"
    salted_left = add_salt(left, is_hot, f"if(_lanes IS NULL, 0, pmod({salt}, _lanes))")
    replicated_right = add_salt(
        right, is_hot & skew_key.isNotNull(), "explode(sequence(0, nvl(_lanes, 1) - 1))"
    )
    return salted_left.join(replicated_right, [*join_keys, "_lane"], how).drop("_lane")


def blocked_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames of distinct rows that may both be skewed on the join key.

    Each hot key is partitioned into a grid of cells with about ``BLOCK_ROWS`` rows per side, so no
    task holds a whole group or produces all of its matches. Both inputs are read more than once.
    """
    quoted_key = quoted(key)
    tagged_keys = left.selectExpr(quoted_key, "true AS is_left").unionByName(
        right.selectExpr(quoted_key, "false AS is_left")
    )
    hot_keys = (
        tagged_keys.groupBy(quoted_key)
        .agg(
            F.expr(f"int(ceil(count_if(is_left) / {BLOCK_ROWS})) AS _rows"),
            F.expr(f"int(ceil(count_if(NOT is_left) / {BLOCK_ROWS})) AS _columns"),
        )
        .filter("least(_rows, _columns) > 0 AND greatest(_rows, _columns) > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    hot_keys = materialize(hot_keys, "crowded_keys")
    cell_keys = [key, "_row", "_column"]

    def partition_by_cell(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        row_hash = F.xxhash64(*map(quoted, df.columns))
        return (
            salted_join(df, hot_keys, key, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(hash_axis, F.pmod(row_hash, f"{hash_axis}s").cast("int"))
            .withColumn(
                replication_axis,
                F.expr(f"explode(sequence(0, {replication_axis}s - 1))"),
            )
            .drop("_rows", "_columns")
            # Stop AQE from coalescing the cells: it sizes partitions by join input, not output.
            .repartition(_get_shuffle_partitions(df), *map(quoted, cell_keys))
        )

    joined_df = partition_by_cell(left, "_row", "_column").join(
        partition_by_cell(right, "_column", "_row"), cell_keys
    )
    return joined_df.drop("_row", "_column")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
