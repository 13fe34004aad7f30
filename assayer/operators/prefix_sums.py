"""Distributed prefix sums that do not require a whole group to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.sources.scratch import ScratchDirectory


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add ``before``: the sum of ``value_column`` over the preceding rows in the group.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is summed
    independently and offset by the totals of the preceding partitions. The partitioned data is
    materialized first, because Spark samples the range bounds and recomputation could change them.

    ``group_by`` columns must not be null, and ``order_by`` must be unique within each group.
    """
    partitioned = scratch.keep(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    partition_keys = [*group_by, "_range"]
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = (
        Window.partitionBy(F.lit(0), *group_by)
        .orderBy("_range")
        .rowsBetween(*running_frame)
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(*running_frame)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(value_column).alias("_total"))
        .select(
            *partition_keys,
            (F.sum("_total").over(offset_window) - F.col("_total")).alias("_offset"),
        )
    )
    prefix_sum = (
        F.col("_offset") + F.sum(value_column).over(local_window) - F.col(value_column)
    )
    return (
        partitioned.join(offsets, partition_keys)
        .withColumn("before", prefix_sum)
        .drop("_range", "_offset")
    )
