"""Crash-safe batch updates across a group of Parquet tables.

Parquet has no row-level updates, so the tables are split into segments of bounded size, each with
a known key range. New keys go into new segments. An existing segment is read only if its range
contains a key from the batch, and rewritten only if one of its rows changes. A batch therefore
costs at most its own size plus one segment per changed existing row, regardless of table size.

Parquet has no transactions either, so a batch is committed in four steps:

1. Its changes, and the unchanged rows of the affected segments, are written to a staging directory.
2. A journal table records the batch as ``staged``.
3. Each affected table overwrites those segments from the staged rows.
4. The journal records the batch as ``applied``.

A failure before step 2 leaves the tables unchanged. After step 2, the next call replays step 3,
which is idempotent, before reading any table. A lock enforces a single writer. During step 3,
readers may see some tables updated before others.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.frames import (
    conform_to_schema,
    create_small_df,
    union_with_label,
    union_all,
)
from assayer.functions.sql_text import literal, quoted
from assayer.model import DerivedTable, RunClock
from assayer.operators.skew import fits_broadcast
from assayer.session import overridden, run_concurrently
from assayer.sources.layers import Layer
from assayer.sources.run_lock import exclusive_run
from assayer.sources.scratch import ScratchDirectory, make_unique_name
from assayer.sources.segments import (
    SEGMENT_COLUMN,
    SegmentedTable,
    build_writer_without_string_stats,
)

# True for existing rows that a change set deletes, false for rows that it inserts.
DELETE_FLAG_COLUMN = "_leaving"

# Maximum number of rows in a new segment (tens of megabytes).
SEGMENT_ROWS = 500_000

# Staged rows are clustered by segment. With small input partitions, each task sees few segments,
# so it can keep one file open per segment instead of re-sorting its rows for every table.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_JOURNAL_SCHEMA = (
    "batch_id string, staged_path string, segments array<bigint>, "
    "state string, logged_at timestamp_ntz"
)


class _Batch(NamedTuple):
    """A journaled batch. ``segments`` lists the existing segments it affects; None means all."""

    batch_id: str
    staged_path: str | None
    segments: list[int] | None


def build_insert_changes(df: DataFrame) -> DataFrame:
    """Return a change set that inserts the rows into new segments."""
    return df.withColumns(
        {SEGMENT_COLUMN: F.lit(None).cast("bigint"), DELETE_FLAG_COLUMN: F.lit(False)}
    )


class TableGroup:
    """A group of tables derived row by row from the same source rows.

    The ``holders`` split the source rows among them and store every column in ``schema``.
    The ``others`` may filter rows and add columns. Each derivation must depend only on the row.
    """

    def __init__(
        self,
        audit: Layer,
        schema: StructType,
        key: str,
        holders: Sequence[tuple[Layer, DerivedTable]],
        others: Sequence[tuple[Layer, DerivedTable]] = (),
        segment_rows: int = SEGMENT_ROWS,
    ) -> None:
        self._audit = audit
        self._spark = audit.spark
        self._key = quoted(key)
        self._segment_rows = segment_rows
        self._template = create_small_df(self._spark, [], schema.toNullable().toDDL())

        def build_segmented_table(layer: Layer, table: DerivedTable) -> SegmentedTable:
            return SegmentedTable(layer, table, table.derive(self._template).schema)

        self._members = [
            build_segmented_table(*member) for member in (*holders, *others)
        ]
        self._holders = self._members[: len(holders)]
        table_name = holders[0][1].name
        key_type = schema[key].dataType.simpleString()
        self._journal = f"{table_name}_batches"
        self._ranges = SegmentedTable(
            audit,
            DerivedTable(
                f"{table_name}_key_ranges",
                "The keys that each segment may hold.",
                self._span,
            ),
            StructType.fromDDL(
                f"segment bigint, low {key_type}, high {key_type}, nulls boolean"
            ),
        )

    def create(self) -> bool:
        """Register any missing tables as empty tables.

        Returns False without changing anything if existing tables must be migrated first.
        """
        tables = [*self._members, self._ranges]
        if any(table.exists() for table in tables) and not all(
            table.is_live() for table in tables
        ):
            return False
        unregistered = (
            table for table in tables if not table.layer.has(table.table.name)
        )
        run_concurrently(self._spark, [table.make_live for table in unregistered])
        return True

    def journal(self) -> DataFrame:
        """Return the journal, with one row for each time a batch was staged or applied."""
        return self._audit.read(self._journal)

    def is_empty(self) -> bool:
        """Return True if no rows have ever been stored."""
        return not self._ranges.read().inputFiles()

    def stored(self, segments: Collection[int] | None = None) -> DataFrame:
        """Read the given segments (all by default), including ``SEGMENT_COLUMN``."""
        return union_all(holder.read(segments) for holder in self._holders)

    def stored_under(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``lookup_df``, using null-safe equality."""
        return self._matching(
            self.stored(self._segments_near(lookup_df)), lookup_df, "left_semi"
        )

    def apply(
        self,
        batch_id: str,
        build_changes: Callable[[ScratchDirectory], DataFrame],
        backfill: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> bool:
        """Apply a batch unless the journal shows it as applied. Return True if it was new.

        ``build_changes`` receives a scratch directory, may read the tables, and returns the change
        set: rows with ``DELETE_FLAG_COLUMN`` and ``SEGMENT_COLUMN``. All stored rows for a key are
        deleted together. An inserted row takes the segment of the rows it replaces, or null for a
        new segment.

        Tables written by a refresh or another job are first migrated to segments, at the cost of
        one full rewrite. ``backfill`` can then add any values that job did not store.
        """
        with exclusive_run(
            self._spark, f"{self._audit.location}/_{self._journal}_lock"
        ):
            comment = "When each batch was staged and applied."
            self._audit.declare(
                self._journal, StructType.fromDDL(_JOURNAL_SCHEMA), comment
            )
            is_new = not self._settle(batch_id)
            if not self.create():
                self._adopt(backfill)
            if is_new:
                with ScratchDirectory(self._spark, "merge") as scratch:
                    self._commit(batch_id, build_changes(scratch))
            return is_new

    def _adopt(self, backfill: Callable[[DataFrame], DataFrame]) -> None:
        existing = (
            holder for holder in self._holders if holder.layer.has(holder.table.name)
        )
        dfs = (
            conform_to_schema(h.layer.read(h.table.name), self._template.schema)
            for h in existing
        )
        backfilled_df = backfill(union_all([self._template, *dfs]))
        self._commit(
            make_unique_name("adoption"),
            build_insert_changes(backfilled_df),
            replaces_all=True,
        )

    def _commit(
        self, batch_id: str, changes_df: DataFrame, replaces_all: bool = False
    ) -> None:
        staging = ScratchDirectory(
            self._spark, self._journal, parent=f"{self._audit.location}/_staging"
        )
        try:
            row_count, affected_segments = self._stage(changes_df, staging.path)
        except Exception:
            staging.discard()
            raise
        if row_count or replaces_all:
            # From here on, a failure must leave the staged rows in place for the next call to replay.
            batch = _Batch(
                batch_id, staging.path, None if replaces_all else affected_segments
            )
            self._log(batch, "staged")
            self._publish(batch)
        else:
            self._log(_Batch(batch_id, None, []), "applied")
        staging.discard()

    def _settle(self, batch_id: str) -> bool:
        """Recover any interrupted batch and return whether ``batch_id`` is now applied."""
        entries = (
            self.journal()
            .groupBy(*_Batch._fields)
            .agg(F.bool_or(F.col("state") == "applied").alias("applied"))
            .filter(~F.col("applied") | (F.col("batch_id") == batch_id))
            .collect()
        )
        for *batch_fields, is_applied in entries:
            if not is_applied:
                self._publish(_Batch(*batch_fields))
        return any(entry.batch_id == batch_id for entry in entries)

    def _stage(self, changes_df: DataFrame, path: str) -> tuple[int, list[int]]:
        """Stage a change set and return its row count and the existing segments it affects."""
        chunk_index_expr = (
            f"monotonically_increasing_id() % {1 << 33} DIV {self._segment_rows:d}"
        )
        new_segment_expr = _build_segment_id_expr(
            literal(path), "spark_partition_id()", chunk_index_expr
        )
        observation = Observation()
        segmented_df = (
            # Also sort by input partition id so a skewed key can be split across tasks.
            changes_df.withColumn("_task", F.spark_partition_id())
            .orderBy(self._key, "_task")
            .drop("_task")
            .observe(
                observation,
                F.count("*").alias("size"),
                F.collect_set(SEGMENT_COLUMN).alias("touched"),
            )
            .withColumn("_new", F.expr(new_segment_expr))
            .withColumn(SEGMENT_COLUMN, F.coalesce(SEGMENT_COLUMN, "_new"))
            .drop("_new")
        )
        build_writer_without_string_stats(segmented_df).parquet(f"{path}/change")
        affected_segments = sorted(observation.get["touched"])
        if affected_segments:
            deletes_df = self._spark.read.parquet(f"{path}/change").filter(
                DELETE_FLAG_COLUMN
            )
            unchanged_df = self._matching(
                self.stored(affected_segments), deletes_df, "left_anti"
            )
            if not fits_broadcast(deletes_df.select(self._key)):
                # A shuffle join spreads each segment across all tasks. Rebalance to avoid small files.
                unchanged_df = unchanged_df.hint(
                    "rebalance", SEGMENT_COLUMN
                ).sortWithinPartitions(SEGMENT_COLUMN, self._key)
            build_writer_without_string_stats(unchanged_df).parquet(f"{path}/rest")
        return observation.get["size"], affected_segments

    def _publish(self, batch: _Batch) -> None:
        changes_df = self._spark.read.parquet(f"{batch.staged_path}/change")
        staged_df = inserts_df = changes_df.filter(~F.col(DELETE_FLAG_COLUMN)).drop(
            DELETE_FLAG_COLUMN
        )
        affected_segments, segments_by_table = set(batch.segments or ()), {}
        if affected_segments:
            staged_df = inserts_df.unionByName(
                self._spark.read.parquet(f"{batch.staged_path}/rest")
            )
            segments_by_table = self._reached(
                changes_df.filter(F.col(SEGMENT_COLUMN).isin(*affected_segments))
            )

        def write_table(member: SegmentedTable, df: DataFrame) -> None:
            if batch.segments is None:
                member.replace_all(df)
                # If a refresh ran since the batch was interrupted, its rows are newer and stay live.
                if not member.replaced_since(f"{batch.staged_path}/change"):
                    member.make_live()
            else:
                table_segments = segments_by_table.get(member.table.name, ())
                member.replace(
                    df.filter(
                        ~F.col(SEGMENT_COLUMN).isin(
                            *affected_segments.difference(table_segments)
                        )
                    ),
                    table_segments,
                )

        ranges_df = self._span(
            inserts_df.filter(~F.col(SEGMENT_COLUMN).isin(*affected_segments))
        )
        ranges_df = ranges_df.withColumn(
            SEGMENT_COLUMN, F.expr(_build_segment_id_expr(literal(batch.staged_path)))
        )
        writes = [
            partial(write_table, member, member.table.derive(staged_df))
            for member in self._members
        ]
        with overridden(self._spark, _UNSORTED_WRITE_SETTINGS):
            run_concurrently(
                self._spark, [*writes, partial(write_table, self._ranges, ranges_df)]
            )
        self._log(batch, "applied")

    def _reached(self, changes_df: DataFrame) -> dict[str, list[int]]:
        """Map each table name to the segments in which it has inserts or deletes."""
        dfs_by_table = {
            m.table.name: m.table.derive(changes_df).select(SEGMENT_COLUMN)
            for m in self._members
        }
        return dict(
            union_with_label("name", dfs_by_table)
            .groupBy("name")
            .agg(F.collect_set(SEGMENT_COLUMN))
            .collect()
        )

    def _span(self, df: DataFrame) -> DataFrame:
        return df.groupBy(F.col(SEGMENT_COLUMN).alias("segment")).agg(
            F.min(self._key).alias("low"),
            F.max(self._key).alias("high"),
            F.bool_or(F.isnull(self._key)).alias("nulls"),
        )

    def _segments_near(self, lookup_df: DataFrame) -> list[int]:
        """Return the segments whose key range contains a key from ``lookup_df``.

        There is one range per segment, so collecting them uses less memory than a file listing.
        """
        key_ranges = self._ranges.read().toArrow()
        null_key_segments = key_ranges.filter(key_ranges["nulls"])["segment"].to_numpy()
        bounded_ranges = key_ranges.drop_null()
        segments, min_keys, max_keys = (
            bounded_ranges[name].to_numpy() for name in ("segment", "low", "high")
        )

        def find_candidate_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            match_mask = np.zeros(len(segments), bool)
            null_count = 0
            for batch in batches:
                keys = np.sort(batch[0].drop_null().to_numpy(zero_copy_only=False))
                match_mask |= np.searchsorted(
                    keys, max_keys, "right"
                ) > np.searchsorted(keys, min_keys)
                null_count += batch[0].null_count
            candidates = (
                np.r_[segments[match_mask], null_key_segments]
                if null_count
                else segments[match_mask]
            )
            yield pa.record_batch([candidates], ["id"])

        candidates_df = (
            lookup_df.select(self._key)
            .mapInArrow(find_candidate_segments, "id bigint")
            .distinct()
        )
        return [row.id for row in candidates_df.collect()]

    def _matching(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        keys_df = lookup_df.select(F.col(self._key).alias("_key"))
        return df.join(keys_df, F.col(self._key).eqNullSafe(F.col("_key")), how)

    def _log(self, batch: _Batch, state: str) -> None:
        entry = (*batch, state, RunClock.now().loaded_at)
        self._audit.append(
            self._journal, create_small_df(self._spark, [entry], _JOURNAL_SCHEMA)
        )


def _build_segment_id_expr(*exprs: str) -> str:
    return f"shiftrightunsigned(xxhash64({', '.join(exprs)}), 1)"
