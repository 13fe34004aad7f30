"""Incrementally upsert bronze batches into an entity's silver and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.frames import conform_to_schema, create_small_df
from assayer.functions.sql_text import literal, quoted
from assayer.model import DerivedTable, Entity, RunClock
from assayer.operators.cleansing import (
    RECEIVED_AT,
    dedup_latest,
    latest_first_ordering,
    get_latest_versions,
    add_load_timestamp,
)
from assayer.operators.rules import flag_rows, passes_all
from assayer.plans.silver import quarantine_table, silver_table
from assayer.sources.layers import Lakehouse
from assayer.sources.scratch import ScratchDirectory
from assayer.sources.segments import SEGMENT_COLUMN
from assayer.sources.table_group import (
    DELETE_FLAG_COLUMN,
    SEGMENT_ROWS,
    TableGroup,
    build_insert_changes,
)


class EntityUpsert:
    """Upserts bronze batches, producing the same tables as a full refresh over all rows so far.

    Only the batch's keys are looked up and deduplicated. New records are appended, an update
    rewrites only the segment containing its record, and stale or duplicate versions are ignored.
    A version is validated and timestamped using ``clock`` when it becomes the latest, and is not
    revalidated afterwards.

    If the latest version fails a drop rule, it is kept as a tombstone in the audit table
    ``dropped_<entity>`` so that a late-arriving older version cannot restore the record. The next
    merge after a full refresh adopts the existing tables and rebuilds the tombstones from bronze.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        entity: Entity,
        bronze_schema: StructType,
        clock: RunClock | None = None,
        segment_rows: int = SEGMENT_ROWS,
    ) -> None:
        self._lakehouse = lakehouse
        self._clock = clock or RunClock.now()
        self._entity = entity.as_of(self._clock.run_date)
        self._no_versions = create_small_df(
            lakehouse.spark, [], bronze_schema.toNullable().toDDL()
        )

        passes_drop_rules = passes_all(self._entity.drop_rules)
        silver = replace(
            silver_table(entity, self._clock),
            derive=lambda df: df.filter(passes_drop_rules),
        )
        dropped = DerivedTable(
            f"dropped_{entity.name}",
            f"The latest versions of {entity.name} that a drop rule keeps out of silver.",
            lambda df: df.filter(~passes_drop_rules),
        )
        base_quarantine = quarantine_table(entity)
        quarantine = replace(
            base_quarantine,
            derive=lambda df: base_quarantine.derive(df.filter(passes_drop_rules)),
        )
        self.tables = TableGroup(
            lakehouse.audit,
            self._judged(self._no_versions).schema,
            entity.key,
            holders=[(lakehouse.silver, silver), (lakehouse.audit, dropped)],
            others=[(lakehouse.silver, quarantine)] if entity.warn_rules else [],
            segment_rows=segment_rows,
        )

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge a bronze batch idempotently. Return False if ``batch_id`` was already merged."""
        return self.tables.apply(
            batch_id, partial(self._plan, batch), self._with_dropped_versions
        )

    def backfill(self, bronze: DataFrame, boundaries: Sequence[datetime]) -> None:
        """Merge a complete history in batches by arrival time. Reruns skip completed batches."""
        for start, end in pairwise([None, *sorted(boundaries), None]):
            batch = bronze
            if start:
                batch = batch.filter(f"{RECEIVED_AT} >= {literal(start)}")
            if end:
                batch = batch.filter(f"({RECEIVED_AT} >= {literal(end)}) IS NOT TRUE")
            self.merge(f"{start or 'start'} to {end or 'end'}", batch)

    def _judged(self, bronze: DataFrame) -> DataFrame:
        """Return each key's latest version with its DQ flag and load time, ignoring drop rules."""
        keyed_df = conform_to_schema(bronze, self._no_versions.schema).filter(
            F.isnotnull(quoted(self._entity.key))
        )
        flagged_df = flag_rows(
            get_latest_versions(keyed_df, self._entity), self._entity.warn_rules
        )
        return add_load_timestamp(flagged_df, self._clock.loaded_at)

    def _plan(self, batch: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        incoming_df = build_insert_changes(self._judged(batch))
        if self.tables.is_empty():
            return incoming_df
        incoming_df = scratch.keep(incoming_df)
        existing_df = self.tables.stored_under(incoming_df).withColumn(
            DELETE_FLAG_COLUMN, F.lit(True)
        )

        # Each key has at most two rows. On a tie, keep the existing row and emit no change.
        key_window = Window.partitionBy(quoted(self._entity.key))
        ordering = latest_first_ordering(
            self._no_versions, [self._entity.key], self._entity.date_column
        )
        is_latest = (
            F.row_number().over(
                key_window.orderBy(*ordering, F.desc(DELETE_FLAG_COLUMN))
            )
            == 1
        )
        return (
            existing_df.unionByName(incoming_df)
            .withColumns(
                {
                    "_wins": is_latest,
                    SEGMENT_COLUMN: F.max(SEGMENT_COLUMN).over(key_window),
                }
            )
            .filter(F.col("_wins") != F.col(DELETE_FLAG_COLUMN))
            .drop("_wins")
        )

    def _with_dropped_versions(self, existing_df: DataFrame) -> DataFrame:
        entity = self._entity
        bronze = self._lakehouse.bronze
        passes_drop_rules = passes_all(entity.drop_rules)
        versions = existing_df
        if bronze.has(entity.bronze_table):
            versions = existing_df.unionByName(
                self._judged(bronze.read(entity.bronze_table))
            )
        silver = existing_df.filter(passes_drop_rules)
        dropped = dedup_latest(
            versions.filter(~passes_drop_rules), entity.key, entity.date_column
        )
        return silver.unionByName(dropped.join(silver, entity.key, "left_anti"))
