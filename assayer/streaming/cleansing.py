"""Streaming cleansing jobs: rule-based routing, upserts and deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayer.model import DerivedTable, Entity, RunClock
from assayer.operators.cleansing import trim_strings
from assayer.operators.rules import drop_failing, failing_rows, flag_rows
from assayer.plans.entity_upsert import EntityUpsert
from assayer.plans.silver import SILVER_PROPERTIES
from assayer.sources.layers import Lakehouse
from assayer.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    build_checkpointed_writer,
    start_append_query,
    start_merge_query,
    start_stateful_query,
)

# Use RocksDB to keep unbounded state on executor disks instead of the JVM heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_routing(
    bronze: DataFrame,
    lakehouse: Lakehouse,
    entity: Entity,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Validate and route each incoming row independently, without deduplication.

    Rows that fail a drop rule are appended to the audit table ``rejected_<entity>``. The rest go
    to ``accepted_<entity>``, and also to ``quarantined_<entity>`` if they fail a warn rule.
    """

    def apply_drop_rules(df: DataFrame) -> DataFrame:
        return drop_failing(df, entity.drop_rules)

    accepted_table = DerivedTable(
        f"accepted_{entity.name}",
        "Every arrived row that has its ids, flagged by the quality rules.",
        lambda df: flag_rows(apply_drop_rules(df), entity.warn_rules),
        SILVER_PROPERTIES,
    )
    quarantined_table = DerivedTable(
        f"quarantined_{entity.name}",
        "Copies of the accepted rows that fail a quality rule, with the rules they fail.",
        lambda df: failing_rows(apply_drop_rules(df), entity.warn_rules),
        SILVER_PROPERTIES,
    )
    rejected_table = DerivedTable(
        f"rejected_{entity.name}",
        "Arrived rows that lack an id, with the rules they fail.",
        lambda df: failing_rows(df, entity.drop_rules),
    )
    outputs = [
        (lakehouse.silver, accepted_table),
        (lakehouse.silver, quarantined_table),
        (lakehouse.audit, rejected_table),
    ]
    return start_append_query(
        trim_strings(bronze), lakehouse, accepted_table.name, outputs, trigger
    )


def start_upserts(
    bronze: DataFrame,
    lakehouse: Lakehouse,
    entity: Entity,
    clock: RunClock | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert into an entity's silver and quarantine tables so they match a full rebuild.

    Without ``clock``, each micro-batch is validated and timestamped using its processing time.
    """

    def upsert_batch(batch_id: str, batch_df: DataFrame) -> None:
        EntityUpsert(lakehouse, entity, bronze.schema, clock).merge(batch_id, batch_df)

    EntityUpsert(lakehouse, entity, bronze.schema, clock).tables.create()
    return start_merge_query(
        bronze, lakehouse, entity.silver_table, upsert_batch, trigger
    )


def start_deduplication(
    bronze: DataFrame,
    lakehouse: Lakehouse,
    entity: Entity,
    state_partitions: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    expect_storms: bool = True,
) -> StreamingQuery:
    """Apply the drop rules, deduplicate by key and append to ``unique_<entity>``.

    Keys stay in state indefinitely, so duplicates are dropped however late they arrive and the
    work per micro-batch does not grow with the history. ``state_partitions`` is fixed on the first
    start and defaults to the session's shuffle partitions. ``expect_storms`` guards against skew
    from bursts of duplicates, at the cost of a pass through Python. A feed with no hot keys runs
    about 25% faster with it disabled.
    """
    table = f"unique_{entity.name}"
    valid_df = drop_failing(trim_strings(bronze), entity.drop_rules)
    if expect_storms:
        valid_df = _deduplicate_within_arrow_batches(valid_df, entity.key)
    deduplicated_df = valid_df.dropDuplicates([entity.key])
    comment = f"The first usable row of each of the {entity.name}."
    lakehouse.silver.declare(table, deduplicated_df.schema, comment, SILVER_PROPERTIES)
    writer = build_checkpointed_writer(
        deduplicated_df, lakehouse, table, trigger
    ).format("parquet")
    writer = writer.option("path", lakehouse.silver.path(table))
    return start_stateful_query(
        bronze.sparkSession, writer, state_partitions, _ROCKSDB_STATE_STORE_SETTINGS
    )


def _deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch.

    Streaming deduplication has no map-side step. Without this one, a burst of duplicates would
    all be shuffled to the single task that handles their key.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)
