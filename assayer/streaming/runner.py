"""Shared streaming utilities: file sources, checkpoints and idempotent sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from hashlib import sha256
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from assayer.model import DerivedTable
from assayer.session import overridden, run_concurrently
from assayer.sources.layers import Lakehouse, Layer
from assayer.sources.segments import SegmentedTable

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "5 minutes"}.
Trigger = Mapping[str, object]

# Process all available data, in as many micro-batches as needed, then stop.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Cap the micro-batch size so a failure replays one batch rather than the whole backlog.
_BYTES_PER_BATCH = 256 << 30

# By default, Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# Summaries have few groups. On a large cluster, one state store per shuffle partition would cost
# more in checkpoint files than the aggregation itself.
_SUMMARY_PARTITIONS = 4

_QUERY_START_LOCK = threading.Lock()


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that limits batches by file count if given, otherwise by size."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or glob, inferring the schema from its existing files."""
    schema = spark.read.parquet(path).schema
    return build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def build_checkpointed_writer(
    stream_df: DataFrame, lakehouse: Lakehouse, job_name: str, trigger: Trigger
) -> DataStreamWriter:
    """Build a stream writer that resumes from the named job's checkpoint.

    The checkpoint is stored alongside the tables, since neither is valid without the other.
    """
    return (
        stream_df.writeStream.queryName(f"{lakehouse.audit.schema}_{job_name}")
        .option(
            "checkpointLocation", f"{lakehouse.audit.location}/_checkpoints/{job_name}"
        )
        .trigger(**trigger)
    )


def start_stateful_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    state_partitions: int | None,
    state_store_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with its own state settings, which Spark reads only from the session config."""
    settings = dict(state_store_settings or {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _QUERY_START_LOCK, overridden(spark, settings):
        return writer.start()


def start_merge_query(
    stream_df: DataFrame,
    lakehouse: Lakehouse,
    job_name: str,
    merge_batch: Callable[[str, DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Pass each micro-batch to ``merge_batch`` with an id that is stable across replays."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch ids restart at 0 with a new checkpoint, but its new query id keeps batch ids unique.
        query_id = lakehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        merge_batch(f"{query_id}/{epoch_id}", batch_df)

    return (
        build_checkpointed_writer(stream_df, lakehouse, job_name, trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_append_query(
    stream_df: DataFrame,
    lakehouse: Lakehouse,
    job_name: str,
    outputs: Sequence[tuple[Layer, DerivedTable]],
    trigger: Trigger,
) -> StreamingQuery:
    """Append a stream to several derived tables with exactly-once semantics.

    Each micro-batch writes one segment per table, so a replayed batch overwrites its own rows
    instead of duplicating them. With a new checkpoint, batches get different segments: remaining
    source files are reprocessed, but no stored rows are lost. Rows written by a batch load are
    also preserved. Each table rereads the batch's files, which is cheaper than caching them.
    """
    tables = [
        SegmentedTable(layer, table, table.derive(stream_df).schema)
        for layer, table in outputs
    ]
    run_concurrently(lakehouse.spark, [table.open for table in tables])

    def append_batch(batch_id: str, batch_df: DataFrame) -> None:
        segment_id = int.from_bytes(sha256(batch_id.encode()).digest()[:8]) >> 1

        def write_segment(target: SegmentedTable) -> None:
            target.open()
            target.replace_one(segment_id, target.table.derive(batch_df))

        run_concurrently(
            batch_df.sparkSession, (partial(write_segment, table) for table in tables)
        )

    return start_merge_query(stream_df, lakehouse, job_name, append_batch, trigger)


def start_summary_query(
    summary_df: DataFrame,
    lakehouse: Lakehouse,
    table: str,
    comment: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Overwrite an audit table with a low-cardinality streaming aggregate on each micro-batch.

    Totals are kept in Spark's checkpointed state, so replayed micro-batches are not double-counted.
    """
    lakehouse.audit.declare(table, summary_df.schema, comment)
    writer = (
        build_checkpointed_writer(summary_df, lakehouse, table, trigger)
        .outputMode("complete")
        .foreachBatch(
            lambda batch_df, _: lakehouse.audit.replace(table, batch_df, comment)
        )
    )
    return start_stateful_query(summary_df.sparkSession, writer, _SUMMARY_PARTITIONS)
