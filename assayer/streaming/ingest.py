"""Streaming ingestion of CSV files into bronze tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayer.model import DerivedTable, RunClock
from assayer.operators.cleansing import add_arrival_timestamp
from assayer.plans.bronze import rejects_table
from assayer.sources.csv_files import CsvRecords, Layout
from assayer.sources.layers import Lakehouse
from assayer.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    build_file_stream_reader,
    start_append_query,
)


def start_bronze_ingest(
    lakehouse: Lakehouse,
    table: str,
    folder: str,
    layout: Layout,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int | None = None,
    multi_line: bool = True,
    stamp_arrivals: bool = False,
) -> StreamingQuery:
    """Ingest each new file in ``folder`` once, using the same rules as the batch load.

    Records with extra fields go to the audit table ``<table>_rejects`` with their raw text. With
    ``stamp_arrivals``, each row's ``received_at`` is set to its micro-batch's processing time.
    """
    reader = build_file_stream_reader(lakehouse.spark, files_per_batch)
    records = CsvRecords.read(reader, folder, layout, multi_line=multi_line)

    def build_bronze_df(parsed_df: DataFrame) -> DataFrame:
        accepted_df = replace(records, parsed=parsed_df).accepted(layout)
        return add_arrival_timestamp(
            accepted_df, RunClock.now().loaded_at if stamp_arrivals else None
        )

    accepted_table = DerivedTable(
        table, "Records as delivered.", build_bronze_df, {"layer": "bronze"}
    )
    rejected_table = DerivedTable(
        rejects_table(table),
        f"Records with more fields than {table} has columns.",
        lambda parsed_df: replace(records, parsed=parsed_df).rejected(),
    )
    outputs = [(lakehouse.bronze, accepted_table), (lakehouse.audit, rejected_table)]
    return start_append_query(records.parsed, lakehouse, table, outputs, trigger)
