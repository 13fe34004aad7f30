"""Ingest CSV files into bronze tables and write rejected records to the audit schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from assayer.operators.audits import describe_schema
from assayer.operators.cleansing import add_arrival_timestamp
from assayer.operators.compliance import standardize_metadata
from assayer.session import run_concurrently
from assayer.sources.csv_files import CsvRecords, CsvHeaders, Layout
from assayer.sources.layers import Lakehouse
from assayer.sources.scratch import ScratchDirectory
from assayer.standards.catalog import STANDARD_FIELDS
from assayer.standards.deliveries import LAYOUTS

RAW_CATALOG = "table_metadata"
RAW_CATALOG_REPORT = "table_metadata_schema"
STANDARD_CATALOG = "column_metadata"


def rejects_table(table: str) -> str:
    """Return the name of the audit table for records rejected while loading ``table``."""
    return f"{table}_rejects"


def read_by_position(
    spark: SparkSession,
    paths: Mapping[str, str],
    layouts: Mapping[str, Layout] = LAYOUTS,
    multi_line: bool = True,
) -> dict[str, CsvRecords]:
    """Read each source, mapping fields to its layout by position and ignoring header names."""
    return {
        source: CsvRecords.read(
            spark.read, path, layouts[source], multi_line=multi_line
        )
        for source, path in paths.items()
    }


def read_by_header(
    spark: SparkSession,
    paths: Mapping[str, str],
    required_fields: Mapping[str, Collection[str]],
    layouts: Mapping[str, Layout] = LAYOUTS,
    multi_line: bool = True,
) -> dict[str, CsvRecords]:
    """Read each source, taking field names from each file's header.

    Layout fields come first (null where a file omits them), followed by extra fields sorted by
    name. Raises ``MissingFieldError`` if a file is missing a required field.
    """

    def read_source(source: str) -> CsvRecords:
        headers = CsvHeaders.read(spark, paths[source])
        layout = layouts.get(source, {})
        headers.require(required_fields.get(source, ()))
        fields = [*layout, *sorted(set(headers.fields) - set(layout))]
        return headers.records(fields, multi_line=multi_line)

    return dict(
        zip(
            paths,
            run_concurrently(spark, (partial(read_source, source) for source in paths)),
        )
    )


def load_table(
    lakehouse: Lakehouse,
    table: str,
    records: CsvRecords,
    types: Layout,
    received_at: datetime | None = None,
) -> None:
    """Overwrite a bronze table with ``records``, without trimming or deduplicating them.

    Types are inferred for fields missing from ``types``. If ``received_at`` is given, it is added
    to every row as the arrival timestamp used by merges and trend reports.
    """
    with ScratchDirectory(lakehouse.spark, "parsed") as scratch:
        if untyped_fields := [name for name in records.fields if name not in types]:
            # Type inference adds a third pass, so materialize the records to parse them only once.
            records = replace(records, parsed=scratch.keep(records.parsed))
            types = {**types, **records.infer_layout(untyped_fields)}
        accepted_df = add_arrival_timestamp(records.accepted(types), received_at)
        comment = f"Records with more fields than {table} has columns."
        write_bronze = partial(
            lakehouse.bronze.replace, table, accepted_df, "Records as delivered."
        )
        write_rejects = partial(
            lakehouse.audit.replace, rejects_table(table), records.rejected()
        )
        writes = [
            partial(write_bronze, {"layer": "bronze"}),
            partial(write_rejects, comment),
        ]
        run_concurrently(lakehouse.spark, writes)


def load_sources(
    lakehouse: Lakehouse,
    sources: Mapping[str, CsvRecords],
    layouts: Mapping[str, Layout] = LAYOUTS,
    received_at: datetime | None = None,
) -> None:
    """Overwrite each source's ``bronze_<source>`` table with its records."""

    def load_source(source: str) -> None:
        types = layouts.get(source, {})
        load_table(lakehouse, f"bronze_{source}", sources[source], types, received_at)

    run_concurrently(
        lakehouse.spark, (partial(load_source, source) for source in sources)
    )


def load_bronze(
    lakehouse: Lakehouse,
    paths: Mapping[str, str],
    layouts: Mapping[str, Layout] = LAYOUTS,
    infer_types: bool = False,
) -> None:
    """Load each source's CSV files by position. With ``infer_types``, layouts supply only names."""
    sources = read_by_position(lakehouse.spark, paths, layouts)
    load_sources(lakehouse, sources, {} if infer_types else layouts)


def snapshot_catalog(lakehouse: Lakehouse, path: str) -> CsvHeaders:
    """Load a catalog export into ``table_metadata``, keeping all fields found in its headers.

    The resulting schema is recorded in the audit table ``table_metadata_schema``.
    """
    headers = CsvHeaders.read(lakehouse.spark, path)
    types = {name: LAYOUTS["metadata"].get(name, "string") for name in headers.fields}
    load_table(lakehouse, RAW_CATALOG, headers.records(), types)
    report = describe_schema(lakehouse.bronze.read(RAW_CATALOG))
    lakehouse.audit.replace(
        RAW_CATALOG_REPORT, report, f"The columns of {RAW_CATALOG}."
    )
    return headers


def standardize_catalog(lakehouse: Lakehouse, path: str) -> None:
    """Snapshot a catalog export, then publish its 26 standard fields as ``column_metadata``.

    Raises ``MissingFieldError`` if a file is missing a standard field. In that case the published
    table is unchanged and the snapshot is retained for inspection.
    """
    snapshot_catalog(lakehouse, path).require(STANDARD_FIELDS)
    standardized_df = standardize_metadata(lakehouse.bronze.read(RAW_CATALOG))
    lakehouse.bronze.replace(
        STANDARD_CATALOG, standardized_df, "The catalog in the standard schema."
    )
