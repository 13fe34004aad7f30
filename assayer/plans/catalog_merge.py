"""Incrementally merge a new extract into the silver catalog and the gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.model import DerivedTable
from assayer.operators.compliance import assess_metadata
from assayer.operators.differences import changed_keys
from assayer.operators.skew import salted_join
from assayer.plans.gold import GOLD_TABLES
from assayer.plans.silver import CATALOG_COMMENT, SILVER_PROPERTIES
from assayer.sources.layers import Lakehouse
from assayer.sources.scratch import ScratchDirectory
from assayer.sources.segments import SEGMENT_COLUMN
from assayer.sources.table_group import (
    DELETE_FLAG_COLUMN,
    TableGroup,
    build_insert_changes,
)
from assayer.standards.catalog import SILVER_CATALOG

# Catalog rows are wide, and each is stored in up to ten tables.
CATALOG_SEGMENT_ROWS = 100_000


def merge_catalog(
    lakehouse: Lakehouse,
    extract: DataFrame,
    loaded_at: datetime,
    segment_rows: int = CATALOG_SEGMENT_ROWS,
    gold_tables: Sequence[DerivedTable] = GOLD_TABLES,
) -> bool:
    """Merge a full extract, using ``loaded_at`` as its batch ID. Return False if already merged.

    Rows of an unchanged ``column_id`` are preserved, so ``_silver_loaded_at`` records when a column
    last changed. Rows of changed IDs are replaced in silver and in every gold table. Rows with a
    null ID form one group. The first call creates the tables or adopts existing ones.

    Changes are detected by comparing row hashes with silver. A changed column rewrites only its
    own segment, and only in the tables that contain it before or after the merge.
    """
    incoming_df = assess_metadata(extract, loaded_at)
    silver = DerivedTable(
        SILVER_CATALOG, CATALOG_COMMENT, lambda df: df, SILVER_PROPERTIES
    )
    tables = TableGroup(
        lakehouse.audit,
        incoming_df.schema,
        "column_id",
        holders=[(lakehouse.silver, silver)],
        others=[(lakehouse.gold, table) for table in gold_tables],
        segment_rows=segment_rows,
    )

    def plan_changes(scratch: ScratchDirectory) -> DataFrame:
        if tables.is_empty():
            return build_insert_changes(incoming_df)
        diff_df = changed_keys(
            tables.stored(), incoming_df, "column_id", extract.columns, SEGMENT_COLUMN
        )
        changed_ids = scratch.keep(diff_df)
        # Wrap the ID in a struct to make the join and salting null-safe.
        join_key = F.struct("column_id").alias("_group")
        inserts_df = salted_join(
            incoming_df.select("*", join_key),
            changed_ids.select(join_key, SEGMENT_COLUMN),
            "_group",
        )
        deletes_df = tables.stored_under(changed_ids).withColumn(
            DELETE_FLAG_COLUMN, F.lit(True)
        )
        return deletes_df.unionByName(
            inserts_df.drop("_group").withColumn(DELETE_FLAG_COLUMN, F.lit(False))
        )

    return tables.apply(loaded_at.isoformat(), plan_changes)
