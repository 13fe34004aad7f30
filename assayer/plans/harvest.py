"""Harvest column metadata from the silver entity tables, computing invalid counts from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayer.frames import conform_to_schema, create_small_df, union_with_label
from assayer.model import Entity, RunClock
from assayer.operators import governance
from assayer.operators.audits import invalid_counts
from assayer.operators.cleansing import LOADED_AT
from assayer.operators.compliance import with_invalid_rate, with_threshold_flag
from assayer.operators.rules import DQ_PASSED
from assayer.sources.layers import Lakehouse
from assayer.standards.catalog import STANDARD_FIELDS
from assayer.standards.entities import ENTITIES

HARVESTED_CATALOG = "harvested_metadata"


def harvest_catalog(
    lakehouse: Lakehouse,
    clock: RunClock | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Profile every column of the silver entity tables, scanning each table once.

    Overwrites the audit table ``harvested_metadata`` using the 26 standard fields (null where
    unknown), so it can be passed to any job that accepts an extract. Returns the column profiles
    with ``data_type``, invalid rate, threshold flag, classification, definition and owner.
    """
    run_date = (clock or RunClock.now()).run_date

    def profile_entity(entity: Entity) -> DataFrame:
        df = lakehouse.silver.read(entity.silver_table).drop(DQ_PASSED, LOADED_AT)
        return invalid_counts(df, entity.as_of(run_date).warn_rules)

    profiles = union_with_label(
        "table_name",
        {entity.silver_table: profile_entity(entity) for entity in entities},
    )
    # There is only one row per column, and collecting them avoids scanning the tables twice.
    column_stats = create_small_df(
        lakehouse.spark, profiles.collect(), profiles.schema.toNullable().toDDL()
    )

    standard_schema = StructType.fromDDL(
        ", ".join(map(" ".join, STANDARD_FIELDS.items()))
    )
    extract = conform_to_schema(column_stats.drop("data_type"), standard_schema)
    lakehouse.audit.replace(
        HARVESTED_CATALOG, extract, "The columns of the silver entity tables."
    )
    return (
        column_stats.transform(with_invalid_rate)
        .transform(with_threshold_flag)
        .transform(governance.classify)
        .transform(governance.glossary)
        .transform(governance.assign_owner)
    )
