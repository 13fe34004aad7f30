"""Promote tables from a working schema to the bronze, silver and gold schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.plans import gold
from assayer.plans.inventory import inventory
from assayer.session import run_concurrently
from assayer.sources.layers import Lakehouse, Layer
from assayer.standards.catalog import BRONZE_CATALOG, SILVER_CATALOG
from assayer.standards.entities import ENTITIES, QUARANTINED_ENTITIES

PROMOTED_TABLES_BY_LAYER = {
    "bronze": (*(entity.bronze_table for entity in ENTITIES), BRONZE_CATALOG),
    "silver": (
        *(entity.silver_table for entity in ENTITIES),
        SILVER_CATALOG,
        *(entity.quarantine_table for entity in QUARANTINED_ENTITIES),
    ),
    "gold": (gold.COMPLIANT.name, gold.NON_COMPLIANT.name),
}


def promote(
    source: Layer,
    lakehouse: Lakehouse,
    tables_by_layer: Mapping[str, Sequence[str]] = PROMOTED_TABLES_BY_LAYER,
    refresh: bool = False,
) -> DataFrame:
    """Copy each source table, with its comment and properties, to its target layer.

    Existing targets are skipped unless ``refresh`` is set. A copy is registered in the catalog
    only once complete, so rerunning after an interruption copies only the missing tables.
    Returns every table in the three layers with its size and ``action`` (created or kept).
    """
    layers = lakehouse.data_layers
    tables_to_copy = [
        (layer, table)
        for layer in tables_by_layer
        for table in tables_by_layer[layer]
        if refresh or not layers[layer].has(table)
    ]

    def copy_table(layer: str, table: str) -> None:
        layers[layer].replace(table, source.read(table), *source.annotations(table))

    run_concurrently(
        lakehouse.spark, (partial(copy_table, *target) for target in tables_to_copy)
    )

    was_copied = F.concat_ws(".", "layer", "table_name").isin(
        *map(".".join, tables_to_copy)
    )
    return inventory(layers).select(
        "layer",
        "table_name",
        F.when(was_copied, "created").otherwise("kept").alias("action"),
        "record_count",
        "column_count",
    )
