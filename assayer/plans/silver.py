"""Rebuild the silver layer: cleansed entities, quarantine tables and the assessed catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from assayer.frames import create_small_df
from assayer.model import DerivedTable, Entity, RunClock
from assayer.operators.cleansing import apply_rules, get_latest_versions, quarantine
from assayer.operators.compliance import assess_metadata
from assayer.operators.rules import RULE_COUNT_SCHEMA, RuleCount, RuleMetricsCollector
from assayer.session import run_concurrently
from assayer.sources.layers import Lakehouse
from assayer.standards.catalog import BRONZE_CATALOG, CATALOG_RULES, SILVER_CATALOG
from assayer.standards.entities import ENTITIES

SILVER_PROPERTIES = {"layer": "silver"}
CATALOG_COMMENT = "Every catalog row, with its compliance flags and missing elements."

RULE_METRICS = "rule_metrics"
_RULE_METRICS_SCHEMA = (
    f"{RULE_COUNT_SCHEMA}, loaded_at timestamp_ntz, table_name string"
)


def silver_table(entity: Entity, clock: RunClock) -> DerivedTable:
    """Define an entity's silver table, derived from the latest version of each record."""
    return DerivedTable(
        entity.silver_table,
        f"The latest version of each of the {entity.name}, flagged by the quality rules.",
        partial(apply_rules, entity=entity, clock=clock),
        SILVER_PROPERTIES,
    )


def quarantine_table(entity: Entity) -> DerivedTable:
    """Define an entity's quarantine table, derived from its silver table."""
    comment = f"Copies of the rows of {entity.silver_table} that fail a quality rule."
    return DerivedTable(entity.quarantine_table, comment, quarantine, SILVER_PROPERTIES)


def refresh_silver(
    lakehouse: Lakehouse,
    clock: RunClock | None = None,
    entities: Sequence[Entity] = ENTITIES,
    catalog: bool = True,
    quarantines: bool = True,
) -> None:
    """Rebuild the silver tables from bronze with a single load timestamp.

    Each bronze table is read once. Rule metrics are collected in the same pass, after deduplication
    and before any rows are dropped, and written to the audit table ``rule_metrics``.
    """
    clock = clock or RunClock.now()
    jobs = {
        entity.silver_table: partial(
            _refresh_entity, lakehouse, entity, clock, quarantines
        )
        for entity in entities
    }
    if catalog:
        jobs[SILVER_CATALOG] = partial(_refresh_catalog, lakehouse, clock)
    rule_counts = run_concurrently(lakehouse.spark, jobs.values())
    _record_rule_counts(lakehouse, dict(zip(jobs, rule_counts)), clock)


def _refresh_entity(
    lakehouse: Lakehouse, entity: Entity, clock: RunClock, with_quarantine: bool
) -> list[RuleCount]:
    table = silver_table(entity, clock)
    collector = RuleMetricsCollector(entity.as_of(clock.run_date).rules)
    cleansed_df = collector.watch(
        get_latest_versions(lakehouse.bronze.read(entity.bronze_table), entity),
        then=lambda latest_df, rules: apply_rules(
            latest_df, replace(entity, rules=rules), clock
        ),
    )
    lakehouse.silver.replace(table.name, cleansed_df, table.comment, table.properties)
    if with_quarantine and entity.warn_rules:
        silver_df = lakehouse.silver.read(entity.silver_table)
        lakehouse.silver.publish(quarantine_table(entity), silver_df)
    return collector.counts()


def _refresh_catalog(lakehouse: Lakehouse, clock: RunClock) -> list[RuleCount]:
    collector = RuleMetricsCollector(CATALOG_RULES)
    df = collector.watch(
        assess_metadata(lakehouse.bronze.read(BRONZE_CATALOG), clock.loaded_at)
    )
    lakehouse.silver.replace(SILVER_CATALOG, df, CATALOG_COMMENT, SILVER_PROPERTIES)
    return collector.counts()


def _record_rule_counts(
    lakehouse: Lakehouse, counts: Mapping[str, Sequence[RuleCount]], clock: RunClock
) -> None:
    """Overwrite the ``rule_metrics`` partitions of the refreshed tables, preserving the others."""
    rows = [
        (*count, clock.loaded_at, table) for table in counts for count in counts[table]
    ]
    metrics_df = create_small_df(lakehouse.spark, rows, _RULE_METRICS_SCHEMA)
    comment = "Passed and failed rows per rule, at each silver table's last refresh."
    lakehouse.audit.declare(
        RULE_METRICS, metrics_df.schema, comment, partition_by="table_name"
    )
    lakehouse.audit.replace_partitions(RULE_METRICS, metrics_df, "table_name")
