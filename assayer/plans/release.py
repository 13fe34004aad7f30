"""Release quarantined records that pass every rule after correction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from assayer.frames import union_with_label
from assayer.model import Entity, RunClock
from assayer.operators.corrections import (
    Corrections,
    correct_failing_rows,
    correction_outcomes,
)
from assayer.plans.refresh import exclusive_refresh
from assayer.plans.silver import quarantine_table, silver_table
from assayer.session import run_concurrently
from assayer.sources.layers import Lakehouse
from assayer.standards.entities import QUARANTINED_ENTITIES

RELEASES_TABLE = "quarantine_releases"


def release_quarantine(
    lakehouse: Lakehouse,
    corrections: Corrections,
    clock: RunClock | None = None,
    entities: Sequence[Entity] = QUARANTINED_ENTITIES,
) -> DataFrame:
    """Correct the failing rows in silver, and leave in quarantine only those that still fail.

    Returns ``(entity, record_key, changes, failed_rules, released)`` for every record that was in
    quarantine, and writes that report to the audit table ``quarantine_releases``. Bronze, passing
    rows and load timestamps are unchanged. Corrections are idempotent, so an interrupted run is
    safe to retry. A refresh rebuilds silver from bronze, so run this after every refresh.
    """
    clock, silver = clock or RunClock.now(), lakehouse.silver
    run_entities = [entity.as_of(clock.run_date) for entity in entities]

    def get_outcomes(entity: Entity) -> DataFrame:
        return correction_outcomes(
            silver.read(entity.quarantine_table), entity, corrections
        )

    def release_records(entity: Entity) -> None:
        table = silver_table(entity, clock)
        corrected_df = correct_failing_rows(
            silver.read(table.name), entity, corrections
        )
        silver.replace(table.name, corrected_df, table.comment, table.properties)
        silver.publish(quarantine_table(entity), silver.read(table.name))

    with exclusive_refresh(lakehouse):
        report_df = union_with_label(
            "entity", {entity.name: get_outcomes(entity) for entity in run_entities}
        )
        lakehouse.audit.replace(
            RELEASES_TABLE, report_df, "What the last release did to each record."
        )
        run_concurrently(
            lakehouse.spark,
            (partial(release_records, entity) for entity in run_entities),
        )
    return lakehouse.audit.read(RELEASES_TABLE)
