"""Acceptance checks on the stored silver and gold tables.

Checks run against the stored tables, so they detect corruption introduced after a refresh. A failed
check produces a report row instead of raising an exception. Previews are written to tables in the
audit schema to keep customer data out of the logs. A report scans each table once, regardless of
how many checks use that table.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import explode_rows, create_small_df, union_with_label, union_all
from assayer.functions import checks
from assayer.functions.sql_text import literal, quoted
from assayer.model import Entity
from assayer.operators import audits
from assayer.operators.catalog_reports import non_compliance_reasons
from assayer.operators.cleansing import LOADED_AT
from assayer.operators.rules import DQ_PASSED
from assayer.plans import gold
from assayer.session import run_concurrently
from assayer.sources.layers import Lakehouse, Layer
from assayer.standards.catalog import SILVER_CATALOG
from assayer.standards.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENT_METHODS,
    PAYMENTS,
    QUARANTINED_ENTITIES,
)

logger = logging.getLogger(__name__)

CUSTOMER_PREVIEW_COLUMNS = (
    "customer_id",
    "first_name",
    "email",
    "status",
    DQ_PASSED,
    LOADED_AT,
)
CLASSIFICATION_COLUMNS = ("column_name", "table_name", "data_classification")
UNCLASSIFIED = "security_classification IS NULL"

COUNTED_TABLES = (
    gold.COMPLIANT,
    gold.NON_COMPLIANT,
    gold.SENSITIVE,
    gold.CLASSIFIED,
    gold.PII,
)
_LABEL_COLUMNS = {
    gold.CLASSIFIED.name: "data_classification",
    gold.PII.name: "security_classification",
    gold.BUSINESS_GLOSSARY.name: "business_definition",
    gold.OWNERSHIP_REGISTRY.name: "data_owner",
    gold.ENRICHED.name: "metadata_priority",
    gold.TAGS.name: "metadata_tag",
}
_PREVIEWED_TABLES = (
    gold.COMPLIANT,
    gold.PII,
    gold.BUSINESS_GLOSSARY,
    gold.OWNERSHIP_REGISTRY,
    gold.ENRICHED,
    gold.TAGS,
    gold.QUALITY_METRICS,
)


def validate_silver(lakehouse: Lakehouse) -> DataFrame:
    """Write the silver previews and table list, and return the validation report.

    The report has the columns ``check_name``, ``table_name``, ``observed``, ``compared`` and
    ``status``. Checks with a null status are informational, since warn rules do not drop rows. A
    check whose table or column is missing has the status ``UNREADABLE!``.
    """
    silver = lakehouse.silver

    def preview_customers() -> DataFrame:
        return audits.preview(
            silver.read(CUSTOMERS.silver_table), 10, CUSTOMER_PREVIEW_COLUMNS
        )

    def preview_non_compliance() -> DataFrame:
        return audits.preview(non_compliance_reasons(silver.read(SILVER_CATALOG)), 20)

    tables_df = create_small_df(
        lakehouse.spark, [(name,) for name in silver.tables()], "table_name string"
    )
    previews = {
        "silver_customers": _build_if_readable(preview_customers),
        "non_compliance": _build_if_readable(preview_non_compliance),
    }
    readable_previews = {name: df for name, df in previews.items() if df is not None}
    _write_previews_and_listings(lakehouse, readable_previews, silver_tables=tables_df)

    metrics_by_table = defaultdict(list)
    for metric in _silver_check_metrics():
        metrics_by_table[metric.layer, metric.table].append(metric)
    jobs = (
        partial(_compute_metrics, lakehouse.data_layers[layer], table, metrics)
        for (layer, table), metrics in metrics_by_table.items()
    )
    status_expr = """CASE WHEN unreadable THEN 'UNREADABLE!' WHEN complaint IS NULL THEN NULL
                     WHEN observed = compared THEN 'OK' ELSE complaint END AS status"""
    sides = ("observed", "compared")
    return (
        union_all(run_concurrently(lakehouse.spark, jobs))
        .groupBy("check_name", "table_name", "complaint")
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE side = '{side}') AS {side}")
                for side in sides
            ),
            F.expr("bool_or(value IS NULL) AS unreadable"),
        )
        .selectExpr("check_name", "table_name", *sides, status_expr)
    )


def validate_gold(lakehouse: Lakehouse) -> DataFrame:
    """Write the gold previews and the classification listing, and return counts and distributions.

    The report has the columns ``table_name``, ``measure``, ``label`` and ``record_count``.
    """
    read_table = cache(lakehouse.gold.read)
    previews = {
        table.name: audits.preview(read_table(table.name))
        for table in _PREVIEWED_TABLES
    }
    listing_df = read_table(gold.CLASSIFIED.name).select(*CLASSIFICATION_COLUMNS)
    _write_previews_and_listings(lakehouse, previews, classification_listing=listing_df)

    # Each table's measures count either the rows matching a condition or the rows per label.
    filters = {table.name: {"rows": "true"} for table in COUNTED_TABLES}
    filters[gold.PII.name]["pii_missing_security_classification"] = UNCLASSIFIED

    def explode_measures(table: str) -> DataFrame:
        measures = [
            (name, "NULL", condition)
            for name, condition in filters.get(table, {}).items()
        ]
        if column := _LABEL_COLUMNS.get(table):
            measures.append((column, column, "true"))
        measure_rows = explode_rows(
            {
                "measure": literal(name),
                "label": f"string({label})",
                "n": f"int({condition})",
            }
            for name, label, condition in measures
        )
        return read_table(table).select(F.lit(table).alias("table_name"), measure_rows)

    zero_counts = [
        (table, measure, None, 0) for table in filters for measure in filters[table]
    ]
    schema = "table_name string, measure string, label string, n int"
    measure_dfs = map(explode_measures, filters | _LABEL_COLUMNS)
    return (
        union_all([create_small_df(lakehouse.spark, zero_counts, schema), *measure_dfs])
        .groupBy("table_name", "measure", "label")
        .agg(F.sum("n").alias("record_count"))
    )


def audit_stored_keys(
    silver: Layer, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the duplicate or incorrectly quarantined keys in the stored tables, per ``entity``.

    The audit is read-only and returns no rows for freshly refreshed tables.
    """

    def audit_entity(entity: Entity) -> DataFrame:
        quarantine_df = (
            silver.read(entity.quarantine_table) if entity.warn_rules else None
        )
        return audits.key_findings(
            silver.read(entity.silver_table), entity.key, quarantine_df
        )

    return union_with_label(
        "entity", {entity.name: audit_entity(entity) for entity in entities}
    )


def find_duplicate_keys(layer: Layer, table: str, key: str) -> DataFrame:
    """Return ``(record_key, record_count)`` for each duplicate key in a stored table."""
    keys_df = layer.read(table).selectExpr(f"string({quoted(key)}) AS record_key")
    return audits.value_counts(keys_df, "record_key").filter("record_count > 1")


def quarantine_mismatches(
    layer: Layer, table: str, quarantine_table: str, key: str
) -> DataFrame:
    """Return ``(record_key, failed_rows, quarantine_rows)`` for keys where the counts differ."""
    findings_df = audits.key_findings(
        layer.read(table), key, layer.read(quarantine_table)
    )
    counts_df = findings_df.select("record_key", "failed_rows", "quarantine_rows")
    return counts_df.filter("failed_rows <> quarantine_rows")


class _CheckMetric(NamedTuple):
    """One ``side`` of a check: a count of either rows matching a condition or distinct keys."""

    check_name: str
    table_name: str
    complaint: str | None
    side: str
    table: str
    condition: str = "true"
    key: str | None = None
    layer: str = "silver"

    def reported(self, value_expr: str) -> dict[str, str]:
        labels = {
            name: f"string({literal(getattr(self, name))})" for name in self._fields[:4]
        }
        return {**labels, "value": f"bigint({value_expr})"}


def _silver_check_metrics() -> Iterator[_CheckMetric]:
    customers = CUSTOMERS.silver_table
    count_checks = {
        "untrimmed": (customers, audits.is_untrimmed(["first_name", "email"])),
        "null_keys": (customers, f"NOT ({checks.not_null(CUSTOMERS.key)})"),
        "row_count": (customers, "true"),
        "method_domain": (
            PAYMENTS.silver_table,
            f"NOT ({checks.one_of('payment_method', PAYMENT_METHODS)})",
        ),
        "unparseable_dates": (
            ORDERS.silver_table,
            f"NOT ({checks.valid_date('order_date')})",
        ),
    }
    for name, (table, condition) in count_checks.items():
        yield _CheckMetric(name, table, None, "observed", table, condition)
    yield _CheckMetric(
        "row_count", customers, None, "compared", CUSTOMERS.bronze_table, layer="bronze"
    )

    for entity in ENTITIES:
        make_metric = partial(
            _CheckMetric, "unique_keys", entity.silver_table, "DUPLICATES!"
        )
        yield make_metric("observed", entity.silver_table)
        yield make_metric("compared", entity.silver_table, key=quoted(entity.key))

    for entity in QUARANTINED_ENTITIES:
        make_metric = partial(
            _CheckMetric, "quarantine_count", entity.quarantine_table, "MISMATCH!"
        )
        yield make_metric("observed", entity.quarantine_table)
        yield make_metric("compared", entity.silver_table, f"{DQ_PASSED} = 0")


def _compute_metrics(
    layer: Layer, table: str, figures: Sequence[_CheckMetric]
) -> DataFrame:
    """Compute each metric's ``value`` for one table, or null if the table or column is missing."""
    df = _build_if_readable(lambda: layer.read(table))

    def aggregate(metrics: Sequence[_CheckMetric]) -> DataFrame:
        value_exprs = {metric: "NULL" for metric in figures}
        totals_df = layer.spark.range(1)
        if metrics:
            per_key_df = df.groupBy(
                *(metric.key for metric in metrics if metric.key)
            ).agg(
                *(
                    F.expr(f"count_if({m.condition}) AS n_{i}")
                    for i, m in enumerate(metrics)
                )
            )
            aggs = (
                "count(*)" if m.key else f"nvl(sum(n_{i}), 0)"
                for i, m in enumerate(metrics)
            )
            totals_df = per_key_df.selectExpr(f"array({', '.join(aggs)}) AS totals")
            value_exprs |= {metric: f"totals[{i}]" for i, metric in enumerate(metrics)}
        return totals_df.select(
            explode_rows(metric.reported(expr) for metric, expr in value_exprs.items())
        )

    if df is None:
        return aggregate([])
    return _build_if_readable(partial(aggregate, figures)) or aggregate(
        [
            metric
            for metric in figures
            if _build_if_readable(partial(aggregate, [metric]))
        ]
    )


def _build_if_readable(build: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return build()
    except AnalysisException as error:
        logger.warning("cannot validate: %s", error.getMessage())
        return None


def _write_previews_and_listings(
    lakehouse: Lakehouse, previews: Mapping[str, DataFrame], **listings: DataFrame
) -> None:
    write_table = partial(
        lakehouse.audit.replace, comment="Evidence from the last validation."
    )

    def write_preview(name: str, preview_df: DataFrame) -> None:
        # Collecting a few rows stops at the first file; a direct write would open every file.
        local_df = create_small_df(
            lakehouse.spark, preview_df.collect(), preview_df.schema.toDDL()
        )
        write_table(f"preview_{name}", local_df)

    run_concurrently(
        lakehouse.spark,
        [
            *(partial(write_preview, *item) for item in previews.items()),
            *(partial(write_table, *item) for item in listings.items()),
        ],
    )
