"""Streaming quality and compliance metrics, with state aggregated per day or per system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.model import Entity
from assayer.operators import governance
from assayer.operators.cleansing import trim_strings
from assayer.operators.compliance import with_compliance_columns
from assayer.operators.rules import rule_metrics
from assayer.sources.layers import Lakehouse
from assayer.standards.entities import FAILURE_RATE_LIMIT
from assayer.streaming.runner import AVAILABLE_NOW, Trigger, start_summary_query

COMPLIANCE_SUMMARY = "catalog_compliance"


def compute_daily_rule_alerts(
    bronze: DataFrame, entity: Entity, limit: float = FAILURE_RATE_LIMIT
) -> DataFrame:
    """Count rows and failures per arrival day and warn rule, flagging rates at or above ``limit``.

    All rows are counted, including duplicates. Accepts a batch or streaming DataFrame.
    """
    day_start = F.expr("cast(date(received_at) AS timestamp_ntz)")
    windowed_df = trim_strings(bronze).withColumn("window_start", day_start)
    return rule_metrics(windowed_df, entity.warn_rules, by=["window_start"]).select(
        "window_start",
        "rule",
        F.expr("passed + failed AS record_count"),
        F.expr("failed AS failed_count"),
        (F.expr("failed / (passed + failed)") >= limit).cast("int").alias("alert"),
    )


def summarize_compliance(catalog_df: DataFrame) -> DataFrame:
    """Return row count and mean quality score by system, status and priority (batch or stream)."""
    compliance_df = with_compliance_columns(trim_strings(catalog_df))
    return (
        governance.score(governance.enrich(compliance_df))
        .groupBy("system_id", "governance_status", "metadata_priority")
        .agg(
            F.count("*").alias("record_count"),
            F.avg("quality_score").alias("avg_quality_score"),
        )
    )


def start_quality_alerts(
    bronze: DataFrame,
    lakehouse: Lakehouse,
    entity: Entity,
    limit: float = FAILURE_RATE_LIMIT,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream ``compute_daily_rule_alerts`` results to the audit table ``<entity>_quality_alerts``."""
    alerts_df = compute_daily_rule_alerts(bronze, entity, limit)
    comment = f"Failures of arriving {entity.name} per day and rule."
    return start_summary_query(
        alerts_df, lakehouse, f"{entity.name}_quality_alerts", comment, trigger
    )


def start_compliance_summary(
    catalog_df: DataFrame, lakehouse: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream ``summarize_compliance`` results to the audit table ``catalog_compliance``."""
    comment = "Catalog rows and their mean score per system, status and priority."
    summary_df = summarize_compliance(catalog_df)
    return start_summary_query(
        summary_df, lakehouse, COMPLIANCE_SUMMARY, comment, trigger
    )
