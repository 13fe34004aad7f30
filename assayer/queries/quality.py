"""Data quality reports for the business entities: rule results, dropped records and key audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayer.frames import union_with_label
from assayer.functions.sql_text import literal
from assayer.model import Entity, Rule
from assayer.operators import versions, violations
from assayer.operators.audits import key_uniqueness
from assayer.operators.cleansing import cleanse, get_latest_versions, prune_columns
from assayer.operators.rules import rule_metrics
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot, clock
from assayer.standards.entities import (
    CODED_COLUMNS,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    QUARANTINED_ENTITIES,
)

PROPOSED_ORDER_RULES = {
    "total_matches_price": "abs(quantity * unit_price - total_amount) < 0.005",
    "product_id_not_null": "product_id IS NOT NULL",
}
EARLIER_RUN = datetime(2024, 7, 1)


def entity_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass and fail each entity rule, before drop rules are applied."""
    snapshot = Snapshot(spark, data_dir)

    def compute_metrics(entity: Entity) -> DataFrame:
        pruned_df = prune_columns(snapshot.bronze(entity), entity)
        return rule_metrics(get_latest_versions(pruned_df, entity), entity.rules)

    return snapshot.per_entity(ENTITIES, compute_metrics)


ENTITY_RULE_METRICS_SQL = sql.union_all(
    f"SELECT '{e.name}' AS entity, * FROM ({sql.rule_counts(e.latest(), severity, failures)})"
    for e in sql.ENTITIES
    for severity, failures in [
        ("drop", {f"{name}_not_null": f"{name} IS NULL" for name in e.required}),
        ("warn", e.failures),
    ]
    if failures
)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined record and failed rule."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_entity(
        QUARANTINED_ENTITIES,
        lambda e: violations.rule_violations(snapshot.slim_silver(e), e),
    )


RULE_VIOLATIONS_SQL = sql.union_all(
    f"""SELECT '{e.name}' AS entity, {e.key} AS record_key, unnest({e.failed_rules}) AS rule
        FROM ({e.silver()})"""
    for e in sql.QUARANTINED
)


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 quarantined records per rule for manual review, uniformly and reproducibly."""
    return violations.review_sample(rule_violations(spark, data_dir))


def domain_violation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside the allowed lists so the sources or lists can be corrected."""
    snapshot = Snapshot(spark, data_dir)
    invalid_values = {
        e.silver_table: violations.domain_violation_values(
            snapshot.slim_silver(e), allowed
        )
        for e, allowed in CODED_COLUMNS
    }
    return union_with_label("table_name", invalid_values)


DOMAIN_VIOLATION_VALUES_SQL = sql.union_all(
    f"""SELECT 'silver_{e.name}' AS table_name, '{column}' AS column_name,
            lower({column}) AS bad_value, count(*) AS record_count
        FROM ({e.silver()}) WHERE {e.failures[f"{column}_allowed"]} GROUP BY bad_value"""
    for e in sql.ENTITIES
    for column in e.columns
    if f"{column}_allowed" in e.failures
)


def unparseable_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable bronze dates by pattern to show which formats the sources send."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.stacked(
        "table_name",
        {entity.bronze_table: entity for entity in ENTITIES if entity.date_column},
        lambda e: violations.unparseable_date_shapes(snapshot.bronze(e), e.date_column),
    )


UNPARSEABLE_DATE_SHAPES_SQL = sql.union_all(
    f"""SELECT 'bronze_{e.name}' AS table_name,
            regexp_replace(regexp_replace({e.date_column}, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g')
                AS shape,
            count(*) AS record_count, min({e.date_column}) AS example
        FROM ({e.trimmed()}) WHERE {e.failures[f"{e.date_column}_valid_type"]} GROUP BY shape"""
    for e in sql.QUARANTINED
)


def proposed_rule_impact(
    spark: SparkSession, data_dir: str, **conditions: str
) -> DataFrame:
    """Return silver orders that would fail the proposed rules, passed as ``name=sql_condition``."""
    rules = [
        Rule(*proposal) for proposal in (conditions or PROPOSED_ORDER_RULES).items()
    ]
    orders_df = Snapshot(spark, data_dir).silver(ORDERS)
    return violations.proposed_rule_impact(orders_df, ORDERS.key, rules)


PROPOSED_RULE_IMPACT_SQL = f"""
    SELECT order_id,
        concat_ws(', ',
            if(abs(quantity * unit_price - total_amount) < 0.005, NULL, 'total_matches_price'),
            if(product_id IS NULL, 'product_id_not_null', NULL)) AS failed_rules,
        _dq_passed AS newly_quarantined
    FROM ({sql.ORDERS.silver()}) WHERE failed_rules <> ''
"""


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's failure rate by arrival day, flagging days at or above 10%."""
    snapshot = Snapshot(spark, data_dir)
    silver_dfs = {
        entity.name: snapshot.silver(entity) for entity in QUARANTINED_ENTITIES
    }
    return violations.daily_quality_trend(silver_dfs)


DAILY_QUALITY_TREND_SQL = sql.union_all(
    f"""SELECT '{e.name}' AS entity, *, failed_count / record_count AS failure_rate,
            sum(failed_count) OVER week / sum(record_count) OVER week AS rate_7d,
            if(10 * failed_count >= record_count, 1, 0) AS breach
        FROM (
            SELECT received_at::DATE AS arrival_day, count(*) AS record_count,
                count(*) FILTER (_dq_passed = 0) AS failed_count
            FROM ({e.silver()}) GROUP BY 1)
        WINDOW week AS (ORDER BY arrival_day RANGE INTERVAL 6 DAYS PRECEDING)"""
    for e in sql.QUARANTINED
)


def bronze_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in each bronze table's key (its first column)."""
    return Snapshot(spark, data_dir).per_bronze_table(
        lambda df: key_uniqueness(df, df.columns[0])
    )


BRONZE_KEY_AUDIT_SQL = sql.union_all(
    f"""SELECT 'bronze_{name}' AS table_name, count(*) AS record_count,
            count(DISTINCT [id]) AS distinct_keys, count(*) - count(id) AS null_keys,
            count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
            coalesce(max(copies), 0) AS max_rows_per_key,
            if(record_count = distinct_keys, 'OK', 'DUPLICATES!') AS status
        FROM (
            SELECT {key} AS id, count({key}) OVER (PARTITION BY {key}) AS copies
            FROM bronze_{name})"""
    for name, key in [
        *((e.name, e.key) for e in sql.ENTITIES),
        ("metadata", "column_id"),
    ]
)


def layer_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per entity by outcome: null key, superseded, dropped, silver, quarantine."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_entity(
        ENTITIES, lambda e: versions.attrition(snapshot.bronze(e), e)
    )


LAYER_ATTRITION_SQL = sql.union_all(
    f"""SELECT '{e.name}' AS entity, (SELECT count(*) FROM bronze_{e.name}) AS bronze_rows,
            (SELECT count(*) - count({e.key}) FROM bronze_{e.name}) AS null_key_rows,
            (SELECT count({e.key}) FROM bronze_{e.name}) - count(*) AS superseded_rows,
            count(*) FILTER (NOT ({e.usable})) AS dropped_rows,
            count(*) FILTER ({e.usable}) AS silver_rows,
            count(*) FILTER ({e.usable} AND _dq_passed = 0) AS quarantine_rows
        FROM (SELECT *, {e.verdict} FROM ({e.latest()}) WHERE {e.key} IS NOT NULL)"""
    for e in sql.ENTITIES
)


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records absent from both silver and quarantine, with their usable version counts."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_entity(
        ENTITIES, lambda e: versions.dropped_records(snapshot.bronze(e), e)
    )


DROPPED_RECORDS_SQL = sql.union_all(
    f"""SELECT '{e.name}' AS entity, {e.key}::VARCHAR AS record_key,
            if({e.key} IS NULL, '{e.key}', '{e.required[-1]}') || '_not_null' AS rule,
            count(*) AS bronze_rows, count(*) FILTER ({e.usable}) AS usable_rows
        FROM ({e.trimmed()}) ANTI JOIN ({e.silver()}) USING ({e.key}) GROUP BY {e.key}"""
    for e in sql.ENTITIES
)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys with conflicting values per bronze column, overall and on their latest date."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.stacked(
        "table_name",
        {entity.bronze_table: entity for entity in ENTITIES},
        lambda entity: versions.duplicate_conflicts(snapshot.bronze(entity), entity),
    )


DUPLICATE_CONFLICTS_SQL = sql.union_all(
    f"""SELECT 'bronze_{e.name}' AS table_name, '{column}' AS column_name,
            count(*) FILTER (versions > 1) AS repeated_keys,
            count(*) FILTER (overall > 1) AS conflicting_keys,
            count(*) FILTER (on_last_day > 1) AS tied_keys
        FROM (
            SELECT count(*) AS versions, count(DISTINCT [{column}]) AS overall,
                count(DISTINCT [{column}]) FILTER (recency = 1) AS on_last_day
            FROM (
                SELECT *, rank() OVER (PARTITION BY {e.key} ORDER BY {e.day} DESC NULLS LAST)
                    AS recency
                FROM ({e.trimmed()}) WHERE {e.key} IS NOT NULL)
            GROUP BY {e.key})""" for e in sql.ENTITIES for column in e.columns[1:-1]
)


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish SCD Type 2 customer history, including the versions that cleansing discards."""
    snapshot = Snapshot(spark, data_dir)
    history_df = versions.version_history(snapshot.bronze(CUSTOMERS), CUSTOMERS)
    history_df = history_df.drop("created_date", "last_name", "phone", "received_at")
    silver = snapshot.lakehouse().silver
    table = "customer_version_history"
    silver.replace(
        table,
        history_df,
        "One row per customer and day of change, valid until the next.",
    )
    return silver.read(table)


CUSTOMER_VERSION_HISTORY_SQL = f"""
    SELECT customer_id, (row_number() OVER timeline)::INT AS version_no, valid_from,
        lead(valid_from) OVER timeline AS valid_to, first_name, email, country, status,
        {sql.CUSTOMERS.verdict}
    FROM (
        SELECT *, {sql.CUSTOMERS.day} AS valid_from
        FROM ({sql.CUSTOMERS.trimmed()}) WHERE customer_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, valid_from ORDER BY {sql.CUSTOMERS.tie_rule}))
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""


def quarantine_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that entered or left quarantine since ``EARLIER_RUN``."""
    snapshot = Snapshot(spark, data_dir)

    def find_transitions(entity: Entity) -> DataFrame:
        prior_bronze_df = snapshot.bronze(entity).filter(
            f"received_at < {literal(EARLIER_RUN)}"
        )
        prior_df = cleanse(prune_columns(prior_bronze_df, entity), entity, clock(spark))
        return versions.quarantine_movements(
            prior_df, snapshot.slim_silver(entity), entity.key
        )

    return snapshot.per_entity(QUARANTINED_ENTITIES, find_transitions)


_STATE = "coalesce(['quarantined', 'passed'][{}._dq_passed + 1], 'absent')"
QUARANTINE_MOVEMENTS_SQL = sql.union_all(
    f"""SELECT '{e.name}' AS entity, {e.key} AS record_key,
            {_STATE.format("old")} AS state_before, {_STATE.format("new")} AS state_after
        FROM ({e.silver(f"(FROM bronze_{e.name} WHERE received_at < '2024-07-01')")}) AS old
        FULL JOIN ({e.silver()}) AS new USING ({e.key})
        WHERE (state_before = 'quarantined') <> (state_after = 'quarantined')"""
    for e in sql.QUARANTINED
)
