"""Data stewardship jobs on the stored silver layer: quarantine release and catalog harvesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.plans.harvest import harvest_catalog
from assayer.plans.release import release_quarantine
from assayer.plans.silver import refresh_silver
from assayer.queries import dialect as sql
from assayer.queries import gold
from assayer.queries.snapshot import Snapshot, clock
from assayer.standards.corrections import CORRECTIONS
from assayer.standards.entities import ENTITIES, QUARANTINED_ENTITIES


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the approved corrections to the quarantined records, and release those that pass."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(
        *(e.bronze_table for e in QUARANTINED_ENTITIES)
    )
    refresh_silver(lakehouse, clock(spark), QUARANTINED_ENTITIES, catalog=False)
    return release_quarantine(lakehouse, CORRECTIONS, clock(spark))


_SPELLING_CORRECTIONS = {
    "status": "WHEN 'actve' THEN 'active'",
    "order_status": """WHEN 'canceled' THEN 'cancelled' WHEN 'shiped' THEN 'shipped'
        WHEN 'shp' THEN 'shipped' WHEN 'dlv' THEN 'delivered'""",
    "payment_method": "WHEN 'credit card' THEN 'credit_card'",
    "payment_status": "WHEN 'success' THEN 'successful'",
}


def _release_sql(entity: sql.EntitySql) -> str:
    date = entity.date_column
    iso_date = f"{date}[7:10] || '-' || {date}[4:5] || '-' || {date}[1:2]"
    is_valid = rf"regexp_full_match({date}, '\d\d/\d\d/\d{{4}}') AND {sql.day(iso_date)} IS NOT NULL"
    fixes = {
        c: f"CASE lower({c}) {cases} ELSE {c} END"
        for c, cases in _SPELLING_CORRECTIONS.items()
    }
    fixes[date] = f"if({is_valid}, {iso_date}, {date})"
    entity_fixes = [(name, fixes[name]) for name in entity.columns if name in fixes]
    changes = ", ".join(
        f"if({fix} <> {name}, '{name}=' || {fix}, NULL)" for name, fix in entity_fixes
    )
    return f"""
        SELECT '{entity.name}' AS entity, {entity.key} AS record_key, changes,
            coalesce(array_to_string({entity.failed_rules}, ', '), '') AS failed_rules,
            if(failed_rules = '', 1, 0) AS released
        FROM (
            SELECT * REPLACE ({", ".join(f"{fix} AS {name}" for name, fix in entity_fixes)}),
                concat_ws(', ', {changes}) AS changes
            FROM ({entity.silver()}) WHERE _dq_passed = 0)
    """


QUARANTINE_RELEASE_SQL = sql.union_all(map(_release_sql, sql.QUARANTINED))


def catalog_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the columns of the silver entities, with measured invalid counts and their labels."""
    lakehouse = Snapshot(spark, data_dir).lakehouse(*(e.bronze_table for e in ENTITIES))
    refresh_silver(lakehouse, clock(spark), catalog=False, quarantines=False)
    return harvest_catalog(lakehouse, clock(spark))


def _columns_sql(entity: sql.EntitySql) -> str:
    def profile_sql(name: str) -> str:
        prefix = "stock_qty" if name == "stock_quantity" else name
        fail_exprs = (
            f"({expr})"
            for rule, expr in entity.failures.items()
            if rule.startswith(prefix)
        )
        return f"""
            SELECT 'silver_{entity.name}' AS table_name, '{name}' AS column_name,
                CASE typeof(max({name})) WHEN 'VARCHAR' THEN 'string'
                    WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                    ELSE lower(typeof(max({name}))) END AS data_type,
                count(*) AS total_record_count,
                count(*) FILTER ({" OR ".join(fail_exprs) or "false"}) AS invalid_record_count
            FROM silver
        """

    return f"WITH silver AS ({entity.silver()}) {sql.union_all(map(profile_sql, entity.columns))}"


def _with_labels_sql(query: str) -> str:
    for table in (
        "classified_metadata",
        "business_glossary",
        "data_ownership_registry",
    ):
        query = gold.statements(query)[f"gold_{table}"]
    return query


CATALOG_HARVEST_SQL = _with_labels_sql(f"""
    SELECT *, invalid_record_count / nullif(total_record_count, 0) AS dq_invalid_rate,
        if(dq_invalid_rate < 0.1, 1, 0) AS flag_dq_pass
    FROM ({sql.union_all(map(_columns_sql, sql.ENTITIES))})
""")
