"""Queries that run individual acceptance checks.

Each check reads the stored silver or gold tables from the data directory so it can detect
corruption. Only missing tables are derived from bronze, and only as far as the check requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.frames import union_with_label, union_all
from assayer.model import DerivedTable, Entity
from assayer.operators import audits, governance
from assayer.operators.cleansing import quarantine
from assayer.plans import gold, validation
from assayer.queries import dialect as sql
from assayer.queries.jobs import (
    GOLD_STATEMENTS,
    GOLD_VALIDATION_SQL,
    SILVER_VALIDATION_SQL,
)
from assayer.queries.snapshot import Snapshot
from assayer.standards.catalog import SILVER_CATALOG
from assayer.standards.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENT_METHODS,
    PAYMENTS,
    QUARANTINED_ENTITIES,
)


def _load_silver(snapshot: Snapshot, entity: Entity) -> DataFrame:
    return snapshot.stored(entity.silver_table, lambda: snapshot.slim_silver(entity))


def _load_quarantine(snapshot: Snapshot, entity: Entity) -> DataFrame:
    return snapshot.stored(
        entity.quarantine_table, lambda: quarantine(_load_silver(snapshot, entity))
    )


def _check_sql(check_name: str, columns: str = "observed AS record_count") -> str:
    return f"SELECT {columns} FROM ({SILVER_VALIDATION_SQL}) WHERE check_name = '{check_name}'"


def audit_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with an untrimmed first name or email, before and after cleansing."""
    snapshot = Snapshot(spark, data_dir)
    layers = {
        "bronze": snapshot.bronze(CUSTOMERS),
        "silver": _load_silver(snapshot, CUSTOMERS),
    }
    columns = ["first_name", "email"]
    return union_with_label(
        "layer",
        {name: audits.untrimmed_count(layers[name], columns) for name in layers},
    )


def _customers_per_layer_sql(condition: str) -> str:
    return sql.union_all(
        f"SELECT '{layer}' AS layer, count(*) AS record_count FROM ({query}) WHERE {condition}"
        for layer, query in [
            ("bronze", "FROM bronze_customers"),
            ("silver", sql.CUSTOMERS.silver()),
        ]
    )


AUDIT_UNTRIMMED_SQL = _customers_per_layer_sql(
    "regexp_matches(first_name, '^ | $') OR regexp_matches(email, '^ | $')"
)


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with a null ID, before and after cleansing."""
    snapshot = Snapshot(spark, data_dir)
    layers = {
        "bronze": snapshot.bronze(CUSTOMERS),
        "silver": _load_silver(snapshot, CUSTOMERS),
    }
    return union_with_label(
        "layer",
        {name: audits.null_count(layers[name], CUSTOMERS.key) for name in layers},
    )


AUDIT_NULL_KEYS_SQL = _customers_per_layer_sql("customer_id IS NULL")


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct key counts for the five entities, before and after cleansing."""
    snapshot, reports = Snapshot(spark, data_dir), {}
    for entity in ENTITIES:
        silver_df = _load_silver(snapshot, entity.without_warn_rules())
        reports[entity.bronze_table] = audits.key_uniqueness(
            snapshot.bronze(entity), entity.key
        )
        reports[entity.silver_table] = audits.key_uniqueness(silver_df, entity.key)
    return union_with_label("table_name", reports).select(
        "table_name", "record_count", "distinct_keys", "status"
    )


AUDIT_UNIQUE_KEYS_SQL = sql.union_all(
    f"""SELECT '{layer}_{entity.name}' AS table_name, count(*) AS record_count,
            count(DISTINCT [{entity.key}]) AS distinct_keys,
            if(record_count = distinct_keys, 'OK', 'DUPLICATES!') AS status
        FROM ({query})"""
    for entity in sql.ENTITIES
    for layer, query in [
        ("bronze", f"FROM bronze_{entity.name}"),
        ("silver", entity.silver()),
    ]
)


def audit_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer rows in bronze and in silver."""
    snapshot = Snapshot(spark, data_dir)
    return audits.layer_counts(
        snapshot.bronze(CUSTOMERS), _load_silver(snapshot, CUSTOMERS)
    )


AUDIT_LAYER_COUNTS_SQL = _check_sql(
    "row_count", "compared AS bronze_rows, observed AS silver_rows"
)


def audit_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver payments whose method is not an allowed value."""
    payments_df = _load_silver(Snapshot(spark, data_dir), PAYMENTS)
    return audits.domain_violations(payments_df, "payment_method", PAYMENT_METHODS)


AUDIT_DOMAIN_SQL = _check_sql("method_domain")


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver orders with an unparseable date."""
    return audits.unparseable_dates(
        _load_silver(Snapshot(spark, data_dir), ORDERS), "order_date"
    )


AUDIT_DATES_SQL = _check_sql("unparseable_dates")


def audit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each quarantine table's row count with the failed rows in its silver table."""
    snapshot = Snapshot(spark, data_dir)
    return snapshot.per_entity(
        QUARANTINED_ENTITIES,
        lambda e: audits.reconcile_quarantine(
            _load_silver(snapshot, e), _load_quarantine(snapshot, e)
        ),
    )


AUDIT_QUARANTINE_SQL = _check_sql(
    "quarantine_count",
    "table_name[12:] AS entity, observed AS quarantine_rows, compared AS failed_rows, status",
)


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four quarantine tables."""
    snapshot = Snapshot(spark, data_dir)
    return audits.row_counts(
        {
            e.quarantine_table: _load_quarantine(snapshot, e)
            for e in QUARANTINED_ENTITIES
        }
    )


QUARANTINE_COUNTS_SQL = _check_sql(
    "quarantine_count", "table_name, observed AS record_count"
)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten silver customers, ordered by ID."""
    customers_df = _load_silver(Snapshot(spark, data_dir), CUSTOMERS)
    return audits.preview(
        customers_df, 10, validation.CUSTOMER_PREVIEW_COLUMNS, [CUSTOMERS.key]
    )


SILVER_PREVIEW_SQL = f"""
    SELECT customer_id, first_name, email, status, _dq_passed, _silver_loaded_at
    FROM ({sql.CUSTOMERS.silver()}) ORDER BY customer_id LIMIT 10
"""


def _load_gold(spark: SparkSession, data_dir: str, table: DerivedTable) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.stored(
        table.name,
        lambda: table.derive(snapshot.stored(SILVER_CATALOG, snapshot.catalog)),
    )


def _count_gold_rows(
    spark: SparkSession, data_dir: str, tables: Sequence[DerivedTable]
) -> DataFrame:
    """Count rows from Parquet footers for stored tables, and in one catalog scan for the rest."""
    snapshot = Snapshot(spark, data_dir)
    stored_dfs = {t.name: snapshot.read(t.name) for t in tables if snapshot.has(t.name)}
    count_dfs = [audits.row_counts(stored_dfs)] if stored_dfs else []
    filters = {
        gold.COMPLIANT.name: governance.is_compliant(),
        gold.NON_COMPLIANT.name: ~governance.is_compliant(),
        gold.SENSITIVE.name: governance.is_sensitive(),
        gold.CLASSIFIED.name: F.lit(True),
        gold.PII.name: governance.is_pii(),
    }
    if fallback_filters := {
        t.name: filters[t.name] for t in tables if t.name not in stored_dfs
    }:
        catalog_df = snapshot.stored(SILVER_CATALOG, snapshot.catalog)
        count_dfs.append(audits.subset_counts(catalog_df, fallback_filters))
    return union_all(count_dfs)


def _distribution_sql(table: str, column: str) -> str:
    return f"SELECT {column}, count(*) AS record_count FROM ({GOLD_STATEMENTS[table]}) GROUP BY 1"


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten compliant catalog rows, ordered by all columns."""
    compliant_df = _load_gold(spark, data_dir, gold.COMPLIANT)
    return audits.preview(compliant_df, 10, order_by=compliant_df.columns)


GOLD_PREVIEW_SQL = (
    f"{GOLD_STATEMENTS['gold_compliant_metadata']} ORDER BY ALL NULLS LAST LIMIT 10"
)


def classification_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name, table name and classification of every catalog row."""
    return _load_gold(spark, data_dir, gold.CLASSIFIED).select(
        *validation.CLASSIFICATION_COLUMNS
    )


CLASSIFICATION_LISTING_SQL = f"""
    SELECT column_name, table_name, data_classification
    FROM ({GOLD_STATEMENTS["gold_classified_metadata"]})
"""


def gold_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the compliant, non-compliant, sensitive, classified and PII tables."""
    return _count_gold_rows(spark, data_dir, validation.COUNTED_TABLES)


GOLD_ROW_COUNTS_SQL = f"""
    SELECT table_name, record_count FROM ({GOLD_VALIDATION_SQL}) WHERE measure = 'rows'
"""


def compliance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the compliant and non-compliant tables."""
    counts_df = _count_gold_rows(spark, data_dir, [gold.COMPLIANT, gold.NON_COMPLIANT])
    return counts_df.withColumnRenamed("record_count", "rows")


COMPLIANCE_COUNTS_SQL = f"""
    SELECT table_name, record_count AS rows FROM ({GOLD_ROW_COUNTS_SQL})
    WHERE table_name LIKE '%compliant%'
"""


def classification_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per data classification."""
    return audits.value_counts(
        _load_gold(spark, data_dir, gold.CLASSIFIED), "data_classification"
    )


CLASSIFICATION_DISTRIBUTION_SQL = _distribution_sql(
    "gold_classified_metadata", "data_classification"
)


def pii_by_security_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PII rows per security classification."""
    return audits.value_counts(
        _load_gold(spark, data_dir, gold.PII), "security_classification"
    )


PII_BY_SECURITY_CLASS_SQL = _distribution_sql(
    "gold_pii_metadata", "security_classification"
)


def pii_missing_security_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PII rows with a null security classification. Blank values are not counted."""
    count_df = audits.record_count(
        _load_gold(spark, data_dir, gold.PII), validation.UNCLASSIFIED
    )
    return count_df.toDF("pii_missing_security_classification")


PII_MISSING_SECURITY_CLASS_SQL = f"""
    SELECT count(*) - count(security_classification) AS pii_missing_security_classification
    FROM ({GOLD_STATEMENTS["gold_pii_metadata"]})
"""


def glossary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per business definition."""
    glossary_df = _load_gold(spark, data_dir, gold.BUSINESS_GLOSSARY)
    return audits.value_counts(glossary_df, "business_definition")


GLOSSARY_DISTRIBUTION_SQL = _distribution_sql(
    "gold_business_glossary", "business_definition"
)


def owner_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per business owner."""
    return audits.value_counts(
        _load_gold(spark, data_dir, gold.OWNERSHIP_REGISTRY), "data_owner"
    )


OWNER_DISTRIBUTION_SQL = _distribution_sql("gold_data_ownership_registry", "data_owner")


def priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per review priority."""
    return audits.value_counts(
        _load_gold(spark, data_dir, gold.ENRICHED), "metadata_priority"
    )


PRIORITY_DISTRIBUTION_SQL = _distribution_sql(
    "gold_enriched_metadata", "metadata_priority"
)


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per tag."""
    return audits.value_counts(_load_gold(spark, data_dir, gold.TAGS), "metadata_tag")


TAG_DISTRIBUTION_SQL = _distribution_sql("gold_metadata_tags", "metadata_tag")
