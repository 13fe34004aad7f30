"""Gold table queries. Each query publishes its table and returns the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.model import DerivedTable
from assayer.plans import gold
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot

_SENSITIVE_CONDITION = "regexp_matches(lower(column_name), 'email|phone|ssn')"
_PII_CONDITION = "lower(pii_flag) = 'true'"

# SQL filter conditions for four of the tables, and derived columns for the other six.
_FILTERS = {
    "gold_compliant_metadata": "is_compliant = 1",
    "gold_non_compliant_metadata": "is_compliant = 0",
    "gold_sensitive_metadata": _SENSITIVE_CONDITION,
    "gold_pii_metadata": _PII_CONDITION,
}
_LABEL_EXPRS = {
    "gold_classified_metadata": """CASE
        WHEN regexp_matches(lower(column_name), 'email|phone|ssn|account|birth') THEN 'Sensitive'
        WHEN column_name ILIKE '%id%' THEN 'Internal'
        ELSE 'Public' END AS data_classification""",
    "gold_business_glossary": """CASE
        WHEN column_name ILIKE '%email%' THEN 'Customer email address'
        WHEN column_name ILIKE '%phone%' THEN 'Customer phone number'
        WHEN column_name ILIKE '%ssn%' THEN 'Social Security Number'
        WHEN column_name ILIKE '%account%' THEN 'Account identifier'
        ELSE 'General business attribute' END AS business_definition""",
    "gold_data_ownership_registry": """CASE
        WHEN table_name ILIKE '%customer%' THEN 'Customer Data Owner'
        WHEN table_name ILIKE '%payment%' THEN 'Finance Data Owner'
        WHEN table_name ILIKE '%order%' THEN 'Sales Data Owner'
        ELSE 'General Data Owner' END AS data_owner""",
    "gold_enriched_metadata": f"""
        if(is_compliant = 1, 'Approved', 'Needs Review') AS governance_status,
        if({_PII_CONDITION}, 'High', if(is_compliant = 0, 'Medium', 'Low')) AS metadata_priority""",
    "gold_metadata_tags": """CASE
        WHEN column_name ILIKE '%email%' THEN 'PII'
        WHEN column_name ILIKE '%phone%' THEN 'Sensitive'
        WHEN is_compliant = 0 THEN 'Needs Review'
        ELSE 'Standard' END AS metadata_tag""",
    "gold_quality_metrics": sql.QUALITY_SCORE,
}


def statements(catalog: str = sql.CATALOG) -> dict[str, str]:
    """Build the SQL for each of the ten gold tables from the silver catalog SQL."""
    return {
        **{
            name: f"SELECT * FROM ({catalog}) WHERE {expr}"
            for name, expr in _FILTERS.items()
        },
        **{
            name: f"SELECT *, {labels} FROM ({catalog})"
            for name, labels in _LABEL_EXPRS.items()
        },
    }


def _publish(spark: SparkSession, data_dir: str, table: DerivedTable) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    layer = snapshot.lakehouse().gold
    layer.publish(table, snapshot.catalog())
    return layer.read(table.name)


def gold_compliant_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog rows that have every compliance element."""
    return _publish(spark, data_dir, gold.COMPLIANT)


GOLD_COMPLIANT_METADATA_SQL = statements()["gold_compliant_metadata"]


def gold_non_compliant_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog rows missing at least one compliance element."""
    return _publish(spark, data_dir, gold.NON_COMPLIANT)


GOLD_NON_COMPLIANT_METADATA_SQL = statements()["gold_non_compliant_metadata"]


def gold_sensitive_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog rows whose column name suggests sensitive data."""
    return _publish(spark, data_dir, gold.SENSITIVE)


GOLD_SENSITIVE_METADATA_SQL = statements()["gold_sensitive_metadata"]


def gold_pii_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog rows flagged as PII."""
    return _publish(spark, data_dir, gold.PII)


GOLD_PII_METADATA_SQL = statements()["gold_pii_metadata"]


def gold_classified_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with each row classified as Sensitive, Internal or Public."""
    return _publish(spark, data_dir, gold.CLASSIFIED)


GOLD_CLASSIFIED_METADATA_SQL = statements()["gold_classified_metadata"]


def gold_business_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with a business definition for each row."""
    return _publish(spark, data_dir, gold.BUSINESS_GLOSSARY)


GOLD_BUSINESS_GLOSSARY_SQL = statements()["gold_business_glossary"]


def gold_data_ownership_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with a data owner for each row."""
    return _publish(spark, data_dir, gold.OWNERSHIP_REGISTRY)


GOLD_DATA_OWNERSHIP_REGISTRY_SQL = statements()["gold_data_ownership_registry"]


def gold_enriched_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with a governance status and priority for each row."""
    return _publish(spark, data_dir, gold.ENRICHED)


GOLD_ENRICHED_METADATA_SQL = statements()["gold_enriched_metadata"]


def gold_metadata_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with one tag per row for search and review."""
    return _publish(spark, data_dir, gold.TAGS)


GOLD_METADATA_TAGS_SQL = statements()["gold_metadata_tags"]


def gold_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with a quality score from 0 to 100 for each row."""
    return _publish(spark, data_dir, gold.QUALITY_METRICS)


GOLD_QUALITY_METRICS_SQL = statements()["gold_quality_metrics"]


def governed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one searchable table combining the labels of all ten gold tables."""
    return _publish(spark, data_dir, gold.GOVERNED_CATALOG)


GOVERNED_CATALOG_SQL = f"""
    SELECT column_id, table_id, table_name, column_name, is_compliant,
        if({_SENSITIVE_CONDITION}, 1, 0) AS is_sensitive, if({_PII_CONDITION}, 1, 0) AS is_pii,
        {", ".join(_LABEL_EXPRS.values())}
    FROM ({sql.CATALOG})
"""
