"""The ten gold governance tables and the job that rebuilds them from the silver catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from assayer.model import DerivedTable
from assayer.operators import governance
from assayer.session import run_concurrently
from assayer.sources.layers import Lakehouse
from assayer.standards.catalog import SILVER_CATALOG

COMPLIANT = DerivedTable(
    "gold_compliant_metadata",
    "Catalog rows that have every compliance element.",
    governance.compliant,
)
NON_COMPLIANT = DerivedTable(
    "gold_non_compliant_metadata",
    "Catalog rows that lack a compliance element.",
    governance.non_compliant,
)
SENSITIVE = DerivedTable(
    "gold_sensitive_metadata",
    "Catalog rows whose column name suggests sensitive data.",
    governance.sensitive,
)
PII = DerivedTable(
    "gold_pii_metadata",
    "Catalog rows that a steward flagged as personal data.",
    governance.pii,
)
CLASSIFIED = DerivedTable(
    "gold_classified_metadata",
    "Every catalog row, classed as Sensitive, Internal or Public by its column name.",
    governance.classify,
)
BUSINESS_GLOSSARY = DerivedTable(
    "gold_business_glossary",
    "Every catalog row, with the business definition that its column name implies.",
    governance.glossary,
)
OWNERSHIP_REGISTRY = DerivedTable(
    "gold_data_ownership_registry",
    "Every catalog row, with the business owner that its table name implies.",
    governance.assign_owner,
)
ENRICHED = DerivedTable(
    "gold_enriched_metadata",
    "Every catalog row, with its review status and priority.",
    governance.enrich,
)
TAGS = DerivedTable(
    "gold_metadata_tags",
    "Every catalog row, with one tag for search and review.",
    governance.tag,
)
QUALITY_METRICS = DerivedTable(
    "gold_quality_metrics",
    "Every catalog row, scored from 0 to 100 by the compliance elements it has.",
    governance.score,
)

GOLD_TABLES = (
    COMPLIANT,
    NON_COMPLIANT,
    SENSITIVE,
    PII,
    CLASSIFIED,
    BUSINESS_GLOSSARY,
    OWNERSHIP_REGISTRY,
    ENRICHED,
    TAGS,
    QUALITY_METRICS,
)

GOVERNED_CATALOG = DerivedTable(
    "governed_catalog",
    "Every catalog row, with the labels of all ten gold tables side by side.",
    governance.governed_catalog,
)


def refresh_gold(
    lakehouse: Lakehouse, tables: Sequence[DerivedTable] = GOLD_TABLES
) -> None:
    """Rebuild the gold tables from the stored silver catalog. The writes require no shuffle."""
    catalog = lakehouse.silver.read(SILVER_CATALOG)
    run_concurrently(
        lakehouse.spark,
        (partial(lakehouse.gold.publish, table, catalog) for table in tables),
    )
