"""Governance views of the assessed catalog: sensitivity, glossary, owners, priorities and scores.

Each view is a row-level filter or projection, so views can be chained, applied to a stream, or
applied incrementally to changed rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.sql_text import quoted
from assayer.functions.text import contains_any
from assayer.model import ComplianceElement, KeywordPolicy
from assayer.standards.catalog import (
    CLASSIFICATION,
    ELEMENTS,
    GLOSSARY,
    OWNERSHIP,
    SENSITIVE_KEYWORDS,
    TAGGING,
)

NEEDS_REVIEW = "Needs Review"


def is_compliant() -> Column:
    """Return whether an assessed row has every compliance element."""
    return F.expr("is_compliant = 1")


def is_pii() -> Column:
    """Return whether a row is flagged as PII. Only "true" matches, not Y, 1 or null."""
    return F.expr("lower(cast(pii_flag AS string)) <=> 'true'")


def is_sensitive(keywords: Iterable[str] = SENSITIVE_KEYWORDS) -> Column:
    """Return whether the column name contains a sensitive keyword. False for a null name."""
    return F.coalesce(contains_any("column_name", keywords), F.lit(False))


def policy_label(policy: KeywordPolicy, fallback: Column | None = None) -> Column:
    """Return the first matching label, else ``fallback`` if not null, else the policy default."""
    candidates = [
        F.when(contains_any(quoted(policy.column), keywords), label)
        for label, keywords in policy.labels.items()
    ]
    if fallback is not None:
        candidates.append(fallback)
    return F.coalesce(*candidates, F.lit(policy.default))


def compliant(catalog: DataFrame) -> DataFrame:
    """Return the rows that have every compliance element."""
    return catalog.filter(is_compliant())


def non_compliant(catalog: DataFrame) -> DataFrame:
    """Return the rows that are missing at least one compliance element."""
    return catalog.filter("is_compliant = 0")


def sensitive(
    catalog: DataFrame, keywords: Iterable[str] = SENSITIVE_KEYWORDS
) -> DataFrame:
    """Return the rows whose column name contains a sensitive keyword as a substring."""
    return catalog.filter(is_sensitive(keywords))


def pii(catalog: DataFrame) -> DataFrame:
    """Return the rows that a data steward flagged as PII."""
    return catalog.filter(is_pii())


def classify(catalog: DataFrame, policy: KeywordPolicy = CLASSIFICATION) -> DataFrame:
    """Add ``data_classification``, derived from the column name."""
    return catalog.withColumn("data_classification", policy_label(policy))


def glossary(catalog: DataFrame, policy: KeywordPolicy = GLOSSARY) -> DataFrame:
    """Add ``business_definition``, derived from the column name."""
    return catalog.withColumn("business_definition", policy_label(policy))


def assign_owner(catalog: DataFrame, policy: KeywordPolicy = OWNERSHIP) -> DataFrame:
    """Add ``data_owner``, derived from the table name."""
    return catalog.withColumn("data_owner", policy_label(policy))


def enrich(catalog: DataFrame) -> DataFrame:
    """Add ``governance_status`` and ``metadata_priority``. PII is always high priority."""
    status = F.when(is_compliant(), "Approved").otherwise(NEEDS_REVIEW)
    priority = F.when(is_pii(), "High").when(is_compliant(), "Low").otherwise("Medium")
    return catalog.withColumns(
        {"governance_status": status, "metadata_priority": priority}
    )


def tag(catalog: DataFrame, policy: KeywordPolicy = TAGGING) -> DataFrame:
    """Add ``metadata_tag``. A keyword in the column name takes precedence over the review tag."""
    review_tag = F.when(~is_compliant(), NEEDS_REVIEW)
    return catalog.withColumn("metadata_tag", policy_label(policy, review_tag))


def score(
    catalog: DataFrame, elements: Sequence[ComplianceElement] = ELEMENTS
) -> DataFrame:
    """Add ``quality_score``: the percentage of compliance elements present in the row."""
    present_count = F.expr(" + ".join(quoted(element.flag) for element in elements))
    return catalog.withColumn("quality_score", present_count * 100.0 / len(elements))


def governed_catalog(catalog: DataFrame) -> DataFrame:
    """Return every row with all of its governance labels, using a single scan and no joins."""
    labelled = score(tag(enrich(assign_owner(glossary(classify(catalog))))))
    return labelled.select(
        "column_id",
        "table_id",
        "table_name",
        "column_name",
        "is_compliant",
        is_sensitive().cast("int").alias("is_sensitive"),
        is_pii().cast("int").alias("is_pii"),
        "data_classification",
        "business_definition",
        "data_owner",
        "governance_status",
        "metadata_priority",
        "metadata_tag",
        "quality_score",
    )
