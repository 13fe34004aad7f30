"""Consistency checks for the catalog. Every function takes trimmed catalog rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import explode_rows
from assayer.functions.numeric import commonest
from assayer.functions.sql_text import literal, quoted
from assayer.functions.text import folded
from assayer.operators.governance import is_pii, is_sensitive, policy_label
from assayer.standards.catalog import CLASSIFICATION, FUNCTIONAL_DEPENDENCIES


def pii_label_conflicts(catalog: DataFrame) -> DataFrame:
    """Return one row for each conflict between a column's PII flag, name and classification."""
    has_pii_flag = is_pii()
    classification = folded("security_classification")
    conditions = {
        "name_not_flagged": is_sensitive() & ~has_pii_flag,
        "pii_unclassified": has_pii_flag & classification.isNull(),
        "pii_marked_public": has_pii_flag & (classification == "public"),
        "pii_missed_by_keywords": has_pii_flag
        & (policy_label(CLASSIFICATION) != "Sensitive"),
        "flag_unreadable": F.expr(
            "lower(cast(pii_flag AS string)) NOT IN ('true', 'false')"
        ),
    }
    findings = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        catalog.select(
            "column_id",
            "table_name",
            "column_name",
            F.explode(findings).alias("finding"),
        )
        .filter("finding IS NOT NULL")
        .distinct()
    )


def term_consistency(catalog: DataFrame) -> DataFrame:
    """Check that each glossary term has the same description and classification in every use.

    Rows are pre-aggregated by term and attribute value, which spreads a frequent term across many
    tasks to reduce skew.
    """
    term_usages = catalog.select(
        folded("term_name").alias("term"),
        "table_id",
        folded("term_description").alias("description"),
        folded("security_classification").alias("classification"),
    ).filter("term IS NOT NULL")
    per_value = term_usages.groupingSets(
        [("term", attribute) for attribute in term_usages.columns[1:]],
        *term_usages.columns,
    ).agg(F.count("*").alias("n"), F.expr("grouping(table_id) = 0 AS by_table"))
    classified_count = F.when(F.isnotnull("classification"), F.col("n")).otherwise(0)
    per_term = per_value.groupBy("term").agg(
        F.expr("sum(n) FILTER (WHERE by_table) AS record_count"),
        F.count("table_id").alias("table_count"),
        F.count("description").alias("description_count"),
        commonest("classification", "n").alias("usual_classification"),
        (F.sum(classified_count) - F.max(classified_count)).alias("deviating_count"),
    )
    is_consistent = F.expr("description_count <= 1 AND deviating_count = 0")
    return per_term.withColumn("is_consistent", is_consistent.cast("int"))


def integrity_audit(
    catalog: DataFrame,
    dependencies: Mapping[str, Sequence[str]] = FUNCTIONAL_DEPENDENCIES,
) -> DataFrame:
    """Find functional dependency violations: ids with multiple values for a dependent attribute."""
    attribute_values = explode_rows(
        {
            "id_column": literal(id_column),
            "id_value": quoted(id_column),
            "attribute": literal(attribute),
            "value": f"string({quoted(attribute)})",
        }
        for id_column, attributes in dependencies.items()
        for attribute in attributes
    )
    group_keys = ["id_column", "id_value", "attribute"]
    return (
        catalog.select(attribute_values)
        .filter("id_value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"))
        .groupBy(*group_keys)
        .agg(F.count("value").alias("value_count"), F.sum("n").alias("record_count"))
        .filter("value_count > 1")
    )
