"""Compliance assessment of catalog rows. Every step is a projection, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.sql_text import literal, quoted
from assayer.model import ComplianceElement
from assayer.operators.cleansing import add_load_timestamp, trim_strings
from assayer.standards.catalog import (
    ELEMENTS,
    INVALID_RATE_LIMIT,
    PRESENCE_ELEMENTS,
    STANDARD_FIELDS,
    build_quality_element,
)


def require_fields(
    columns: Collection[str], fields: Collection[str] = STANDARD_FIELDS
) -> None:
    """Raise a ``ValueError`` listing any required fields that are missing from ``columns``."""
    missing = [field for field in fields if field not in columns]
    if missing:
        raise ValueError(
            f"the catalog lacks the standard field(s) {', '.join(missing)}"
        )


def standardize_metadata(
    df: DataFrame, fields: Collection[str] = STANDARD_FIELDS
) -> DataFrame:
    """Select only the standard fields, in order. Raise ``ValueError`` if any is missing."""
    require_fields(df.columns, fields)
    return df.selectExpr(*map(quoted, fields))


def with_presence_flags(
    df: DataFrame, elements: Sequence[ComplianceElement] = PRESENCE_ELEMENTS
) -> DataFrame:
    """Append a flag per element: 1 if the row meets its condition, else 0."""
    return df.withColumns(
        {e.flag: F.expr(f"if({e.condition}, 1, 0)") for e in elements}
    )


def with_invalid_rate(df: DataFrame) -> DataFrame:
    """Append ``dq_invalid_rate`` from the source's counts; null unless the total is positive."""
    invalid = F.expr("try_cast(invalid_record_count AS double)")
    total = F.expr("try_cast(total_record_count AS double)")
    return df.withColumn("dq_invalid_rate", invalid / F.when(total > 0, total))


def with_threshold_flag(
    df: DataFrame, threshold: float = INVALID_RATE_LIMIT
) -> DataFrame:
    """Append ``flag_dq_pass``: 1 if the invalid rate is non-null and strictly below the threshold."""
    return with_presence_flags(df, [build_quality_element(threshold)])


def with_compliance(
    df: DataFrame, elements: Sequence[ComplianceElement] = ELEMENTS
) -> DataFrame:
    """Append ``is_compliant``: 1 if every element's flag is 1, else 0."""
    all_flags_set = " AND ".join(f"{quoted(element.flag)} = 1" for element in elements)
    return df.withColumn("is_compliant", F.expr(f"if({all_flags_set}, 1, 0)"))


def with_missing_elements(
    df: DataFrame, elements: Sequence[ComplianceElement] = ELEMENTS
) -> DataFrame:
    """Append ``missing_elements`` as comma-separated labels, or '' if no element is missing."""
    missing_labels = (
        F.expr(f"if({quoted(e.flag)} = 0, {literal(e.label)}, NULL)") for e in elements
    )
    return df.withColumn("missing_elements", F.concat_ws(", ", *missing_labels))


def with_compliance_columns(
    trimmed_df: DataFrame,
    threshold: float = INVALID_RATE_LIMIT,
    presence_elements: Sequence[ComplianceElement] = PRESENCE_ELEMENTS,
) -> DataFrame:
    """Append all flags, ``dq_invalid_rate``, ``is_compliant`` and ``missing_elements``."""
    elements = (*presence_elements, build_quality_element(threshold))
    return (
        trimmed_df.transform(with_presence_flags, presence_elements)
        .transform(with_invalid_rate)
        .transform(with_threshold_flag, threshold)
        .transform(with_compliance, elements)
        .transform(with_missing_elements, elements)
    )


def assess_metadata(
    extract: DataFrame,
    loaded_at: datetime | None = None,
    threshold: float = INVALID_RATE_LIMIT,
    presence_elements: Sequence[ComplianceElement] = PRESENCE_ELEMENTS,
) -> DataFrame:
    """Build the silver catalog: trim the extract, assess compliance and add the load timestamp.

    No rows are dropped, because poorly documented columns must appear in the reports.
    """
    return add_load_timestamp(
        with_compliance_columns(trim_strings(extract), threshold, presence_elements),
        loaded_at,
    )
