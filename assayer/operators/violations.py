"""Reports on rule violations: failing records, causes, trends and the impact of proposed rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.frames import explode_rows, union_with_label
from assayer.functions import checks
from assayer.functions.sql_text import literal, quoted
from assayer.functions.text import shape
from assayer.model import Entity, Rule
from assayer.operators.cleansing import quarantine
from assayer.operators.rules import (
    DQ_PASSED,
    failed_rules,
    failing_rows,
    validate_rules,
)
from assayer.standards.entities import FAILURE_RATE_LIMIT


def rule_violations(silver: DataFrame, entity: Entity) -> DataFrame:
    """Return one ``(record_key, rule)`` row per quarantined record and failed warn rule."""
    return quarantine(silver).select(
        F.col(quoted(entity.key)).alias("record_key"),
        F.explode(failed_rules(entity.warn_rules)).alias("rule"),
    )


def review_sample(
    violations: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``sample_size`` record keys per entity and rule.

    Selecting the smallest hashes makes the sample uniform and reproducible for the same data and
    seed. Each task shuffles only its local top ``sample_size`` rows per stratum.
    """
    stratum_keys = ["entity", "rule"]
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *stratum_keys, "record_key"), "record_key"
    )
    ranked_df = violations.withColumn("_draw", F.row_number().over(sample_window))
    stratum_sizes = violations.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        ranked_df.filter(F.col("_draw") <= sample_size)
        .join(stratum_sizes, stratum_keys)
        .select(*stratum_keys, "record_key", "stratum_size")
    )


def domain_violation_values(
    df: DataFrame, allowed_values: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Count each lower-cased value that is outside its column's allowed list."""
    unpivot_expr = explode_rows(
        {
            "column_name": literal(column),
            "bad_value": f"if({checks.one_of(column, values)}, NULL, lower({quoted(column)}))",
        }
        for column, values in allowed_values.items()
    )
    return (
        df.select(unpivot_expr)
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("record_count"))
    )


def unparseable_date_shapes(df: DataFrame, column: str) -> DataFrame:
    """Count unparseable dates by format pattern, such as 99/99/9999, with an example of each."""
    return (
        df.select(F.trim(quoted(column)).alias("value"))
        .filter(f"NOT ({checks.valid_date('value')})")
        .groupBy(shape("value").alias("shape"))
        .agg(F.count("*").alias("record_count"), F.min("value").alias("example"))
    )


def proposed_rule_impact(
    silver: DataFrame, key: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return silver records that would fail the proposed rules, and whether they currently pass.

    Raises ``InvalidRuleError`` before reading any data if a rule is invalid for the table's schema.
    """
    validate_rules(silver, rules)
    return failing_rows(silver, rules).selectExpr(
        quoted(key), "failed_rules", f"{DQ_PASSED} AS newly_quarantined"
    )


def daily_quality_trend(
    silver_by_entity: Mapping[str, DataFrame], threshold: float = FAILURE_RATE_LIMIT
) -> DataFrame:
    """Compute each entity's daily and rolling 7-day failure rates by arrival date.

    The window runs over daily aggregates, so it holds one row per day rather than one per record.
    """
    arrivals = {
        name: silver.selectExpr("date(received_at) AS arrival_day", DQ_PASSED)
        for name, silver in silver_by_entity.items()
    }
    daily_counts = (
        union_with_label("entity", arrivals)
        .groupBy("entity", "arrival_day")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col(DQ_PASSED) == 0).alias("failed_count"),
        )
    )
    window_7d = (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("arrival_day"))
        .rangeBetween(-6, 0)
    )
    failure_rate = F.col("failed_count") / F.col("record_count")
    return daily_counts.withColumns(
        {
            "failure_rate": failure_rate,
            "rate_7d": F.sum("failed_count").over(window_7d)
            / F.sum("record_count").over(window_7d),
            "breach": (failure_rate >= threshold).cast("int"),
        }
    )
