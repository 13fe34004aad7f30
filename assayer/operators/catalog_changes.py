"""Change detection between two catalog extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import union_with_label
from assayer.functions.sql_text import literal, quoted
from assayer.operators.cleansing import dedup_latest, trim_strings


def catalog_drift(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the added columns, removed columns and changed fields between two raw extracts.

    Each extract is deduplicated by ``column_id``, keeping the row that sorts first. This partitions
    both extracts by the join key, so the join needs no additional shuffle.
    """
    fields = [
        name
        for name in current.columns
        if name != "column_id" and name in prior.columns
    ]

    def dedup_extract(extract: DataFrame, alias: str) -> DataFrame:
        deduped = dedup_latest(
            trim_strings(extract).filter("column_id IS NOT NULL"), "column_id"
        )
        return deduped.selectExpr(
            "column_id", f"struct({', '.join(map(quoted, fields))}) AS {alias}"
        )

    def build_change_sql(change_type: str, field: str | None = None) -> str:
        old, new = (
            f"{side}.{quoted(field)}" if field else "NULL" for side in ("old", "new")
        )
        return (
            f"struct('{change_type}' AS change_type, string({literal(field)}) AS field_name,"
            f" string({old}) AS old_value, string({new}) AS new_value)"
        )

    field_changes = ", ".join(
        f"if(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {build_change_sql('changed', name)})"
        for name in fields
    )
    changes = (
        f"CASE WHEN old IS NULL THEN array({build_change_sql('added')})"
        f" WHEN new IS NULL THEN array({build_change_sql('removed')}) ELSE array({field_changes}) END"
    )
    return (
        dedup_extract(prior, "old")
        .join(dedup_extract(current, "new"), "column_id", "full")
        .filter("NOT old <=> new")
        .selectExpr("column_id", f"inline({changes})")
        .filter("change_type IS NOT NULL")
    )


def compliance_transitions(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count each system's columns by compliance state transition between two assessed extracts.

    A column is compliant if all its rows are. It is counted under its current system, falling back
    to its prior system.
    """
    required_columns = ["column_id", "system_id", "is_compliant"]
    combined = union_with_label(
        "side",
        {
            "before": prior.select(*required_columns),
            "after": current.select(*required_columns),
        },
    )

    def build_min_sql(side: str, column: str) -> str:
        return f"min({column}) FILTER (WHERE side = '{side}')"

    state_exprs = (
        f"CASE {build_min_sql(side, 'is_compliant')} WHEN 1 THEN 'compliant'"
        f" WHEN 0 THEN 'non_compliant' ELSE 'absent' END AS state_{side}"
        for side in ("before", "after")
    )
    system_expr = f"coalesce({build_min_sql('after', 'system_id')}, {build_min_sql('before', 'system_id')})"
    return (
        combined.filter("column_id IS NOT NULL")
        .groupBy("column_id")
        .agg(F.expr(system_expr).alias("system_id"), *map(F.expr, state_exprs))
        .groupBy("system_id", "state_before", "state_after")
        .agg(F.count("*").alias("column_count"))
    )
