"""Reports on record versions: rows removed by cleansing, duplicate conflicts and change history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.frames import explode_rows
from assayer.functions.sql_text import literal, quoted
from assayer.model import Entity
from assayer.operators.cleansing import (
    dedup_latest,
    get_latest_versions,
    prune_columns,
    trim_strings,
)
from assayer.operators.rules import DQ_PASSED, failed_rules, flag_rows, passes_all
from assayer.operators.skew import salted_join

_MIN_DAY_SENTINEL = -(2**31)


def attrition(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Reconcile bronze rows into one row of null-key, superseded, dropped and silver counts."""
    has_key = F.isnotnull(quoted(entity.key))
    passes_drop_rules = passes_all(entity.drop_rules)
    bronze_counts = bronze.agg(
        F.count("*").alias("raw"), F.count_if(has_key).alias("keyed")
    )
    latest_counts = get_latest_versions(
        prune_columns(bronze, entity).filter(has_key), entity
    ).agg(
        F.count("*").alias("kept"),
        F.count_if(passes_drop_rules).alias("usable"),
        F.count_if(passes_drop_rules & ~passes_all(entity.warn_rules)).alias("failing"),
    )
    return bronze_counts.unionByName(
        latest_counts, allowMissingColumns=True
    ).selectExpr(
        "sum(raw) AS bronze_rows",
        "sum(raw) - sum(keyed) AS null_key_rows",
        "sum(keyed) - sum(kept) AS superseded_rows",
        "sum(kept) - sum(usable) AS dropped_rows",
        "sum(usable) AS silver_rows",
        "sum(failing) AS quarantine_rows",
    )


def dropped_records(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return keys excluded from both silver and quarantine, with the first drop rule they fail.

    ``usable_rows`` counts a key's versions that pass every drop rule. If it is positive, the
    source previously sent a valid version that can be used to repair the record.
    """
    key = F.col(quoted(entity.key))
    passes_drop_rules = passes_all(entity.drop_rules)
    dropped_keys = (
        get_latest_versions(prune_columns(bronze, entity.without_warn_rules()), entity)
        .filter(~passes_drop_rules)
        .select(
            key.alias("dropped_key"), failed_rules(entity.drop_rules)[0].alias("rule")
        )
    )
    keys_with_failures = (
        trim_strings(bronze)
        .groupBy(key.alias("flawed_key"))
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(passes_drop_rules).alias("usable_rows"),
        )
        .filter("usable_rows < bronze_rows")
    )
    return dropped_keys.join(
        keys_with_failures, F.expr("dropped_key <=> flawed_key")
    ).selectExpr(
        "string(dropped_key) AS record_key", "rule", "bronze_rows", "usable_rows"
    )


def duplicate_conflicts(
    bronze: DataFrame,
    entity: Entity,
    ignore_columns: Collection[str] = ("received_at",),
) -> DataFrame:
    """Count, per column, the keys with conflicting values overall and on their latest date.

    A high ``tied_keys`` means that silver values are determined by the tie-breaker, not the data.

    Most keys have one row, so an initial scan of the key column limits the work to duplicate keys.
    Conflicts are detected by comparing the minimum and maximum 64-bit hash, which uses constant
    memory regardless of the number of versions or the length of their values.
    """
    key = quoted(entity.key)
    columns = [
        name
        for name in bronze.columns
        if name != entity.key and name not in ignore_columns
    ]
    aliases = {f"column_{index}": name for index, name in enumerate(columns)}

    keyed_df = trim_strings(bronze).filter(F.isnotnull(key))
    duplicate_keys = (
        keyed_df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    date_expr = (
        f"try_to_date({quoted(entity.date_column)})"
        if entity.date_column
        else "date(NULL)"
    )
    hashed_df = salted_join(
        keyed_df, duplicate_keys, entity.key, "left_semi"
    ).selectExpr(
        f"{key} AS key",
        f"coalesce(unix_date({date_expr}), {_MIN_DAY_SENTINEL}) AS day",
        *(f"xxhash64({quoted(name)}) AS {alias}" for alias, name in aliases.items()),
    )

    def build_column_exprs(*templates: str) -> list[Column]:
        return [
            F.expr(template.format(alias))
            for alias in aliases
            for template in templates
        ]

    totals = (
        hashed_df.groupBy("key", "day")
        .agg(*build_column_exprs("min({0}) AS low_{0}", "max({0}) AS high_{0}"))
        .groupBy("key")
        .agg(
            *build_column_exprs(
                "min(low_{0}) < max(high_{0}) AS differs_{0}",
                "max_by(low_{0} < high_{0}, day) AS tied_{0}",
            )
        )
        .agg(
            F.count("*").alias("repeated_keys"),
            *build_column_exprs(
                "count_if(differs_{0}) AS differs_{0}", "count_if(tied_{0}) AS tied_{0}"
            ),
        )
    )
    column_stats = explode_rows(
        {
            "column_name": literal(name),
            "repeated_keys": "repeated_keys",
            "conflicting_keys": f"differs_{alias}",
            "tied_keys": f"tied_{alias}",
        }
        for alias, name in aliases.items()
    )
    return totals.select(column_stats)


def version_history(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and change date, valid until the next one.

    Undated rows form a single version, the oldest. Rows are first deduplicated to one per key and
    day, so window partitions are bounded by the number of dates even for a heavily skewed key.
    """
    key = quoted(entity.key)
    dated_df = (
        trim_strings(bronze)
        .filter(F.isnotnull(key))
        .withColumn("valid_from", F.try_to_date(quoted(entity.date_column)))
    )
    versions = flag_rows(
        dedup_latest(dated_df, [entity.key, "valid_from"]), entity.warn_rules
    )
    version_window = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    return versions.select(
        key,
        F.row_number().over(version_window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        *(quoted(name) for name in bronze.columns if name != entity.key),
        DQ_PASSED,
    )


def quarantine_movements(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return records that entered or left quarantine between two snapshots of a silver table."""

    def select_states(silver: DataFrame, state_column: str) -> DataFrame:
        return silver.selectExpr(
            f"{quoted(key)} AS record_key",
            f"if({DQ_PASSED} = 1, 'passed', 'quarantined') AS {state_column}",
        )

    return (
        select_states(before, "state_before")
        .join(select_states(after, "state_after"), "record_key", "full")
        .fillna("absent", ["state_before", "state_after"])
        .filter("(state_before = 'quarantined') <> (state_after = 'quarantined')")
    )
