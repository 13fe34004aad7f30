"""Row counts, value distributions and previews for auditing data quality."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.frames import explode_rows, union_with_label, union_all
from assayer.functions import checks
from assayer.functions.sql_text import literal, quoted
from assayer.model import Rule
from assayer.operators.cleansing import quarantine
from assayer.operators.rules import DQ_PASSED, passes_all


def record_count(df: DataFrame, condition: Column | str = "true") -> DataFrame:
    """Count the rows that match the condition, returning one row with ``record_count``."""
    return df.filter(condition).selectExpr("count(*) AS record_count")


def row_counts(tables: Mapping[str, DataFrame], **conditions: str) -> DataFrame:
    """Return one ``(table_name, record_count)`` row per table, including empty tables.

    Each keyword argument adds a column that counts the rows matching a SQL condition.
    """
    count_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    ]
    return union_with_label(
        "table_name",
        {
            name: df.selectExpr("count(*) AS record_count", *count_exprs)
            for name, df in tables.items()
        },
    )


def subset_counts(df: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named filter in one pass, in the format of ``row_counts``."""
    counts = df.select(
        *(F.count_if(condition).alias(name) for name, condition in subsets.items())
    )
    return counts.select(
        explode_rows(
            {"table_name": literal(name), "record_count": quoted(name)}
            for name in subsets
        )
    )


def layer_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row of counts before and after cleansing: ``bronze_rows`` and ``silver_rows``."""
    return _pivot_row_counts(bronze_rows=bronze, silver_rows=silver)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``record_count`` for each distinct value of a column, including null."""
    return df.groupBy(quoted(column)).agg(F.count("*").alias("record_count"))


def preview(
    df: DataFrame,
    n: int = 10,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return any ``n`` rows (cheap), or the first ``n`` by ``order_by``, nulls last (repeatable)."""
    if order_by:
        df = df.orderBy(*(F.asc_nulls_last(quoted(name)) for name in order_by))
    return df.limit(n).selectExpr(*map(quoted, columns or df.columns))


def is_untrimmed(columns: Iterable[str]) -> str:
    """Build a SQL predicate that checks for leading or trailing spaces in any of the columns."""
    return " OR ".join(f"{name} <> trim({name})" for name in map(quoted, columns))


def untrimmed_count(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count the rows with leading or trailing spaces in any of the columns."""
    return record_count(df, is_untrimmed(columns))


def null_count(df: DataFrame, column: str) -> DataFrame:
    """Count the rows in which the column is null."""
    return record_count(df, f"NOT ({checks.not_null(column)})")


def domain_violations(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Count the non-null values that are not in the allowed list, ignoring case."""
    return record_count(df, f"NOT ({checks.one_of(column, allowed)})")


def unparseable_dates(df: DataFrame, column: str) -> DataFrame:
    """Count the non-null values that cannot be parsed as dates."""
    return record_count(df, f"NOT ({checks.valid_date(column)})")


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Summarize a key's nulls and duplicates in one row, with status ``OK`` or ``DUPLICATES!``.

    Keys are not normalized. Null counts as one distinct key but is excluded from ``repeated_keys``.
    """
    per_key = df.groupBy(F.col(quoted(key)).alias("key")).agg(F.count("*").alias("n"))
    totals = per_key.selectExpr(
        "coalesce(sum(n), 0) AS record_count",
        "count(*) AS distinct_keys",
        "coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys",
        "count_if(key IS NOT NULL AND n > 1) AS repeated_keys",
        "coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
    )
    return _with_status(totals, "record_count = distinct_keys", "DUPLICATES!")


def reconcile_quarantine(silver: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compare quarantine and failed silver counts in one row with status ``OK`` or ``MISMATCH!``."""
    counts = _pivot_row_counts(
        quarantine_rows=quarantined, failed_rows=quarantine(silver)
    )
    return _with_status(counts, "quarantine_rows = failed_rows", "MISMATCH!")


def key_findings(
    silver: DataFrame, key: str, quarantined: DataFrame | None = None
) -> DataFrame:
    """Find keys that are duplicated in silver, or whose failed and quarantine row counts differ.

    Returns ``record_key`` as a string, ``silver_rows``, ``failed_rows``, ``quarantine_rows``,
    ``key_status`` and ``quarantine_status``. Null keys form one group. Without a quarantine table,
    both quarantine columns are null. Both tables are pre-aggregated by key before a single shuffle.
    """
    key_expr = f"{quoted(key)} AS record_key"
    tagged_dfs = [
        silver.selectExpr(key_expr, f"{DQ_PASSED} = 0 AS failed", "false AS held")
    ]
    if quarantined is not None:
        tagged_dfs.append(
            quarantined.selectExpr(key_expr, "false AS failed", "true AS held")
        )
    quarantine_count = (
        F.lit(None).cast("bigint") if quarantined is None else F.count_if("held")
    )
    mismatch = F.col("failed_rows") != F.col("quarantine_rows")
    return (
        union_all(tagged_dfs)
        .groupBy("record_key")
        .agg(
            F.expr("count_if(NOT held) AS silver_rows"),
            F.count_if("failed").alias("failed_rows"),
            quarantine_count.alias("quarantine_rows"),
        )
        .filter((F.col("silver_rows") > 1) | mismatch)
        .withColumns(
            {
                "record_key": F.col("record_key").cast("string"),
                "key_status": F.expr("if(silver_rows > 1, 'DUPLICATES!', 'OK')"),
                "quarantine_status": F.when(mismatch, "MISMATCH!").when(
                    ~mismatch, "OK"
                ),
            }
        )
    )


def invalid_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each column's data type, total row count and count of rows failing a rule on it."""
    invalid_count_exprs = (
        F.count_if(~passes_all(rule for rule in rules if rule.mentions(name))).alias(
            f"invalid_{n}"
        )
        for n, name in enumerate(df.columns)
    )
    per_column = explode_rows(
        {
            "column_name": literal(field.name),
            "data_type": literal(field.dataType.simpleString()),
            "total_record_count": "total",
            "invalid_record_count": f"invalid_{index}",
        }
        for index, field in enumerate(df.schema)
    )
    return df.select(F.count("*").alias("total"), *invalid_count_exprs).select(
        per_column
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, nullability and actual null count."""
    non_null_count_exprs = (
        f"count({quoted(name)}) AS filled_{index}"
        for index, name in enumerate(df.columns)
    )
    per_column = explode_rows(
        {
            "column_name": literal(field.name),
            "ordinal": literal(index + 1),
            "data_type": literal(field.dataType.simpleString()),
            "nullable": literal(field.nullable),
            "record_count": "total",
            "null_count": f"total - filled_{index}",
        }
        for index, field in enumerate(df.schema)
    )
    return df.selectExpr("count(*) AS total", *non_null_count_exprs).select(per_column)


def _pivot_row_counts(**tables: DataFrame) -> DataFrame:
    counts = row_counts(tables)
    return counts.selectExpr(
        *(
            f"max(if(table_name = '{name}', record_count, 0)) AS {name}"
            for name in tables
        )
    )


def _with_status(df: DataFrame, ok_condition: str, failure_status: str) -> DataFrame:
    return df.withColumn(
        "status", F.when(F.expr(ok_condition), "OK").otherwise(failure_status)
    )
