"""Bronze-to-silver cleansing: trim, deduplicate, drop or flag invalid rows, and add timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from assayer.functions.sql_text import literal, quoted
from assayer.model import Entity, RunClock
from assayer.operators.rules import DQ_PASSED, drop_failing, flag_rows

LOADED_AT = "_silver_loaded_at"
RECEIVED_AT = "received_at"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from every top-level string column. Tabs are kept; all-space values become ''."""
    columns = ((quoted(field.name), field.dataType) for field in df.schema)
    return df.selectExpr(
        *(
            f"trim({name}) AS {name}" if isinstance(data_type, StringType) else name
            for name, data_type in columns
        )
    )


def add_load_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Append ``_silver_loaded_at``, defaulting to the current UTC time."""
    return df.withColumn(
        LOADED_AT, F.expr(literal(loaded_at or RunClock.now().loaded_at))
    )


def add_arrival_timestamp(df: DataFrame, received_at: datetime | None) -> DataFrame:
    """Append ``received_at`` if a timestamp is given and the column does not already exist."""
    if received_at is None or RECEIVED_AT in df.columns:
        return df
    return df.withColumn(RECEIVED_AT, F.expr(literal(received_at)))


def latest_first_ordering(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str | None = None,
    tie_breakers: Sequence[str] | None = None,
) -> list[Column]:
    """Return the sort order that ``dedup_latest`` uses to rank the versions of a record."""
    if tie_breakers is None:
        tie_breakers = [
            f.name for f in df.schema if f.name not in keys and _is_sortable(f.dataType)
        ]
    order = [F.asc_nulls_last(quoted(name)) for name in tie_breakers or keys]
    if date_column in df.columns:
        order.insert(0, F.try_to_date(quoted(date_column)).desc_nulls_last())
    return order


def dedup_latest(
    df: DataFrame,
    key: str | Sequence[str],
    date_column: str | None = None,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the latest calendar date. Undated rows rank last.

    Ties are resolved by ``tie_breakers`` ascending, nulls last. These default to all other columns
    in schema order, so the result does not depend on partitioning or on task retries. If the date
    column is not given or not in the table, all rows tie. Null keys form one group.

    Spark applies a window group limit both before and after the shuffle, so even a heavily skewed
    key shuffles only one row per input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = latest_first_ordering(df, keys, date_column, tie_breakers)
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order)
    )
    return (
        df.withColumn("_preference", row_number)
        .filter("_preference = 1")
        .drop("_preference")
    )


def prune_columns(
    bronze: DataFrame, entity: Entity, *required_columns: str
) -> DataFrame:
    """Drop the bronze columns that cannot affect the entity's rules or ``required_columns``.

    Spark cannot prune tie-breaker columns itself. Ties are broken in schema order, so columns after
    the last relevant one only decide between versions that match on every relevant column.
    """
    unused_columns = takewhile(
        lambda c: c not in required_columns and not entity.checks(c),
        reversed(bronze.columns),
    )
    return bronze.drop(
        *(c for c in unused_columns if c not in (entity.key, entity.date_column))
    )


def get_latest_versions(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return each record's latest version for validation. Keys are trimmed before deduplication."""
    return dedup_latest(trim_strings(bronze), entity.key, entity.date_column)


def apply_rules(versions: DataFrame, entity: Entity, clock: RunClock) -> DataFrame:
    """Remove rows that fail a drop rule, flag warn rule failures and add the load timestamp."""
    entity = entity.as_of(clock.run_date)
    filtered = drop_failing(versions, entity.drop_rules)
    return add_load_timestamp(flag_rows(filtered, entity.warn_rules), clock.loaded_at)


def cleanse(
    bronze: DataFrame, entity: Entity, clock: RunClock | None = None
) -> DataFrame:
    """Build an entity's silver rows with a single shuffle.

    Rules run after deduplication. If a record's latest version fails a drop rule, the record is
    removed even if an older version was valid, so stale values are not presented as current.
    """
    return apply_rules(
        get_latest_versions(bronze, entity), entity, clock or RunClock.now()
    )


def quarantine(silver: DataFrame) -> DataFrame:
    """Return the silver rows that fail a warn rule. These rows also remain in silver."""
    return silver.filter(F.col(DQ_PASSED) == 0)


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
