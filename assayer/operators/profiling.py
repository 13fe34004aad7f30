"""Data profiling for raw tables: exact column statistics and single-pass approximate sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import explode_rows, create_small_df
from assayer.functions.numeric import is_finite
from assayer.functions.sql_text import literal, literals, quoted
from assayer.operators.skew import frequent_items, sketch


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts for each column.

    String columns also get blank counts, untrimmed counts and a maximum length.

    The table is scanned once. Cells are pre-aggregated by value, so each distinct value is shuffled
    once per task and evaluated once, and no column has to fit in a single partition.
    """
    types = dict(df.dtypes)
    field_by_type = {
        data_type: "text" if data_type == "string" else f"value_{index}"
        for index, data_type in enumerate(["string", *types.values()])
    }
    unpivoted = df.select(
        explode_rows(
            {
                "position": literal(position),
                "filled": f"{quoted(name)} IS NOT NULL",
                **{
                    field: f"cast(NULL AS {data_type})"
                    for data_type, field in field_by_type.items()
                },
                field_by_type[types[name]]: quoted(name),
            }
            for position, name in enumerate(types)
        )
    )
    stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(F.count("*").alias("n"))
        .groupBy("position")
        .agg(
            F.expr("sum(n) AS cells"),
            F.expr("sum(n) FILTER (WHERE NOT filled) AS nulls"),
            F.expr("count_if(filled) AS different"),
            F.expr("sum(n) FILTER (WHERE trim(text) = '') AS blanks"),
            F.expr("sum(n) FILTER (WHERE trim(text) <> text) AS padded"),
            F.expr("max(length(text)) AS max_length"),
        )
    )
    column_metadata = create_small_df(
        df.sparkSession,
        [
            (position, name, types[name] == "string")
            for position, name in enumerate(types)
        ],
        "position int, column_name string, is_text boolean",
    )
    return column_metadata.join(stats, "position", "left").selectExpr(
        "column_name",
        "coalesce(cells, 0) AS record_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "if(is_text, coalesce(blanks, 0), NULL) AS blank_count",
        "if(is_text, coalesce(padded, 0), NULL) AS untrimmed_count",
        "max_length",
    )


def approx_cardinality(df: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate each column's distinct count using HyperLogLog with ``2 ** precision`` registers.

    The default has a standard error of 0.6%. Values are hashed first, because the sketch supports
    only some data types and ignores empty strings.
    """
    agg_exprs = (
        f"struct(count({name}) AS filled, hll_sketch_estimate(hll_sketch_agg("
        f"if({name} IS NULL, NULL, xxhash64({name})), {precision})) AS different) AS column_{index}"
        for index, name in enumerate(map(quoted, df.columns))
    )
    unpivot_expr = explode_rows(
        {
            "column_name": literal(name),
            "non_null_count": f"column_{index}.filled",
            "distinct_estimate": f"least(column_{index}.different, column_{index}.filled)",
        }
        for index, name in enumerate(df.columns)
    )
    return sketch(df, *agg_exprs).select(unpivot_expr)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each column's finite values, without interpolation."""
    doubles = (F.col(quoted(name)).try_cast("double") for name in columns)
    finite_values = df.select(
        *(F.when(is_finite(x), x).alias(f"x_{i}") for i, x in enumerate(doubles))
    )
    probabilities = literals(percentile / 100 for percentile in percentiles)
    agg_exprs = (
        f"struct(count({alias}) AS used,"
        f" percentile_approx({alias}, array({probabilities}), {int(1 / rank_error)}) AS found) AS {alias}"
        for alias in finite_values.columns
    )
    unpivot_expr = explode_rows(
        {
            "column_name": literal(name),
            "percent": literal(percentile),
            "value_count": f"{alias}.used",
            "quantile_value": f"{alias}.found[{position}]",
        }
        for name, alias in zip(columns, finite_values.columns)
        for position, percentile in enumerate(percentiles)
    )
    return sketch(finite_values, *agg_exprs).select(unpivot_expr)


def approx_hot_ids(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find ids whose share of a column's non-null values exceeds ``support``, with estimated counts.

    There are no false negatives. An id's share is overestimated by at most ``support / 4``, so ids
    slightly below the threshold may also be returned.
    """
    agg_exprs = (
        f"struct(count({name}) AS filled, {frequent_items(name, support / 2)} AS top) AS ids_{index}"
        for index, name in enumerate(map(quoted, columns))
    )
    unpivot_expr = explode_rows(
        {
            "column_name": literal(name),
            "filled": f"ids_{index}.filled",
            "top": f"ids_{index}.top",
        }
        for index, name in enumerate(columns)
    )
    return (
        sketch(df, *agg_exprs)
        .select(unpivot_expr)
        .select("column_name", F.inline("top"), "filled")
        .toDF("column_name", "id_value", "estimated_rows", "value_count")
        .filter(F.col("estimated_rows") >= F.col("value_count") * support)
    )
