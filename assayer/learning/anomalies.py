"""Anomaly scoring for orders that pass every rule but are unusual for their product or customer."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.numeric import is_finite
from assayer.operators.rules import DQ_PASSED
from assayer.operators.skew import HotKeys, salted_join, sketch
from assayer.sources.scratch import ScratchDirectory, MaterializedResult, materialize

SIGNALS = ("price", "quantity", "total")

# 90% of a normal distribution lies within this many standard deviations of the mean.
_NORMAL_P90 = 1.645

# Prices and totals are mostly exact. Without a minimum spread, a one-cent difference is an outlier.
_MIN_SPREAD = math.log(1.1)

# Zero is infinitely far away on a log scale. Clamping keeps scores finite; the reported factors
# are not clamped.
_MAX_FACTOR = 1e6


def order_anomaly_scores(
    orders: DataFrame, products: DataFrame, threshold: float = 5.0, min_history: int = 5
) -> DataFrame:
    """Compute an anomaly score for each silver order that passes its data quality rules.

    Three factors give the ratio of an actual value to its baseline:

    - ``price_factor``: unit price over the product's median price;
    - ``quantity_factor``: quantity over the customer's median. Only high values affect the score;
    - ``total_factor``: total over quantity times unit price.

    A median is preferred when based on at least ``min_history`` orders. ``price_basis`` names the
    first available baseline: ``history``, ``list_price``, ``short_history`` (two or more orders) or
    ``none``, in which case the price is not checked. Likewise, ``quantity_basis`` is ``customer``,
    ``product``, ``all_orders`` or ``none``.

    ``anomaly_score`` is the largest absolute log factor, scaled by that signal's spread across all
    orders. At or above ``threshold``, ``is_anomaly`` is 1 and ``reason`` names the first signal to
    reach it, since an incorrect price or quantity also makes the total look wrong. Medians and
    percentiles are used throughout to keep the baselines robust to outliers.
    """
    with ScratchDirectory(orders.sparkSession, "passing_orders") as scratch:
        valid_orders = orders.filter(f"{DQ_PASSED} = 1").select(
            "order_id",
            "customer_id",
            "product_id",
            "quantity",
            "unit_price",
            "total_amount",
        )
        enriched_df = _with_factors(
            scratch.keep_counted(valid_orders), products, min_history
        )
        factors_df = materialize(enriched_df, "factors")

    deviations = {signal: _abs_log_deviation(signal) for signal in SIGNALS}
    p90 = sketch(
        factors_df.select(*(deviations[signal].alias(signal) for signal in SIGNALS)),
        *(f"percentile_approx({signal}, 0.9) AS {signal}" for signal in SIGNALS),
    ).first()
    spreads = {
        signal: max((p90[signal] or 0) / _NORMAL_P90, _MIN_SPREAD) for signal in SIGNALS
    }
    scores = {signal: deviations[signal] / spreads[signal] for signal in SIGNALS}
    reason = F.coalesce(
        *(F.when(score >= threshold, signal) for signal, score in scores.items())
    )
    return factors_df.withColumns(
        {
            "anomaly_score": F.greatest(*scores.values(), F.lit(0.0)),
            "is_anomaly": reason.isNotNull().cast("int"),
            "reason": reason,
        }
    )


def _with_factors(
    orders: MaterializedResult, products: DataFrame, min_history: int
) -> DataFrame:
    def positive_or_null(column: str) -> Column:
        return F.when(
            is_finite(column) & (F.col(column) > 0), F.col(column).cast("double")
        )

    def median(column: str, min_count: int = min_history) -> Column:
        has_min_count = F.count(positive_or_null(column)) >= min_count
        return F.when(
            has_min_count, F.percentile_approx(positive_or_null(column), 0.5, 200)
        )

    product_baselines = (
        orders.rows.groupBy("product_id")
        .agg(
            median("unit_price").alias("history"),
            median("unit_price", min_count=2).alias("short_history"),
            median("quantity").alias("product"),
        )
        .join(
            products.select(
                "product_id", positive_or_null("unit_price").alias("list_price")
            ),
            "product_id",
            "left",
        )
    )
    customer_baselines = (
        orders.rows.groupBy("customer_id")
        .agg(median("quantity").alias("customer"))
        .dropna()
    )
    (median_quantity,) = sketch(
        orders.rows, "double(percentile_approx(quantity, 0.5))"
    ).first()

    hot_keys = HotKeys(orders.rows, ["product_id", "customer_id"], orders.size)
    joined_df = salted_join(
        orders.rows, product_baselines, "product_id", "left", hot_keys
    )
    joined_df = salted_join(
        joined_df, customer_baselines, "customer_id", "left", hot_keys
    )

    prices = {
        basis: F.col(basis) for basis in ("history", "list_price", "short_history")
    }
    quantities = {basis: F.col(basis) for basis in ("customer", "product")}
    quantities["all_orders"] = F.lit(median_quantity)
    expected_price = F.coalesce(*prices.values())
    expected_qty = F.coalesce(*quantities.values())
    return joined_df.select(
        *orders.rows.columns,
        expected_price.alias("usual_price"),
        _first_available_basis(prices).alias("price_basis"),
        expected_qty.alias("usual_quantity"),
        _first_available_basis(quantities).alias("quantity_basis"),
        _factor("unit_price", expected_price).alias("price_factor"),
        _factor("quantity", expected_qty).alias("quantity_factor"),
        _factor("total_amount", F.expr("double(quantity) * unit_price")).alias(
            "total_factor"
        ),
    )


def _first_available_basis(baselines: dict[str, Column]) -> Column:
    names = (F.when(value.isNotNull(), basis) for basis, value in baselines.items())
    return F.coalesce(*names, F.lit("none"))


def _factor(column: str, expected: Column) -> Column:
    """Return actual / expected: null if either is null, or infinity if the ratio is undefined."""
    actual = F.col(column).cast("double")
    return (
        F.when(actual.isNull() | expected.isNull(), None)
        .when(~is_finite(actual) | ~is_finite(expected), math.inf)
        .when(actual == expected, 1.0)
        .otherwise(F.coalesce(F.try_divide(actual, expected), F.lit(math.inf)))
    )


def _abs_log_deviation(signal: str) -> Column:
    factor = F.col(f"{signal}_factor")
    min_factor = 1.0 if signal == "quantity" else 1 / _MAX_FACTOR
    clamped = F.least(F.greatest(factor, F.lit(min_factor)), F.lit(_MAX_FACTOR))
    return F.when(factor.isNotNull(), F.abs(F.log(clamped)))
