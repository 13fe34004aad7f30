"""Suggest data quality rules by profiling the values of each column.

Candidate rules are derived from column statistics: the fill rate, plus either percentiles or the
most frequent values and shapes. Each candidate is then evaluated for an exact failure count.
Conditions are SQL expressions that can be used with ``Rule`` and ``proposed_rule_impact``.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from assayer.frames import explode_rows, create_small_df
from assayer.functions import checks
from assayer.functions.sql_text import literal, literals, quoted
from assayer.model import Entity, Rule
from assayer.operators.cleansing import trim_strings
from assayer.operators.rules import rule_metrics
from assayer.operators.skew import sketch
from assayer.sources.scratch import ScratchDirectory

SKIPPED = "skipped"

# An allowed value is flagged as rare if its count is below this fraction of the mean value count.
_RARE_SHARE = 0.1

# Margin allowed beyond the 1st and 99th percentiles, as a multiple of the range between them.
_RANGE_MARGIN = 2

# In a shape, "a" stands for a run of letters and "9" for a run of digits.
_CHAR_CLASS_PATTERNS = {"a": r"\p{L}+", "9": "[0-9]+"}


@dataclass(frozen=True)
class Evidence:
    """Thresholds that the data must meet for a rule to be suggested.

    A column's *profile* is its most frequent values, taken in order until they cover
    ``value_coverage`` of its populated cells, including ties. Shapes are profiled the same way,
    using ``shape_coverage``. Values and shapes seen fewer than ``min_count`` times are excluded.
    A profile becomes a rule if at least ``min_support`` of the rows pass and it has at most
    ``max_values`` values or ``max_shapes`` shapes, since a longer rule would overfit the data.
    Columns with fewer than ``min_cells`` populated cells are skipped.
    """

    min_support: float = 0.95
    value_coverage: float = 0.9995
    shape_coverage: float = 0.97
    min_count: int = 3
    max_values: int = 1000
    max_shapes: int = 30
    min_cells: int = 50


class CandidateRule(NamedTuple):
    """A rule to evaluate. If it has no condition, ``note`` explains why the column was skipped."""

    column: str
    kind: str
    condition: str | None
    note: str | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.kind}"


class _TraitProfile(NamedTuple):
    """The number of frequent traits, the cells they cover and, if few enough, per-trait counts."""

    size: int = 0
    cells: int = 0
    traits: Sequence[tuple[str, int]] = ()


def suggest_rules(
    bronze_df: DataFrame,
    entity: Entity,
    thresholds: Evidence = Evidence(),
    exclude_columns: Collection[str] = ("received_at",),
) -> DataFrame:
    """Suggest rules that nearly all raw rows already pass after trimming.

    ``kind`` is required, allowed_values, valid_date, pattern or range. If no rule can be inferred
    from a column's values, it gets a row of kind ``skipped`` with the reason in ``note``. Rare
    codes are indistinguishable from frequent typos, so the note of an allowed_values rule lists its
    rare values for review. ``column_has_rule`` is 0 for columns the entity does not check yet.
    """
    trimmed_df = trim_strings(bronze_df).drop(*exclude_columns)
    candidates = list(_generate_candidates(trimmed_df, thresholds))
    candidates_df = create_small_df(
        bronze_df.sparkSession,
        [(c.name, *c, int(entity.checks(c.column))) for c in candidates],
        "rule string, column_name string, kind string, condition string, note string, "
        "column_has_rule int",
    )
    metrics_df = rule_metrics(
        trimmed_df, [Rule(c.name, c.condition) for c in candidates if c.condition]
    )
    low_support = F.col("support") < thresholds.min_support
    return (
        candidates_df.join(metrics_df.drop("severity"), "rule", "left")
        .withColumn("support", F.expr("try_divide(passed, passed + failed)"))
        .withColumn("kind", F.when(low_support, SKIPPED).otherwise(F.col("kind")))
        .withColumn(
            "note",
            F.when(low_support, "too many rows would fail").otherwise(F.col("note")),
        )
    )


def _generate_candidates(
    df: DataFrame, thresholds: Evidence
) -> Iterator[CandidateRule]:
    row_count, *summaries = sketch(
        df, "count(*)", *map(_summary_sql, df.schema)
    ).first()
    text_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    profiles = (
        _profile_text_columns(df, text_columns, thresholds) if text_columns else {}
    )
    for column, (populated_count, percentiles) in zip(df.columns, summaries):
        if populated_count < thresholds.min_cells:
            yield CandidateRule(
                column, SKIPPED, None, f"only {populated_count} cells are filled"
            )
            continue
        if populated_count >= thresholds.min_support * row_count:
            check = checks.present if column in text_columns else checks.not_null
            yield CandidateRule(column, "required", check(column))

        if percentiles:
            yield CandidateRule(
                column, "range", checks.between(column, *_estimate_bounds(*percentiles))
            )
        elif column in text_columns:
            yield _suggest_text_rule(
                column, profiles[column], thresholds.min_support * populated_count
            )
        else:
            yield CandidateRule(
                column, SKIPPED, None, "its values are neither text nor measures"
            )


def _suggest_text_rule(
    column: str, profiles: Mapping[str, _TraitProfile], min_covered: float
) -> CandidateRule:
    date, value, shape = (
        profiles.get(kind, _TraitProfile()) for kind in ("date", "value", "shape")
    )
    if date.cells >= min_covered:
        return CandidateRule(column, "valid_date", checks.valid_date(column))
    if value.cells >= min_covered and value.traits:
        counts = dict(value.traits)
        rare_values = [
            text
            for text, n in counts.items()
            if n < _RARE_SHARE * value.cells / value.size
        ]
        note = f"rare: {literals(rare_values)}" if rare_values else None
        return CandidateRule(
            column, "allowed_values", checks.one_of(column, counts), note
        )
    if shape.cells >= min_covered and shape.traits:
        return CandidateRule(
            column,
            "pattern",
            checks.matches(column, _shapes_to_regex(dict(shape.traits))),
        )
    reason = f"{value.size} values cover {value.cells} cells, and {shape.size} shapes {shape.cells}"
    return CandidateRule(column, SKIPPED, None, reason)


def _summary_sql(field: StructField) -> str:
    """Build the SQL aggregate for a column's populated count, plus percentiles for a measure."""
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"struct(count_if({name} <> ''), NULL)"
    if not isinstance(field.dataType, NumericType) or field.name.endswith("_id"):
        return f"struct(count({name}), NULL)"
    # The bound excludes NaN and infinities, and leaves headroom for the range margin.
    finite_sql = f"if(abs(double({name})) < 1e300, double({name}), NULL)"
    return f"struct(count({name}), percentile_approx({finite_sql}, array(0.01, 0.05, 0.99)))"


def _count_traits(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Count cells (``n``) per column ``name`` and ``trait``: a value, a shape or a date marker.

    Cells are aggregated by value first, so each distinct string is evaluated only once.
    """
    shape_sql = "text"
    for symbol, pattern in _CHAR_CLASS_PATTERNS.items():
        shape_sql = f"regexp_replace({shape_sql}, {literal(pattern)}, '{symbol}')"
    traits = {
        "value": "lower(text)",
        "shape": shape_sql,
        "date": "if(contains(text, '-') AND try_to_date(text) IS NOT NULL, 'date', NULL)",
    }
    return (
        df.select(
            explode_rows(
                {"name": literal(name), "text": quoted(name)} for name in text_columns
            )
        )
        .filter("text <> ''")
        .groupBy("name", "text")
        .count()
        .select(
            "*",
            explode_rows(
                {"kind": literal(kind), "trait": traits[kind]} for kind in traits
            ),
        )
        .filter("trait IS NOT NULL")
        .groupBy("name", "kind", "trait")
        .agg(F.sum("count").alias("n"))
    )


def _profile_text_columns(
    df: DataFrame, text_columns: Sequence[str], thresholds: Evidence
) -> dict[str, dict]:
    """Return a profile for each text column and trait kind.

    Traits with the same frequency are aggregated together, so the running total is computed over
    distinct counts rather than distinct values: at most a million rows for 10^12 cells.
    """
    group_keys = ["name", "kind"]
    window = Window.partitionBy(*group_keys)
    preceding_cells = F.sum("cells").over(window.orderBy(F.desc("n"))) - F.col("cells")
    is_shape = F.col("kind") == "shape"
    coverage = F.when(is_shape, thresholds.shape_coverage).otherwise(
        thresholds.value_coverage
    )
    max_traits = F.when(is_shape, thresholds.max_shapes).otherwise(
        thresholds.max_values
    )
    trait_entry = F.when(F.col("size") <= max_traits, F.struct("trait", "n"))
    with ScratchDirectory(df.sparkSession, "traits") as scratch:
        counts_df = scratch.keep(_count_traits(df, text_columns))
        cutoffs_df = (
            counts_df.groupBy(*group_keys, "n")
            .agg(F.count("*").alias("size"), F.sum("n").alias("cells"))
            .withColumn(
                "needed", preceding_cells < coverage * F.sum("cells").over(window)
            )
            .filter(F.col("needed") & (F.col("n") >= thresholds.min_count))
            .groupBy(*group_keys)
            .agg(
                F.min("n").alias("rarest"),
                *(F.sum(c).alias(c) for c in ("size", "cells")),
            )
        )
        # Safe to broadcast: there are at most three cutoff rows per column.
        profile_rows = (
            counts_df.join(F.broadcast(cutoffs_df), group_keys)
            .filter("n >= rarest")
            .groupBy(*group_keys, "size", "cells")
            .agg(F.sort_array(F.collect_list(trait_entry)))
            .collect()
        )
    profiles = defaultdict(dict)
    for name, kind, *profile_fields in profile_rows:
        profiles[name][kind] = _TraitProfile(*profile_fields)
    return profiles


def _shapes_to_regex(shapes: Collection[str]) -> str:
    """Build a regex that matches exactly the values with one of the given shapes."""
    patterns = (
        "".join(_CHAR_CLASS_PATTERNS.get(char) or re.escape(char) for char in shape)
        for shape in shapes
    )
    return f"^(?:{'|'.join(patterns)})$"


def _estimate_bounds(p01: float, p05: float, p99: float) -> tuple[float, float]:
    """Return padded bounds to two significant figures, clamped at zero if negatives are rare."""
    margin = _RANGE_MARGIN * (p99 - p01)
    lower = max(p01 - margin, 0.0) if p05 >= 0 else p01 - margin
    return _round_to_two_sig_figs(lower, math.floor), _round_to_two_sig_figs(
        p99 + margin, math.ceil
    )


def _round_to_two_sig_figs(number: float, round_fn: Callable[[float], int]) -> float:
    """Round to two significant figures, in the direction given by ``round_fn``."""
    mantissa, exponent = f"{number:.12e}".split("e")
    return float(f"{round_fn(float(mantissa + 'e1'))}e{int(exponent) - 1}")
