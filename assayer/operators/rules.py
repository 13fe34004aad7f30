"""Apply data quality rules: drop or flag failing rows, list failed rules and collect metrics."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayer.functions.sql_text import literal
from assayer.model import Rule

DQ_PASSED = "_dq_passed"
RULE_COUNT_SCHEMA = "rule string, severity string, passed bigint, failed bigint"


class InvalidRuleError(ValueError):
    """Raised when a rule's condition cannot be evaluated against its target table."""


class RuleCount(NamedTuple):
    rule: str
    severity: str
    passed: int
    failed: int


def fails(rule: Rule) -> Column:
    """Return whether a row fails the rule. Never null."""
    return ~passes_all([rule])


def passes_all(rules: Iterable[Rule]) -> Column:
    """Return whether a row passes every rule. Never null, and true if there are no rules."""
    return F.coalesce(_conjunction(rules), F.lit(False))


def failed_rules(rules: Iterable[Rule]) -> Column:
    """Return an array of each row's failed rule names, in the order of ``rules``."""
    names = F.array(*(F.when(fails(rule), rule.name) for rule in rules))
    return F.array_compact(names.cast("array<string>"))


def drop_failing(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.filter(_conjunction(rules))


def flag_rows(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add ``_dq_passed``: 1 if the row passes every rule, else 0."""
    return df.withColumn(DQ_PASSED, passes_all(rules).cast("int"))


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with comma-separated rule names in ``failed_rules``."""
    names = F.array_join(failed_rules(rules), ", ")
    return df.filter(~passes_all(rules)).withColumn("failed_rules", names)


def rule_metrics(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(rule, severity, passed, failed)`` per rule and ``by`` group in a single pass."""
    structs = ", ".join(
        f"struct({literal(rule.name)}, {literal(rule.severity)},"
        f" passed_{index} AS passed, total - passed_{index} AS failed)"
        for index, rule in enumerate(rules)
    )
    metrics = F.expr(f"array({structs})").cast(f"array<struct<{RULE_COUNT_SCHEMA}>>")
    # Evaluate rules in a separate projection: streaming aggregates do not allow current_date().
    evaluated, result_rules = _with_rule_results(df, rules)
    return (
        evaluated.groupBy(*by)
        .agg(*_rule_count_exprs(result_rules))
        .select(*by, F.inline(metrics))
    )


class RuleMetricsCollector:
    """Collects rule pass/fail counts during a write, avoiding an extra pass over the data.

    Use one collector per action: call ``watch``, write the result, then call ``counts``.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._observation = Observation()

    def watch(
        self,
        df: DataFrame,
        then: Callable[[DataFrame, tuple[Rule, ...]], DataFrame] = lambda df, _: df,
    ) -> DataFrame:
        """Return the DataFrame with an observation attached that counts rule results.

        Pass any transformation that applies the same rules as ``then``. It receives the observed
        DataFrame and copies of the rules that reuse the computed results to avoid re-evaluation.
        """
        evaluated, result_rules = _with_rule_results(df, self._rules)
        observed = evaluated.observe(
            self._observation, *_rule_count_exprs(result_rules)
        )
        return then(observed, result_rules).drop(
            *(rule.condition for rule in result_rules)
        )

    def counts(self) -> list[RuleCount]:
        metrics = self._observation.get
        pass_counts = (metrics[f"passed_{index}"] for index in range(len(self._rules)))
        return [
            RuleCount(rule.name, rule.severity, count, metrics["total"] - count)
            for rule, count in zip(self._rules, pass_counts)
        ]


def validate_rules(df: DataFrame, rules: Iterable[Rule]) -> None:
    """Raise ``InvalidRuleError`` if a rule is not a boolean condition on ``df``. Reads no data."""
    # Filtering df directly could also resolve columns that an earlier transformation dropped.
    empty_df = df.sparkSession.createDataFrame([], df.schema)
    for rule in rules:
        try:
            drop_failing(empty_df, [rule])
        except AnalysisException as error:
            if (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                reason = f"names the unknown column {error.getMessageParameters()['objectName']}"
            else:
                reason = f"is not a valid condition: {error.getMessage()}"
            raise InvalidRuleError(f"rule {rule.name} {reason}") from error


def _conjunction(rules: Iterable[Rule]) -> Column:
    conditions = [_condition(rule) for rule in rules]
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def _condition(rule: Rule) -> Column:
    return F.expr(rule.condition) if isinstance(rule.condition, str) else rule.condition


def _with_rule_results(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, tuple[Rule, ...]]:
    """Return ``df`` with a result column per rule, and the rules rewritten to use those columns."""
    result_rules = tuple(
        replace(rule, condition=f"_outcome_{i}") for i, rule in enumerate(rules)
    )
    columns = {
        result_rule.condition: _condition(rule)
        for result_rule, rule in zip(result_rules, rules)
    }
    return df.withColumns(columns), result_rules


def _rule_count_exprs(rules: Sequence[Rule]) -> list[Column]:
    pass_counts = (
        F.count_if(_condition(rule)).alias(f"passed_{i}")
        for i, rule in enumerate(rules)
    )
    return [F.count("*").alias("total"), *pass_counts]
