"""Tests for built-in data quality checks and the operators that apply rule sets."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayer import DROP, Rule
from assayer.functions import checks
from assayer.functions.sql_text import literal, literals
from assayer.operators import rules
from assayer.operators.cleansing import cleanse
from assayer.operators.violations import proposed_rule_impact
from assayer.standards.entities import EMAIL_PATTERN, ORDERS
from tests.comparing import to_multiset, values
from tests.rows import CLOCK, make_df, table

POSITIVE_RULE = Rule("positive", "x > 0")
SMALL_RULE = Rule("small", "x < 5", DROP)


@pytest.fixture
def numbers(spark):
    return make_df([(1,), (9,), (-1,), (None,)], "x int")


@pytest.mark.parametrize(
    ("condition", "data_type", "passing", "failing"),
    [
        (checks.not_null("a b"), "string", ["", " "], [None]),
        (checks.present("a b"), "string", ["x", "\t", "\xa0"], [None, "", "  "]),
        (checks.present("a b"), "bigint", [0], [None]),
        (
            checks.matches("a b", EMAIL_PATTERN),
            "string",
            [None, "a@b.c", "ss@ss.ss", "a@b.c\n"],
            ["", "a@b", "a b@c.d", "a@b@c.d", "a@bxc"],
        ),
        (
            checks.one_of("a b", ["Cash", "o'k"]),
            "string",
            [None, "CASH", "O'K"],
            ["", "cash "],
        ),
        (
            checks.valid_date("a b"),
            "string",
            [None, "2024", "2024-3-5", "2024-02-29T99", "9999-12-31"],
            ["", "2023-02-29", "05/03/2024", "soon"],
        ),
        (
            checks.not_future("a b", date(2025, 1, 1)),
            "string",
            [None, "2025-01-01 23:00"],
            ["2025-01-02", "junk"],
        ),
        (checks.not_future("a b"), "string", ["2000-01-01"], ["9999-01-01"]),
        (checks.positive("a b"), "bigint", [None, 1], [0, -1]),
        (checks.positive("a b"), "string", ["1.5"], ["abc", ""]),
        (checks.non_negative("a b"), "double", [None, 0.0, -0.0, nan], [-0.01]),
        (
            checks.between("a b", -0.5, 1e20),
            "double",
            [None, -0.5, 1e20],
            [-0.6, 2e20, nan],
        ),
    ],
)
def test_builtin_checks(either_sql_mode, condition, data_type, passing, failing):
    df = make_df([(value,) for value in passing + failing], f"`a b` {data_type}")
    flags = values(rules.flag_rows(df, [Rule("check", condition)]), "_dq_passed")
    assert flags == [1] * len(passing) + [0] * len(failing)


def test_null_condition_counts_as_failure_in_all_operators(numbers):
    rule_set = [POSITIVE_RULE, SMALL_RULE]
    assert values(rules.drop_failing(numbers, rule_set), "x") == [1]
    assert values(rules.flag_rows(numbers, rule_set), "_dq_passed") == [1, 0, 0, 0]
    assert to_multiset(rules.failing_rows(numbers, rule_set)) == to_multiset(
        [(9, "small"), (-1, "positive"), (None, "positive, small")]
    )
    assert to_multiset(rules.rule_metrics(numbers, rule_set)) == to_multiset(
        [("positive", "warn", 2, 2), ("small", "drop", 2, 2)]
    )


def test_empty_rule_set_passes_all_rows(numbers):
    assert values(rules.flag_rows(numbers, []), "_dq_passed") == [1, 1, 1, 1]
    assert rules.drop_failing(numbers, []).count() == 4
    assert rules.failing_rows(numbers, []).isEmpty()
    assert rules.rule_metrics(numbers, []).isEmpty()


def test_rule_accepts_column_expression(numbers):
    column_rule = Rule("odd", F.abs("x") == 1).as_of(date(2025, 1, 1))
    assert values(rules.drop_failing(numbers, [column_rule]), "x") == [1, -1]


def test_metrics_collector_counts_rows_filtered_out_downstream(numbers):
    collector = rules.RuleMetricsCollector([POSITIVE_RULE, SMALL_RULE])
    assert len(collector.watch(numbers).filter("x = 1").collect()) == 1
    assert collector.counts() == [("positive", "warn", 2, 2), ("small", "drop", 2, 2)]


@pytest.mark.parametrize(
    ("condition", "complaint"),
    [
        ("discount < 1", "names the unknown column `discount`"),
        ("_preference = 1", "names the unknown column `_preference`"),
        ("quantity + 1", "is not a valid condition"),
        ("quantity >", "is not a valid condition"),
        ("max(quantity) > 1", "is not a valid condition"),
    ],
)
def test_invalid_proposed_rule_raises_error_with_rule_name(spark, condition, complaint):
    silver_df = cleanse(table("orders", {}), ORDERS, CLOCK)
    proposed_rules = [Rule("fine", "quantity > 0"), Rule("broken", condition)]
    with pytest.raises(rules.InvalidRuleError, match=f"rule broken {complaint}"):
        proposed_rule_impact(silver_df, "order_id", proposed_rules)


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="fatal"):
        Rule("any", "true", "fatal")


@settings(max_examples=15, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1))
@example(texts=["it's", "\\", "\\u0041", "\\%", "${spark.master}", "a''b", "-- /*"])
def test_string_literals_round_trip(spark, texts):
    assert spark.range(1).selectExpr(f"array({literals(texts)})").first()[0] == texts


@pytest.mark.parametrize(
    "value",
    [None, True, -(2**63), 1e-7, date(2024, 2, 29), datetime(2024, 3, 10, 2, 30, 0, 5)],
)
def test_non_string_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).toArrow()[0].to_pylist() == [value]
