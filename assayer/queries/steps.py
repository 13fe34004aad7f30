"""Queries that run each cleansing or assessment step in isolation to show its effect on a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.functions import checks
from assayer.model import Entity, Rule
from assayer.operators import cleansing, compliance, rules
from assayer.queries import dialect as sql
from assayer.queries.snapshot import Snapshot, clock
from assayer.standards.catalog import BRONZE_CATALOG
from assayer.standards.entities import (
    BILLING,
    CUSTOMERS,
    EMAIL_PATTERN,
    ORDERS,
    PAYMENT_METHODS,
    PAYMENTS,
    PRODUCTS,
)


def _read_trimmed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return cleansing.trim_strings(Snapshot(spark, data_dir).read(table))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from every string column of the bronze customers."""
    return _read_trimmed(spark, data_dir, CUSTOMERS.bronze_table)


TRIM_STRINGS_SQL = sql.CUSTOMERS.trimmed()


def column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 26 standard columns from the silver catalog, in standard order."""
    return compliance.standardize_metadata(Snapshot(spark, data_dir).catalog())


COLUMN_METADATA_SQL = f"SELECT {', '.join(sql.CATALOG_COLUMNS)} FROM ({sql.CATALOG})"


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the bronze products."""
    return cleansing.add_load_timestamp(
        Snapshot(spark, data_dir).bronze(PRODUCTS), clock(spark).loaded_at
    )


LOAD_STAMP_SQL = f"SELECT *, {sql.LOADED_AT} FROM bronze_products"


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order, before any rule is applied."""
    return cleansing.get_latest_versions(
        Snapshot(spark, data_dir).bronze(ORDERS), ORDERS
    )


DEDUP_LATEST_SQL = sql.ORDERS.latest()


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate billing transactions. They have no date, so only the tiebreaker applies."""
    return cleansing.get_latest_versions(
        Snapshot(spark, data_dir).bronze(BILLING), BILLING
    )


DEDUP_BY_KEY_SQL = sql.BILLING.latest()


def _flag_by_condition(
    spark: SparkSession, data_dir: str, entity: Entity, column: str, condition: str
) -> DataFrame:
    """Select the key and one trimmed column from bronze, and flag each row by ``condition``."""
    trimmed_df = _read_trimmed(spark, data_dir, entity.bronze_table).select(
        entity.key, column
    )
    return rules.flag_rows(trimmed_df, [Rule(column, condition)])


def _flag_by_rule_sql(
    entity: sql.EntitySql, column: str, rule: str | None = None
) -> str:
    fail_expr = entity.failures[rule] if rule else f"{column} IS NULL"
    flag_expr = f"if({fail_expr}, 0, 1) AS _dq_passed"
    return f"SELECT {entity.key}, {column}, {flag_expr} FROM ({entity.trimmed()})"


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze order has a non-null customer ID."""
    return _flag_by_condition(
        spark, data_dir, ORDERS, "customer_id", checks.not_null("customer_id")
    )


RULE_NOT_NULL_SQL = _flag_by_rule_sql(sql.ORDERS, "customer_id")


def rule_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze customer has a non-blank first name."""
    return _flag_by_condition(
        spark, data_dir, CUSTOMERS, "first_name", checks.present("first_name")
    )


RULE_PRESENT_SQL = _flag_by_rule_sql(sql.CUSTOMERS, "first_name", "first_name_present")


def rule_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze customer's email, if present, has a valid format."""
    return _flag_by_condition(
        spark, data_dir, CUSTOMERS, "email", checks.matches("email", EMAIL_PATTERN)
    )


RULE_PATTERN_SQL = _flag_by_rule_sql(sql.CUSTOMERS, "email", "email_valid_format")


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze payment's method, if present, is an allowed value."""
    condition = checks.one_of("payment_method", PAYMENT_METHODS)
    return _flag_by_condition(spark, data_dir, PAYMENTS, "payment_method", condition)


RULE_ALLOWED_VALUES_SQL = _flag_by_rule_sql(
    sql.PAYMENTS, "payment_method", "payment_method_allowed"
)


def rule_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze payment's date, if present, can be parsed."""
    return _flag_by_condition(
        spark, data_dir, PAYMENTS, "payment_date", checks.valid_date("payment_date")
    )


RULE_VALID_DATE_SQL = _flag_by_rule_sql(
    sql.PAYMENTS, "payment_date", "payment_date_valid_type"
)


def rule_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze order's date, if present, is on or before the run date."""
    condition = checks.not_future("order_date", clock(spark).run_date)
    return _flag_by_condition(spark, data_dir, ORDERS, "order_date", condition)


RULE_NOT_FUTURE_SQL = _flag_by_rule_sql(
    sql.ORDERS, "order_date", "order_date_not_future"
)


def rule_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze order's quantity, if present, is positive."""
    return _flag_by_condition(
        spark, data_dir, ORDERS, "quantity", checks.positive("quantity")
    )


RULE_POSITIVE_SQL = _flag_by_rule_sql(sql.ORDERS, "quantity", "quantity_positive")


def rule_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bronze payment's amount, if present, is non-negative."""
    return _flag_by_condition(
        spark, data_dir, PAYMENTS, "amount", checks.non_negative("amount")
    )


RULE_NON_NEGATIVE_SQL = _flag_by_rule_sql(sql.PAYMENTS, "amount", "amount_non_negative")


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze payments that pass the drop rules."""
    return rules.drop_failing(
        Snapshot(spark, data_dir).bronze(PAYMENTS), PAYMENTS.drop_rules
    )


EXPECT_DROP_SQL = f"SELECT * FROM bronze_payments WHERE {sql.PAYMENTS.usable}"


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per warn rule across all trimmed payment versions."""
    return rules.rule_metrics(
        _read_trimmed(spark, data_dir, PAYMENTS.bronze_table), PAYMENTS.warn_rules
    )


EXPECT_WARN_SQL = sql.rule_counts(sql.PAYMENTS.trimmed(), "warn", sql.PAYMENTS.failures)


def dq_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each trimmed customer version passes the warn rules."""
    return rules.flag_rows(
        _read_trimmed(spark, data_dir, CUSTOMERS.bronze_table), CUSTOMERS.warn_rules
    )


DQ_FLAG_SQL = f"SELECT *, {sql.CUSTOMERS.verdict} FROM ({sql.CUSTOMERS.trimmed()})"


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed catalog with presence flags for the seven documentation elements."""
    return compliance.with_presence_flags(
        _read_trimmed(spark, data_dir, BRONZE_CATALOG)
    )


def invalid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``presence_flags`` with each column's invalid record rate."""
    return compliance.with_invalid_rate(presence_flags(spark, data_dir))


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``invalid_rate`` with a flag for rates below the threshold."""
    return compliance.with_threshold_flag(invalid_rate(spark, data_dir))


def compliance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``threshold_flag`` with the overall compliance flag, derived from all eight flags."""
    return compliance.with_compliance(threshold_flag(spark, data_dir))


def missing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``compliance_flag`` with each row's missing compliance elements."""
    return compliance.with_missing_elements(compliance_flag(spark, data_dir))


MISSING_ELEMENTS_SQL = f"SELECT * EXCLUDE (_silver_loaded_at) FROM ({sql.CATALOG})"
COMPLIANCE_FLAG_SQL = (
    f"SELECT * EXCLUDE (missing_elements) FROM ({MISSING_ELEMENTS_SQL})"
)
THRESHOLD_FLAG_SQL = f"SELECT * EXCLUDE (is_compliant) FROM ({COMPLIANCE_FLAG_SQL})"
INVALID_RATE_SQL = f"SELECT * EXCLUDE (flag_dq_pass) FROM ({THRESHOLD_FLAG_SQL})"
PRESENCE_FLAGS_SQL = f"SELECT * EXCLUDE (dq_invalid_rate) FROM ({INVALID_RATE_SQL})"
