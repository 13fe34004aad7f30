"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

LOADED_AT = "TIMESTAMP '2025-01-01 00:00:00' AS _silver_loaded_at"

# yyyy[-m[-d]] with optional outer whitespace. The day may be followed by a space or T and any text.
_DATE_PATTERN = (
    r"(?s)^[\x00-\x20]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20]*$"
)

# The email regex, adapted to match Java's broader semantics for whitespace and the end anchor.
EMAIL = r"^[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+(\r\n|\r|\n)?$"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def trimmed(table: str, text_columns: Iterable[str]) -> str:
    """Build a query that trims leading and trailing spaces from a table's text columns."""
    trim_exprs = ", ".join(f"trim({name}, ' ') AS {name}" for name in text_columns)
    return f"SELECT * REPLACE ({trim_exprs}) FROM {table}"


def day(expr: str) -> str:
    """Build an expression that parses a string as a date, returning null if it is invalid."""
    year, month, day_of_month = (
        f"nullif(regexp_extract({expr}, '{_DATE_PATTERN}', {i}), '')" for i in (1, 2, 3)
    )
    date_string = f"{year} || '-' || coalesce({month}, '1') || '-' || coalesce({day_of_month}, '1')"
    return f"try_cast({date_string} AS DATE)"


def rule_counts(
    query: str, severity: str, failure_conditions: Mapping[str, str]
) -> str:
    """Build a query that counts passed and failed rows per rule, given its failure condition."""
    counts_sql = union_all(f"""SELECT '{rule}' AS rule, '{severity}' AS severity,
                count(*) - count(*) FILTER ({condition}) AS passed, count(*) FILTER ({condition}) AS failed
            FROM judged""" for rule, condition in failure_conditions.items())
    return f"WITH judged AS ({query}) {counts_sql}"


def inventory(
    layer: str, table_queries: Mapping[str, str], extra_columns: str = ""
) -> str:
    """Build a query for the row and column counts of each table in a layer, given its SQL."""
    return union_all(
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS record_count,
                (SELECT count(*)::INT FROM (DESCRIBE {query})) AS column_count, {extra_columns}
            FROM ({query})""" for name, query in table_queries.items()
    )


class EntitySql(NamedTuple):
    """SQL builder holding an entity's ordered columns and its warn rules' *failure* conditions."""

    name: str
    columns: list[str]
    text_columns: list[str]
    date_column: str | None
    required: list[str]
    failures: dict[str, str]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def day(self) -> str:
        return day(self.date_column) if self.date_column else "NULL::DATE"

    @property
    def tie_rule(self) -> str:
        return ", ".join(f"{name} NULLS LAST" for name in self.columns[1:])

    @property
    def usable(self) -> str:
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required)

    @property
    def verdict(self) -> str:
        any_failed = (
            " OR ".join(f"({condition})" for condition in self.failures.values())
            or "false"
        )
        return f"CASE WHEN {any_failed} THEN 0 ELSE 1 END AS _dq_passed"

    @property
    def failed_rules(self) -> str:
        exprs = ", ".join(
            f"if({condition}, ['{rule}'], [])"
            for rule, condition in self.failures.items()
        )
        return f"flatten([{exprs}])"

    def trimmed(self, source: str | None = None) -> str:
        return trimmed(source or f"bronze_{self.name}", self.text_columns)

    def latest(self, source: str | None = None) -> str:
        return f"""
            SELECT * FROM ({self.trimmed(source)})
            QUALIFY 1 = row_number() OVER (
                PARTITION BY {self.key} ORDER BY {self.day} DESC NULLS LAST, {self.tie_rule})
        """

    def silver(self, source: str | None = None) -> str:
        latest_sql = self.latest(source)
        return f"SELECT *, {self.verdict}, {LOADED_AT} FROM ({latest_sql}) WHERE {self.usable}"


def _unparseable_date_sql(column: str) -> str:
    return f"{column} IS NOT NULL AND {day(column)} IS NULL"


CUSTOMERS = EntitySql(
    "customers",
    "customer_id first_name email country status created_date last_name phone received_at".split(),
    "first_name email country status created_date last_name phone".split(),
    "created_date",
    ["customer_id"],
    {
        "first_name_present": "coalesce(first_name, '') = ''",
        "email_valid_format": f"NOT regexp_matches(email, '{EMAIL}')",
        "country_present": "coalesce(country, '') = ''",
        "status_allowed": "lower(status) NOT IN ('active', 'inactive', 'suspended', 'closed')",
        "created_date_valid_type": _unparseable_date_sql("created_date"),
    },
)
ORDERS = EntitySql(
    "orders",
    """order_id customer_id quantity unit_price total_amount order_date order_status product_id
    received_at""".split(),
    ["order_date", "order_status"],
    "order_date",
    ["order_id", "customer_id"],
    {
        "quantity_positive": "quantity <= 0",
        "unit_price_non_negative": "unit_price < 0",
        "total_amount_non_negative": "total_amount < 0",
        "order_date_not_future": f"{_unparseable_date_sql('order_date')} OR {day('order_date')} > '2025-01-01'",
        "order_status_allowed": """lower(order_status) NOT IN
            ('pending', 'shipped', 'delivered', 'cancelled', 'returned', 'completed')""",
        "order_date_valid_type": _unparseable_date_sql("order_date"),
    },
)
PRODUCTS = EntitySql(
    "products",
    "product_id product_name unit_price stock_quantity created_date category received_at".split(),
    ["product_name", "created_date", "category"],
    "created_date",
    ["product_id"],
    {
        "product_name_present": "coalesce(product_name, '') = ''",
        "unit_price_non_negative": "unit_price < 0",
        "stock_qty_non_negative": "stock_quantity < 0",
        "created_date_valid_type": _unparseable_date_sql("created_date"),
    },
)
PAYMENTS = EntitySql(
    "payments",
    "payment_id order_id amount payment_method payment_status payment_date received_at".split(),
    ["payment_method", "payment_status", "payment_date"],
    "payment_date",
    ["payment_id", "order_id"],
    {
        "amount_non_negative": "amount < 0",
        "payment_method_allowed": """lower(payment_method) NOT IN ('card', 'credit_card',
            'debit_card', 'paypal', 'bank transfer', 'bank_transfer', 'cash')""",
        "payment_status_allowed": """lower(payment_status) NOT IN
            ('completed', 'successful', 'pending', 'failed', 'refunded')""",
        "payment_date_valid_type": _unparseable_date_sql("payment_date"),
    },
)
BILLING = EntitySql(
    "billing_transactions",
    ["transaction_id", "customer_id", "amount", "received_at"],
    ["transaction_id"],
    None,
    ["transaction_id", "customer_id"],
    {},
)
QUARANTINED = (CUSTOMERS, ORDERS, PRODUCTS, PAYMENTS)
ENTITIES = (*QUARANTINED, BILLING)

CATALOG_COLUMNS = """
    column_id column_name column_desc term_name term_description security_classification
    critical_data_element_flag pii_flag term_subdomain data_steward table_id table_name table_desc
    table_owner_in_source schema_id schema_name database_id database_name system_id system_name
    location total_record_count invalid_record_count tag_name tag_value certification_level
""".split()
CATALOG_TEXT = [
    c for c in CATALOG_COLUMNS if not c.endswith(("_id", "_count", "element_flag"))
]

# Maps each compliance flag to its label in missing_elements.
FLAGS = {
    "flag_table_desc": "table_description",
    "flag_column_desc": "column_description",
    "flag_term_name": "term_name",
    "flag_data_steward": "data_steward",
    "flag_security_classification": "security_classification",
    "flag_source_system_tag": "source_system_tag",
    "flag_pii_flag": "pii_flag",
    "flag_dq_pass": "data_quality_below_threshold",
}
QUALITY_SCORE = f"({' + '.join(FLAGS)}) * 12.5::DOUBLE AS quality_score"


def assessed(source: str = "bronze_metadata") -> str:
    """Build a query for the silver rows of a catalog extract, including compliance flags."""
    missing_exprs = ", ".join(
        f"CASE {flag} WHEN 0 THEN '{label}' END" for flag, label in FLAGS.items()
    )
    return f"""
        SELECT *, least({", ".join(FLAGS)}) AS is_compliant,
            concat_ws(', ', {missing_exprs}) AS missing_elements, {LOADED_AT}
        FROM (
            SELECT *,
                if(table_desc <> '', 1, 0) AS flag_table_desc,
                if(column_desc <> '', 1, 0) AS flag_column_desc,
                if(term_name <> '', 1, 0) AS flag_term_name,
                if(data_steward <> '', 1, 0) AS flag_data_steward,
                if(security_classification <> '', 1, 0) AS flag_security_classification,
                if(tag_name <> '', 1, 0) AS flag_source_system_tag,
                if(pii_flag IS NULL, 0, 1) AS flag_pii_flag,
                if(total_record_count > 0, invalid_record_count / total_record_count, NULL)
                    AS dq_invalid_rate,
                if(dq_invalid_rate < 0.1, 1, 0) AS flag_dq_pass
            FROM ({trimmed(source, CATALOG_TEXT)}))
    """


CATALOG = assessed()
