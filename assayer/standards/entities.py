"""The five business entities with their primary keys, quality rules and foreign keys."""

from __future__ import annotations

from assayer.functions import checks
from assayer.model import DROP, Entity, ForeignKey, Rule

# A valid email address has exactly one @, a dot in the domain and no whitespace.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Allowed values for the categorical columns.
CUSTOMER_STATUSES = ("active", "inactive", "suspended", "closed")
ORDER_STATUSES = (
    "pending",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
    "completed",
)
PAYMENT_METHODS = (
    "card",
    "credit_card",
    "debit_card",
    "paypal",
    "bank transfer",
    "bank_transfer",
    "cash",
)
PAYMENT_STATUSES = ("completed", "successful", "pending", "failed", "refunded")

# Payment statuses that indicate the funds were received.
SETTLED_STATUSES = ("completed", "successful")

# The daily failure rate must stay strictly below this threshold.
FAILURE_RATE_LIMIT = 0.10


def required(column: str) -> Rule:
    """Build a rule that drops records where the given id column is null."""
    return Rule(f"{column}_not_null", checks.not_null(column), DROP)


CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    date_column="created_date",
    rules=(
        required("customer_id"),
        Rule("first_name_present", checks.present("first_name")),
        Rule("email_valid_format", checks.matches("email", EMAIL_PATTERN)),
        Rule("country_present", checks.present("country")),
        Rule("status_allowed", checks.one_of("status", CUSTOMER_STATUSES)),
        Rule("created_date_valid_type", checks.valid_date("created_date")),
    ),
)

ORDERS = Entity(
    name="orders",
    key="order_id",
    date_column="order_date",
    rules=(
        required("order_id"),
        required("customer_id"),
        Rule("quantity_positive", checks.positive("quantity")),
        Rule("unit_price_non_negative", checks.non_negative("unit_price")),
        Rule("total_amount_non_negative", checks.non_negative("total_amount")),
        Rule("order_date_not_future", checks.not_future("order_date")),
        Rule("order_status_allowed", checks.one_of("order_status", ORDER_STATUSES)),
        Rule("order_date_valid_type", checks.valid_date("order_date")),
    ),
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    date_column="created_date",
    rules=(
        required("product_id"),
        Rule("product_name_present", checks.present("product_name")),
        Rule("unit_price_non_negative", checks.non_negative("unit_price")),
        Rule("stock_qty_non_negative", checks.non_negative("stock_quantity")),
        Rule("created_date_valid_type", checks.valid_date("created_date")),
    ),
)

PAYMENTS = Entity(
    name="payments",
    key="payment_id",
    date_column="payment_date",
    rules=(
        required("payment_id"),
        required("order_id"),
        Rule("amount_non_negative", checks.non_negative("amount")),
        Rule(
            "payment_method_allowed", checks.one_of("payment_method", PAYMENT_METHODS)
        ),
        Rule(
            "payment_status_allowed", checks.one_of("payment_status", PAYMENT_STATUSES)
        ),
        Rule("payment_date_valid_type", checks.valid_date("payment_date")),
    ),
)

BILLING = Entity(
    name="billing_transactions",
    key="transaction_id",
    rules=(required("transaction_id"), required("customer_id")),
)

ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS, PAYMENTS, BILLING)

# Only entities with warn rules can have quarantined rows.
QUARANTINED_ENTITIES = tuple(entity for entity in ENTITIES if entity.warn_rules)

CODED_COLUMNS = (
    (CUSTOMERS, {"status": CUSTOMER_STATUSES}),
    (ORDERS, {"order_status": ORDER_STATUSES}),
    (PAYMENTS, {"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES}),
)

RANGE_CHECKED_COLUMNS = (
    (ORDERS, ("quantity", "unit_price", "total_amount")),
    (PRODUCTS, ("unit_price", "stock_quantity")),
    (PAYMENTS, ("amount",)),
)

FOREIGN_KEYS = (
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ORDERS, "product_id", PRODUCTS),
    ForeignKey(PAYMENTS, "order_id", ORDERS),
    ForeignKey(BILLING, "customer_id", CUSTOMERS),
)
