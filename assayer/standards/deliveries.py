"""CSV layouts for the six sources: field names and types, in file order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from assayer.model import Entity
from assayer.standards.catalog import CATALOG_RULES, STANDARD_FIELDS

LAYOUTS = {
    "metadata": {"export_row": "bigint", **STANDARD_FIELDS, "data_type": "string"},
    "customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "email": "string",
        "country": "string",
        "status": "string",
        "created_date": "string",
        "last_name": "string",
        "phone": "string",
    },
    "orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "quantity": "bigint",
        "unit_price": "double",
        "total_amount": "double",
        "order_date": "string",
        "order_status": "string",
        "product_id": "bigint",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "unit_price": "double",
        "stock_quantity": "bigint",
        "created_date": "string",
        "category": "string",
    },
    "payments": {
        "payment_id": "bigint",
        "order_id": "bigint",
        "amount": "double",
        "payment_method": "string",
        "payment_status": "string",
        "payment_date": "string",
    },
    "billing_transactions": {
        "transaction_id": "string",
        "customer_id": "bigint",
        "amount": "double",
    },
}

# Required beyond the fields its rules check: the catalog key and the invalid-rate and label inputs.
_REQUIRED_CATALOG_FIELDS = (
    "column_id",
    "column_name",
    "total_record_count",
    "invalid_record_count",
)


def get_required_fields(
    entities: Iterable[Entity], layouts: Mapping[str, Iterable[str]] = LAYOUTS
) -> dict[str, list[str]]:
    """Return, per source, the fields that every file must contain because keys or rules use them."""
    validated_fields = [
        name for name in STANDARD_FIELDS if any(r.mentions(name) for r in CATALOG_RULES)
    ]
    required_fields = {"metadata": [*_REQUIRED_CATALOG_FIELDS, *validated_fields]}
    for entity in entities:
        validated_fields = filter(entity.checks, layouts.get(entity.name, ()))
        entity_fields = [entity.key, entity.date_column, *validated_fields]
        required_fields[entity.name] = list(dict.fromkeys(filter(None, entity_fields)))
    return required_fields
