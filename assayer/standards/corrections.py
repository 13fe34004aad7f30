"""Corrections approved by data stewards."""

from __future__ import annotations

from assayer.operators.corrections import Corrections

CORRECTIONS = Corrections(
    # Map misspellings and source system codes to their canonical values.
    values={
        "status": {"actve": "active"},
        "order_status": {
            "canceled": "cancelled",
            "shiped": "shipped",
            "shp": "shipped",
            "dlv": "delivered",
        },
        "payment_method": {"credit card": "credit_card"},
        "payment_status": {"success": "successful"},
    },
    day_first_dates=("created_date", "order_date", "payment_date"),
)
