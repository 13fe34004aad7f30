"""Quoting and escaping for Spark SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime


def quoted(name: str) -> str:
    """Quote an identifier so it can safely contain spaces, dots and reserved words."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | None) -> str:
    """Format a value as a SQL literal. Datetimes keep their wall-clock time and drop the zone."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to ${...}, even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def literals(values: Iterable[str | int | float | date | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
