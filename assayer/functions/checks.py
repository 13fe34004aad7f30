"""SQL predicate builders for common data quality rules.

Each returns a SQL string, so built-in rules can be stored, displayed and edited like user-defined
ones. Only ``not_null`` and ``present`` reject nulls: completeness and validity are checked by
separate rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from assayer.functions.sql_text import literal, literals, quoted

CURRENT_DATE_SQL = "current_date()"


def not_null(column: str) -> str:
    """Check that the value is not null. Blank strings pass."""
    return f"{quoted(column)} IS NOT NULL"


def present(column: str) -> str:
    """Check that the value is not null, empty or only spaces. Works on any data type."""
    return f"coalesce(trim(cast({quoted(column)} AS string)), '') <> ''"


def matches(column: str, pattern: str) -> str:
    """Check that the value matches a Java regular expression."""
    return _null_or(column, f"{quoted(column)} RLIKE {literal(pattern)}")


def one_of(column: str, values: Iterable[str]) -> str:
    """Check that the value is one of ``values``, ignoring case."""
    allowed = literals(value.lower() for value in values)
    return _null_or(column, f"lower({quoted(column)}) IN ({allowed})")


def valid_date(column: str) -> str:
    """Check that the value parses as a date."""
    return _null_or(column, f"try_to_date({quoted(column)}) IS NOT NULL")


def not_future(column: str, as_of: date | None = None) -> str:
    """Check that the value is a date on or before ``as_of`` (default: today)."""
    max_date = literal(as_of) if as_of else CURRENT_DATE_SQL
    return _null_or(column, f"try_to_date({quoted(column)}) <= {max_date}")


def positive(column: str) -> str:
    """Check that the value is a number greater than zero."""
    return _null_or(column, f"{_number(column)} > 0")


def non_negative(column: str) -> str:
    """Check that the value is a number greater than or equal to zero."""
    return _null_or(column, f"{_number(column)} >= 0")


def between(column: str, low: float, high: float) -> str:
    """Check that the value is a number between ``low`` and ``high``, inclusive."""
    return _null_or(column, f"{_number(column)} BETWEEN {low!r} AND {high!r}")


def _null_or(column: str, condition: str) -> str:
    return f"{quoted(column)} IS NULL OR {condition}"


def _number(column: str) -> str:
    """Cast to double with ``try_cast`` so non-numeric strings fail the rule instead of the job."""
    return f"try_cast({quoted(column)} AS double)"
