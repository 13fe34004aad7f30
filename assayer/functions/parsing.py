"""SQL expressions for parsing raw CSV records into typed values."""

from __future__ import annotations

from collections.abc import Iterable

from assayer.functions.sql_text import literal, literals

# Strings that spreadsheet and DataFrame exports use for missing values.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regex for each data type, narrowest type first. A plain cast is too lenient: it parses "1d" and
# "inf" as doubles and "yes" as a boolean.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'

# Raw fields matching these patterns always parse. Integers of 19+ digits may overflow 64 bits.
_FAST_PATH_PATTERNS = {
    **TYPE_PATTERNS,
    "bigint": r"[+-]?[0-9]{1,18}",
    "string": rf'{_QUOTED_FIELD}|[^,"\n]*+',
}


def null_if_missing(text: str, null_tokens: Iterable[str] = NULL_TOKENS) -> str:
    """Convert empty fields and null tokens to null, leaving other values unchanged."""
    return f"if({text} IN ({literals(['', *null_tokens])}), NULL, {text})"


def parse_as(text: str, data_type: str) -> str:
    """Trim and cast text to ``data_type``, or return null if invalid. Strings are not trimmed."""
    if data_type == "string":
        return text
    cast_expr = f"try_cast(trim({text}) AS {data_type})"
    if data_type not in TYPE_PATTERNS:
        return cast_expr
    pattern = literal(rf"\A *+{TYPE_PATTERNS[data_type]} *+\z")
    return f"if({text} RLIKE {pattern}, {cast_expr}, NULL)"


def field_count(record: str) -> str:
    """Count the fields in a record. Commas inside quoted fields are not delimiters."""
    return f"size(split({_strip_quoted_fields(record)}, ',', -1))"


def passes_fast_validation(record: str, data_types: Iterable[str]) -> str:
    """Validate a record without splitting it. Most valid records pass; invalid ones never do."""
    fields = ",".join(
        f"(?:{_FAST_PATH_PATTERNS.get(data_type, '')})?+" for data_type in data_types
    )
    pattern = literal(rf"\A{fields}\z")
    return f"{record} RLIKE {pattern}"


def has_unclosed_quote(record: str) -> str:
    """Check whether a record contains an unterminated quoted field."""
    return f"""(contains({record}, '"') AND {_strip_quoted_fields(record)} RLIKE '(?<![^,])"')"""


def _strip_quoted_fields(record: str) -> str:
    return f"regexp_replace({record}, {literal(_QUOTED_FIELD)}, '')"
