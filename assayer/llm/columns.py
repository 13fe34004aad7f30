"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> Column:
    """Build a null-safe join key that distinguishes documents with duplicate or null ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def url_host(url: Column | str = "url") -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only A-Z are lowercased. The result is empty if there is no ``://``.
    """
    return F.translate(
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1), _UPPER, _UPPER.lower()
    )


def url_path(url: Column | str = "url") -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)
