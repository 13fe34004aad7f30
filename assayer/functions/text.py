"""Column expressions for processing names, descriptions and other free text."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# An uppercase letter after a lowercase letter or digit. Matching it first avoids most lookbehinds.
_CAMEL_CASE_BOUNDARY = r"\p{Lu}(?<=[\p{Ll}\p{N}].)"
_WORD = r"[\p{L}\p{N}]+"


def folded(text: Column | str) -> Column:
    """Normalize text for comparison: trim, lowercase and convert blank strings to null."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, ignoring case. Null input returns null."""
    lowered = F.lower(text)
    matches = (lowered.contains(keyword.lower()) for keyword in keywords)
    return reduce(operator.or_, matches, F.lit(False))


def shape(text: Column | str) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``a``."""
    return F.translate(text, string.digits + string.ascii_letters, "9" * 10 + "a" * 52)


def words(text: Column | str) -> Column:
    """Split prose or snake, upper or camel case names into lowercase tokens. Null gives ``[]``."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), _CAMEL_CASE_BOUNDARY, " $0")
    return F.regexp_extract_all(F.lower(spaced), F.lit(_WORD), 0)


def singular(word: Column) -> Column:
    """Strip the plural "s" from a lowercase word, so that "orders" matches "order"."""
    return F.regexp_replace(word, r"(?<=..[^su])s$", "")
