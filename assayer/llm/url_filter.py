"""URL allowlist and blocklist filtering without a join against the rules table.

A rule consists of a verdict, a host and a path prefix. Every rule that could match a URL can be
derived from the URL itself, as a host suffix plus a path prefix. The candidates from all pages form
the universe of a Bloom filter cascade, which identifies the actual rules with no false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.bloom_cascade import build_cascade
from assayer.llm.columns import url_host, url_path

ALLOW = "allow"
BLOCK = "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply ``(verdict, host, path)`` rules and return ``(page_id, host, path, rule, verdict)``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host, then ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. The same applies to a URL that is null
    or lacks ``://``, whose host and path are empty. Pages are not deduplicated.

    Duplicate rules are allowed. A null path is treated as empty, and a rule without a host or a
    verdict is ignored. ``pages`` is scanned again when the result is evaluated, and must not change
    in the meantime.
    """
    normalized_rules = rules.select(
        "verdict",
        url_host(F.concat(F.lit("://"), "host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).filter("host <> '' AND verdict IS NOT NULL")
    parsed_pages = (
        pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("keys", _candidate_rule_keys(normalized_rules))
    )
    cascade = build_cascade(
        normalized_rules.selectExpr("concat(verdict, ' ', host, path) AS key"),
        parsed_pages.select(F.explode("keys").alias("key")),
    )
    match_position = F.array_position(cascade.contains(F.col("keys")), True).cast("int")
    best_match = F.split(F.get("keys", match_position - 1), " ", 2)
    return parsed_pages.select(
        "page_id",
        "host",
        "path",
        best_match[1].alias("rule"),
        F.coalesce(best_match[0], F.lit(default)).alias("verdict"),
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build the array of rule keys that could match a URL, highest precedence first.

    Keys are generated only for the rule shapes (verdict, host label count, path length) present in
    ``rules``. Their number is bounded by the longest rule, regardless of rule count or URL length.
    """
    shapes = (
        rules.selectExpr(
            "verdict",
            r"size(split(host, '\\.')) AS labels",
            "length(path) AS length",
            "left(path, 1) IN ('', '/') AS rooted",
        )
        .distinct()
        .collect()
    )
    if not all(shape.rooted and shape.verdict in (ALLOW, BLOCK) for shape in shapes):
        raise ValueError(
            f"a rule must say {ALLOW} or {BLOCK}, and its path must start with /"
        )
    if not shapes:
        return F.array().cast("array<string>")

    shapes_sql = ", ".join(
        f"struct('{s.verdict}' AS verdict, {s.labels} AS labels, {s.length} AS length)"
        for s in shapes
    )
    host_suffix = "array_join(slice(labels, -s.labels, s.labels), '.')"
    applicable_shapes = f"filter(array({shapes_sql}), s -> s.labels <= size(labels) AND s.length <= length(path))"
    candidates = f"""transform({applicable_shapes}, s -> struct(
        length({host_suffix}) + s.length AS length,
        s.labels AS labels,
        concat(s.verdict, ' ', {host_suffix}, left(path, s.length)) AS key))"""
    return F.expr(f"sort_array({candidates}, false).key")
