"""Test URL verdicts against brute-force rule matching and the Bloom cascade against an exact set."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from assayer.frames import create_small_df
from assayer.llm import bloom_cascade, queries
from assayer.llm.bloom_cascade import build_cascade
from assayer.llm.url_filter import apply_url_rules
from tests.comparing import assert_matches_sql
from tests.llm.corpus import sort_rows, get_executed_plan, add_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/#a",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.org./",
    "http://.org/",
    "http://a.com/de/\n?u=http://b.org/",
    "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
]


def judged(spark, urls, rules):
    pages_df = create_small_df(spark, urls, "page_id bigint, url string").repartition(3)
    rules_df = create_small_df(spark, rules, "verdict string, host string, path string")
    return apply_url_rules(add_conflicting_columns(pages_df), rules_df)


def compute_expected_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "org"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    rules += [*queries.URL_RULES, ("block", "cc", ""), ("allow", "cc", ""), rules[0]]
    urls = [
        *EDGE_CASE_URLS,
        *("https://" + "".join(generate_host_and_path()) for _ in range(600)),
    ]
    rows = [(n or None, url) for n, url in enumerate(urls)] * 2
    ignored_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "", "")]
    result = judged(spark, rows, rules + ignored_rules)
    assert sort_rows(result) == sort_rows(
        (n, *compute_expected_verdict(url, rules)) for n, url in rows
    )
    assert "Join" not in get_executed_plan(result)


def test_deep_cascade_is_exact_for_all_keys_in_universe(spark):
    universe = spark.range(20_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS truth"
    )
    unseen_keys = spark.range(50).selectExpr("concat('x', id) AS key")
    cascade = build_cascade(
        universe.filter("truth").select("key").union(unseen_keys), universe, 2
    )
    assert len(cascade.levels) > 3
    assert universe.filter(
        cascade.contains(F.array("key"))[0] != F.col("truth")
    ).isEmpty()


def test_handles_empty_pages_or_rules(spark):
    assert judged(spark, [], queries.URL_RULES).collect() == []
    assert sort_rows(judged(spark, [(1, "x://a/b")], [])) == [
        (1, "a", "/b", None, "allow")
    ]


def test_rejects_invalid_or_oversized_rule_lists(spark, monkeypatch):
    with pytest.raises(ValueError, match="must say"):
        judged(spark, [], [("maybe", "org", "/")])
    monkeypatch.setattr(bloom_cascade, "MAX_CASCADE_BYTES", 8)
    with pytest.raises(ValueError, match="does not fit"):
        judged(spark, [], queries.URL_RULES)


def test_url_verdicts_query_matches_reference_sql(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, queries.URL_VERDICTS_SQL, medium_dir)
