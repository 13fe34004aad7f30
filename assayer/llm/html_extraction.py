"""Extract the main text of web pages by inferring per-host templates (Arasu and Garcia-Molina, 2003).

A token's occurrence vector lists how often it occurs on each page of its host. Tokens generated by
the same part of a template have the same vector and form an equivalence class. Classes that contain
markup and recur across different articles make up the template, even if only a small fraction of
the host's pages have them. The remaining content fills the template's slots.

Vectors are compared by a sum of hashes, which is partially aggregated before the shuffle, so even a
host with a third of all pages never ends up in one partition. The same holds for its classes: pages
are grouped by shape (host and tag set) and joined only to the classes of those tags, so the data
joined to a page does not grow with the host's other layouts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.arrays import iter_values
from assayer.llm.columns import url_host, sanitize_text
from assayer.llm.markup import Page
from assayer.llm.page_layout import Layout, extract_article, article_hash
from assayer.operators.skew import HotKeys, salted_join
from assayer.sources.scratch import ScratchDirectory, materialize

# Templates up to this in-memory size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 8 << 20

# A host's classes are hash-bucketed into stored rows, with one bucket per this many pages.
_PAGES_PER_ROW = 100

_PAGES_PER_BATCH = 256
_PARSED_SCHEMA = """host string, page bigint, story bigint, tags array<bigint>,
    tokens array<struct<token: bigint, n: int, first: int, markup: boolean, prose: int>>"""
_TOKEN_TYPE = pa.struct(
    {
        "token": "int64",
        "n": "int32",
        "first": "int32",
        "markup": "bool",
        "prose": "int32",
    }
)
_TAGS_TYPE = pa.list_(pa.int64())
_PARSED_TYPE = pa.struct(
    {"story": pa.int64(), "tags": _TAGS_TYPE, "tokens": pa.list_(_TOKEN_TYPE)}
)
_ESTIMATED_BYTES_SQL = (
    "aggregate(classes, 64L, (bytes, class) -> bytes + 96 + 16 * size(class.tokens))"
)


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return ``(host, classes)`` templates for the hosts whose pages share markup.

    Each class has its ``tokens`` in page order, the mean ``prose`` length under each, and the number
    of ``pages`` it occurs on. A large host spans several rows. Pages without a host are ignored.
    """
    rows_per_host = (
        _pages_with_host(pages)
        .groupBy("host")
        .agg(F.ceil(F.count("*") / _PAGES_PER_ROW).alias("rows"))
    )
    classes = materialize(_find_equivalence_classes(_parse_pages(pages)), "classes")
    return (
        salted_join(classes, materialize(rows_per_host, "hosts"), "host")
        .groupBy("host", F.pmod(F.xxhash64("class.tokens"), "rows"))
        .agg(F.sort_array(F.collect_list("class")).alias("classes"))
        .select("host", "classes")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every page, including duplicates, one text block per line.

    Templates are inferred from the pages unless ``templates`` is given. A page with no host template
    or a null URL is extracted using only its own markup and prose. Null or empty HTML produces
    empty text. If two slots have the same amount of prose, the first is chosen as the article.
    """
    with ScratchDirectory(pages.sparkSession, "tokens") as scratch:
        if templates is None:
            parsed = scratch.keep(_parse_pages(pages))
            classes = scratch.keep(_find_equivalence_classes(parsed))
        else:
            parsed = scratch.keep(_parse_pages(pages).select("host", "shape", "tags"))
            classes = templates.select("host", F.explode("classes").alias("class"))
        shape_classes = materialize(
            _classes_by_shape(parsed, classes, scratch), "templates"
        )
        hot_keys = HotKeys(materialize(parsed.select("shape"), "shapes"), ["shape"])

    @F.arrow_udf("array<bigint>")
    def extract_tags(html: pa.Array) -> pa.Array:
        return pa.array(
            (_end_tags(Page(page)) for page in iter_values(html)), _TAGS_TYPE
        )

    @F.arrow_udf("string")
    def extract_text(html: pa.Array, classes: pa.Array) -> pa.Array:
        pairs = zip(iter_values(html), iter_values(classes))
        return pa.array(
            [extract_article(page, page_classes or []) for page, page_classes in pairs],
            pa.string(),
        )

    with_host = pages.select("page_id", "url", "html", url_host().alias("host"))
    with_shape = with_host.withColumn(
        "shape", F.xxhash64("host", extract_tags(sanitize_text("html")))
    )
    # Classes repeat across shapes, so file size is a poor estimate of in-memory size.
    if (
        shape_classes.selectExpr(f"sum({_ESTIMATED_BYTES_SQL})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        joined = with_shape.join(F.broadcast(shape_classes), ["shape", "host"], "left")
    else:
        joined = salted_join(
            with_shape, shape_classes.hint("merge"), ["shape", "host"], "left", hot_keys
        )
    return joined.select(
        "page_id", "url", extract_text(sanitize_text("html"), "classes").alias("text")
    )


def _pages_with_host(pages: DataFrame) -> DataFrame:
    with_host = pages.select(
        url_host().alias("host"), sanitize_text("html").alias("html")
    )
    return with_host.filter("host <> ''")


def _parse_pages(pages: DataFrame) -> DataFrame:
    hashed = _pages_with_host(pages).withColumn("page", F.xxhash64("html"))
    parsed = hashed.mapInArrow(_count_tokens, _PARSED_SCHEMA)
    return parsed.withColumn("shape", F.xxhash64("host", "tags"))


def _find_equivalence_classes(parsed: DataFrame) -> DataFrame:
    """Return ``(host, class)`` for classes that contain markup and recur across distinct articles."""
    # Count a container only where it has text, since other layouts may use it just as a wrapper.
    occurrences_with_text = F.sum(F.when(F.col("prose").isNotNull(), F.col("n")))
    vectors = (
        parsed.selectExpr("host", "page", "story", "inline(tokens)")
        .groupBy("host", "token", "markup")
        .agg(
            F.count("*").alias("pages"),
            F.sum("n").alias("occurrences"),
            F.sum(F.hash("page", "n")).alias("vector"),
            F.sum("first").alias("place"),
            F.coalesce(F.sum("prose") / occurrences_with_text, F.lit(0.0)).alias(
                "prose"
            ),
            (F.min("story") < F.max("story")).alias("recurs"),
        )
        .filter("recurs")
    )
    members = F.sort_array(F.collect_list(F.struct("place", "token", "prose")))
    outermost_first_struct = F.struct(
        F.expr("-pages AS rarity"),
        "occurrences",
        "pages",
        F.col("members.token").alias("tokens"),
        F.col("members.prose").alias("prose"),
    )
    return (
        vectors.groupBy("host", "pages", "occurrences", "vector")
        .agg(members.alias("members"), F.max("markup").alias("markup"))
        .filter("markup")
        .select("host", outermost_first_struct.alias("class"))
    )


def _classes_by_shape(
    parsed: DataFrame, classes: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(shape, host, classes)`` with the candidate classes for each tag set on a host.

    A class only matches pages that contain all its tokens, so one token is enough as the join key.
    The smallest token is always an end tag.
    """
    shapes = scratch.keep(parsed.select("host", "shape", "tags").distinct())
    tags = shapes.select("host", "shape", F.explode("tags").alias("tag"))
    return (
        salted_join(
            tags,
            classes.withColumn("tag", F.array_min("class.tokens")),
            ["tag", "host"],
        )
        .groupBy("shape", "host")
        .agg(F.sort_array(F.collect_list("class")).alias("classes"))
    )


def _end_tags(page: Page) -> list[int]:
    return sorted({page.tokens[element.end] for element in page.elements})


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            chunk = batch.slice(start, _PAGES_PER_BATCH)
            parsed = pa.array(
                map(_extract_page_features, iter_values(chunk["html"])), _PARSED_TYPE
            )
            columns = [chunk["host"], chunk["page"], *parsed.flatten()]
            yield pa.record_batch(columns, ["host", "page", "story", "tags", "tokens"])


def _extract_page_features(html: str) -> tuple[int, list[int], list[tuple]]:
    page = Page(html)
    layout = Layout(page)
    prose_lengths: Counter[int] = Counter()
    for container, num_chars in layout.prose.items():
        prose_lengths[container.role] += num_chars
    first_positions = {
        token: position for position, token in reversed(list(enumerate(page.tokens)))
    }
    text_tokens = {page.tokens[block.position] for block in page.blocks}
    token_stats = [
        (
            token,
            count,
            first_positions[token],
            token not in text_tokens,
            prose_lengths.get(token),
        )
        for token, count in Counter(page.tokens).items()
    ]
    return article_hash(layout), _end_tags(page), token_stats
