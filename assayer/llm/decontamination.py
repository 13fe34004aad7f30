"""Detect benchmark contamination in training text with spaced seeds, using only DataFrame APIs.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at a mask's ones and ignores those at its
zeros, so it tolerates word substitutions. Corpus seeds are joined with benchmark seeds, and each
hit is then verified by comparing the surrounding words. The masks are lossless (Kucherov, Noé and
Roytberg, 2005): at least one matches regardless of where the substitutions occur. The result is
therefore equivalent to comparing every document with every item at every offset.

Words are runs of letters, marks and digits, compared case-insensitively. In scripts written
without spaces, each character with its combining marks counts as a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.columns import row_key, unique_column_name, sanitize_text
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory, MaterializedResult, materialize

# Broadcast up to this many benchmark seeds (about 350 bytes each). Above that, use a shuffle join.
MAX_BROADCAST_SEEDS = 100_000

# A broadcast Bloom filter prunes corpus seeds before the join. It has one 64-bit block for every
# few benchmark seeds, bounded by these powers of two. A saturated filter has more false positives,
# but no false negatives.
_FEWEST_SCREEN_BITS, _MOST_SCREEN_BITS = 20, 23

# A seed with more contexts than this comes from boilerplate shared by many items, such as a prompt.
_FEW_CONTEXTS = 64

_STRETCH_WORDS = 4096

# Thai, Lao, Myanmar, Khmer, the Tai scripts, Balinese and Javanese; then kana, Han and Yi.
_UNSPACED = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}"
    r"\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}\x{AA60}-\x{AADF}"
    r"\x{3005}-\x{312F}\x{31F0}-\x{A48F}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` aligned words differ in at most ``substitutions``.

    Positions past the end of either text count as mismatches, so by default twelve consecutive
    matching words are enough. For an item shorter than the window, the mismatch rate must be below
    ``substitutions / window``: by default one word in 8, two in 9 to 12, and three in 13 to 15.
    Items shorter than ``shortest_item`` never match, since such short phrases occur by chance.
    """

    window: int = 16
    substitutions: int = 4
    shortest_item: int = 8
    masks: tuple[str, ...] = (
        "1110111",
        "110100111",
        "1110010011",
        "110100001011",
        "1110000000111",
    )

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "the window must be longer than its substitutions, and 32 at most"
            )
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("a mask is made of ones and zeros, with a one at each end")
        if not any(len(mask) <= self.shortest_item for mask in self.masks):
            raise ValueError("no mask fits into the shortest item")
        if missed := _find_missed_substitutions(
            self.masks, self.window, self.substitutions
        ):
            raise ValueError(
                f"the masks miss substitutions at {missed[0]:0{self.window}b}"
            )

    def needed(self, length: int) -> int:
        """Return the number of matching words required in a window for an item of this length."""
        if length >= self.window:
            return self.window - self.substitutions
        return length - max(length * self.substitutions - 1, 0) // self.window

    def covering(self, lengths: Iterable[int]) -> OverlapRule:
        """Return a copy with the extra masks that make it lossless for items of these lengths."""
        masks = list(self.masks)
        min_weight = min(mask.count("1") for mask in self.masks)
        for length in sorted(
            {n for n in lengths if self.shortest_item <= n < self.window}
        ):
            min_matches = self.needed(length)
            while missed := _find_missed_substitutions(
                masks, length, length - min_matches
            ):
                candidates = (
                    _find_fitting_masks(bits, length, min(min_weight, min_matches))
                    for bits in missed
                )
                coverage = Counter(mask for mask_set in candidates for mask in mask_set)
                masks.append(max(sorted(coverage), key=coverage.get))
        return replace(self, masks=tuple(masks))


def _find_missed_substitutions(
    masks: Iterable[str], length: int, substitutions: int
) -> list[int]:
    """Return the substitution patterns over ``length`` words that every seed misses, as bitmasks."""
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    patterns = (
        sum(1 << pos for pos in positions)
        for positions in combinations(range(length), substitutions)
    )
    return [
        pattern for pattern in patterns if all(seed & pattern for seed in shifted_masks)
    ]


def _find_fitting_masks(substitution_bits: int, length: int, weight: int) -> set[str]:
    """Return the masks with ``weight`` ones that can be aligned to avoid all substituted words."""
    match_bits = (1 << pos for pos in range(length) if not substitution_bits >> pos & 1)
    return {f"{sum(bits):b}".rstrip("0") for bits in combinations(match_bits, weight)}


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Locate overlaps between documents and the benchmark's ``(item_id, text)`` rows.

    Returns ``(doc_id, item_id, first_word, last_word, equal_words)``: the zero-based positions of
    the document's first and last matching words, and the maximum number of matches in one window.
    Rows with the same id and text are reported once. Null and empty texts never match.
    """
    return (
        _compute_overlaps(docs, benchmark, rule).select("key.doc_id", "*").drop("key")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items)`` per row, evaluating duplicate ids separately."""
    counts_df = (
        _compute_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )
    return (
        docs.select(row_key().alias("key"))
        .join(materialize(counts_df, "contaminated"), "key", "left")
        .selectExpr(
            "key.doc_id", "n IS NOT NULL AS contaminated", "coalesce(n, 0) AS n_items"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, unchanged. An empty benchmark drops nothing.

    One overlap is enough to drop a row. When many items share boilerplate, a document containing it
    is first compared with one representative, and with the rest only if that finds no overlap.
    """
    rule = _fit_rule_to_benchmark(rule, benchmark)
    items = _build_item_seeds(benchmark.select(F.lit(0).alias("item_id"), "text"), rule)
    candidates_df = _find_candidate_hits(docs, items, rule)
    by_seed = items.rows.groupBy("seed")

    def find_contaminated_keys(
        hits_df: DataFrame, item_seeds: MaterializedResult
    ) -> DataFrame:
        return materialize(
            _verified(hits_df, item_seeds, rule).select("key").distinct(),
            "contaminated",
        )

    if by_seed.count().filter(F.col("count") > _FEW_CONTEXTS).isEmpty():
        keys_df = find_contaminated_keys(candidates_df, items)
    else:
        with ScratchDirectory(docs.sparkSession, "shared_wording") as scratch:
            candidates_df = scratch.keep(candidates_df)
            representatives_df = by_seed.agg(
                F.expr("min(struct(needed, expected, item_id)) AS one")
            )
            confirmed_df = find_contaminated_keys(
                candidates_df,
                scratch.keep_counted(representatives_df.select("seed", "one.*")),
            )
            keys_df = confirmed_df.union(
                find_contaminated_keys(
                    candidates_df.join(confirmed_df, "key", "left_anti"), items
                )
            )
    key_column = unique_column_name(docs, "key")
    return docs.join(
        keys_df.toDF(key_column), row_key() == F.col(key_column), "left_anti"
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    rule = _fit_rule_to_benchmark(rule, benchmark)
    items = _build_item_seeds(benchmark, rule)
    return _verified(_find_candidate_hits(docs, items, rule), items, rule)


def _fit_rule_to_benchmark(rule: OverlapRule, benchmark: DataFrame) -> OverlapRule:
    """Add masks only for item lengths in the benchmark, as each costs a seed per corpus word."""
    lengths_df = benchmark.select(
        F.least(F.size(_tokenize()), F.lit(rule.window))
    ).distinct()
    return rule.covering(length for (length,) in lengths_df.collect())


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD), 0)


def _context_sql(rule: OverlapRule) -> str:
    """Build SQL for a seed's context: all words that can share a window with its first word."""
    return f"slice(words, place + 1, {2 * rule.window - 1})"


def _build_item_seeds(benchmark: DataFrame, rule: OverlapRule) -> MaterializedResult:
    """Materialize each item's distinct seeds, ``expected`` contexts and ``needed`` match count."""
    min_matches_sql = ", ".join(
        str(rule.needed(length)) for length in range(rule.window + 1)
    )
    return ScratchDirectory(benchmark.sparkSession, "seeds").keep_counted(
        _extract_seeds(benchmark, F.col("item_id"), rule, padding=0)
        .filter(f"offset + place + span <= length AND length >= {rule.shortest_item}")
        .selectExpr(
            "seed",
            "key AS item_id",
            f"{_context_sql(rule)} AS expected",
            f"array({min_matches_sql})[least(length, {rule.window})] AS needed",
        )
        .distinct()
    )


def _find_candidate_hits(
    docs: DataFrame, items: MaterializedResult, rule: OverlapRule
) -> DataFrame:
    """Return the document seeds that pass the Bloom filter, with their context in ``found``."""
    # Repetitive text produces duplicate hits, and only the first and last positions matter.
    # Repartition by chunk, since contexts within a chunk overlap and compress well in the shuffle.
    context_sql = f"{_context_sql(rule)} AS found"
    return (
        _apply_bloom_filter(_extract_seeds(docs, row_key(), rule, padding=1), items)
        .selectExpr("key", "offset", "offset + place AS start", "seed", context_sql)
        .repartition("key", "offset")
        .groupBy("key", "offset", "seed", "found")
        .agg(F.min("start").alias("earliest"), F.max("start").alias("latest"))
    )


def _verified(
    likely: DataFrame, items: MaterializedResult, rule: OverlapRule
) -> DataFrame:
    """Verify candidate hits against item contexts and return one overlap per document and item."""
    context_radius = rule.window - 1
    if items.size <= MAX_BROADCAST_SEEDS:
        hits_df = likely.join(F.broadcast(items.rows), "seed")
    else:
        # Salt the join, since passages quoted by many documents produce hot keys.
        hits_df = salted_join(materialize(likely, "hits"), items.rows, "seed")

    # Bit i of the ``equal`` column is set if the two contexts match at word i.
    match_bits_sql = f"""aggregate(sequence(0, {2 * context_radius}), 0L,
                          (bits, i) -> bits | shiftleft(bigint(found[i] = expected[i]), i))"""
    window_exprs = (
        f"equal & {((1 << rule.window) - 1) << shift}L" for shift in range(rule.window)
    )
    return (
        hits_df.selectExpr("*", f"explode(array({match_bits_sql})) AS equal")
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(window_exprs)}))) AS agreed"
        )
        .filter("bit_count(agreed) >= needed")
        .groupBy("key", "item_id")
        .agg(
            F.expr(
                f"min(earliest + bit_count((agreed & -agreed) - 1)) - {context_radius} AS first_word"
            ),
            F.expr(
                f"max(latest + length(bin(agreed)) - 1) - {context_radius} AS last_word"
            ),
            F.expr("max(bit_count(agreed)) AS equal_words"),
        )
    )


def _extract_seeds(
    texts: DataFrame, key: Column, rule: OverlapRule, padding: int
) -> DataFrame:
    """Emit one ``seed`` per word and mask, with the mask's ``span`` and text ``length`` in words.

    ``place`` is the word's position in the chunk that starts at ``offset``. ``words`` holds the
    chunk's word hashes, plus enough adjacent words or padding to keep every context in bounds.
    Spark generates all rows of a chunk at once, so chunking long texts bounds memory usage.
    """
    context_radius = rule.window - 1
    margin = 2 * rule.window
    pad = F.lit(padding).cast("bigint")
    hashes = F.transform(_tokenize(), lambda word: F.xxhash64(word))
    padded = F.concat(
        F.array_repeat(pad, context_radius),
        hashes,
        F.array_repeat(pad, margin - context_radius),
    )
    length_sql = f"size(padded) - {margin}"
    chunks_sql = f"""transform(
        sequence(0, greatest({length_sql} - 1, 0), {_STRETCH_WORDS}),
        at -> struct(at AS offset, slice(padded, at + 1, {_STRETCH_WORDS + margin}) AS words))"""

    def build_seed_sql(mask: str) -> str:
        # Rotate each hash by its position so the seed depends on both word order and the mask.
        positions = (pos for pos, bit in enumerate(mask) if bit == "1")
        rotated_hashes = (
            f"(shiftleft(w{i}, {i}) | shiftrightunsigned(w{i}, {64 - i}))"
            for i in positions
        )
        return f"{len(mask)}, {' ^ '.join(rotated_hashes)}"

    lookahead_exprs = (
        f"words[place + {context_radius + i}] AS w{i}"
        for i in range(max(map(len, rule.masks)))
    )
    seeds_sql = f"stack({len(rule.masks)}, {', '.join(map(build_seed_sql, rule.masks))}) AS (span, seed)"
    return (
        texts.select(key.alias("key"), padded.alias("padded"))
        .selectExpr("key", f"{length_sql} AS length", "padded")
        .selectExpr("key", "length", f"inline({chunks_sql})")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {margin + 1}, 0))) AS place",
        )
        .selectExpr("*", *lookahead_exprs)
        .selectExpr("key", "length", "offset", "words", "place", seeds_sql)
    )


def _apply_bloom_filter(
    seeds_df: DataFrame, item_seeds: MaterializedResult
) -> DataFrame:
    """Prefilter seeds with a blocked Bloom filter of ``item_seeds``, with no false negatives."""
    index_bits = min(
        max(item_seeds.size.bit_length() - 2, _FEWEST_SCREEN_BITS), _MOST_SCREEN_BITS
    )
    block_sql = f"shiftrightunsigned(seed, {64 - index_bits})"
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = item_seeds.rows.groupBy(F.expr(f"{block_sql} AS cell")).agg(
        F.expr(f"bit_or({bits_sql}) AS lit")
    )
    might_contain = F.expr(f"{block_sql} = cell AND ({bits_sql}) & ~lit = 0")
    return seeds_df.join(F.broadcast(bloom_df), might_contain, "left_semi")
