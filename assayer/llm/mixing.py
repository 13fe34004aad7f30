"""Mix the sources of a corpus to target weights using only DataFrame operations.

Each source gets a word budget. Its documents are ordered by hash, which gives a deterministic
pseudo-random order. The budget is allocated to full passes over the source (epochs), then to
documents in that order. Distributed prefix sums find the cutoff document, which is truncated to the
exact word count. Planning uses only sizes and keys; each document's allocation is then computed by
joining it to a single summary row for its source.

Words are delimited by ASCII whitespace. A null text has no words, and a null source is treated as
a source of its own. Duplicate rows are counted separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.columns import row_key, sanitize_text
from assayer.operators.prefix_sums import with_exclusive_prefix_sum
from assayer.operators.skew import HotKeys, salted_join
from assayer.sources.scratch import ScratchDirectory

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``scale`` times
    the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and
    any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, taken)`` for every row.

    ``taken`` is the number of words sampled from the row across all epochs. Its sum over a source
    is exactly the rounded ``target``.
    """
    plan = _MixPlan(docs, config)
    return plan.shares(plan.sized.rows).selectExpr(
        "row.doc_id", "row.source", "size", "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with one copy of a row per zero-based ``epoch`` that samples it.

    ``taken`` is the number of words sampled in that epoch; each source's cutoff document is truncated
    to that length. Rows with no words are dropped. Input ``epoch`` and ``taken`` columns are replaced.
    """
    exploded_df = (
        _MixPlan(docs, config)
        .shares(_with_size_and_key(docs, config, F.struct("*")))
        .selectExpr("*", "int(coalesce(ceil(try_divide(taken, size)), 0)) AS passes")
        .selectExpr(
            "row", "size", "taken", "posexplode(array_repeat(0, passes)) AS (epoch, _)"
        )
        .selectExpr(
            "row", "size", "epoch", "least(size, taken - epoch * size) AS taken"
        )
    )
    words = F.slice(F.split("row.text", _WORD_END), 1, F.col("taken").cast("int"))
    text = F.when(F.expr("taken < size"), F.array_join(words, "")).otherwise(
        F.col("row.text")
    )
    doc_columns = (
        (text if name.lower() == "text" else F.col("row")[name]).alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "taken")
    )
    return exploded_df.select(*doc_columns, "epoch", "taken")


def _with_size_and_key(docs: DataFrame, config: MixConfig, row: Column) -> DataFrame:
    """Select ``row`` with its non-null source key ``pool``, word count ``size`` and hash sort ``key``."""
    return docs.select(
        row.alias("row"),
        F.expr("coalesce(concat('=', string(source)), 'null') AS pool"),
        F.regexp_count(sanitize_text(), F.lit(_WORD)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(config.seed), row_key()).alias("key"),
    )


class _MixPlan:
    """Per-document word counts and the cutoff at which each source's budget is exhausted."""

    def __init__(self, docs: DataFrame, config: MixConfig) -> None:
        self._results = ScratchDirectory(docs.sparkSession, "mix")
        self.sized = self._results.keep_counted(
            _with_size_and_key(docs, config, F.struct("doc_id", "source"))
        )
        self._hot = HotKeys(self.sized.rows, ["pool"], self.sized.size)

        with ScratchDirectory(docs.sparkSession, "budgets") as scratch:
            budgets_df = scratch.keep(
                _compute_budgets(self.sized.rows, config, scratch)
            )
            key_totals_df = self.sized.rows.groupBy("pool", "key").agg(
                F.sum("size").alias("words"), F.count("*").alias("tied")
            )
            prefix_sums_df = with_exclusive_prefix_sum(
                key_totals_df, ["pool"], ["key"], "words", scratch
            )
            last_keys_df = (
                salted_join(prefix_sums_df, budgets_df, "pool", hot=self._hot)
                .filter("before <= rest AND rest < before + words")
                .selectExpr(
                    "pool", "key AS last_key", "rest - before AS last_words", "tied"
                )
            )
            cutoffs_df = budgets_df.join(last_keys_df, "pool", "left")
            self._cuts = self._results.keep_counted(cutoffs_df, F.expr("tied > 1"))

    def shares(self, sized_df: DataFrame) -> DataFrame:
        """Join each row to its source's budget and cutoff, and add its sampled word count ``taken``."""
        joined_df = salted_join(sized_df, self._cuts.rows, "pool", hot=self._hot)
        offsets_df = joined_df.withColumn("before", F.lit(0))
        if self._cuts.matching:
            # Duplicate rows share a key. If the cutoff falls on that key, allocate to them sequentially.
            at_cutoff = F.expr("key <=> last_key")
            tied_df = joined_df.filter(at_cutoff).withColumns(
                {
                    "content": F.xxhash64(F.to_json("row")),
                    "turn": F.monotonically_increasing_id(),
                }
            )
            tied_offsets_df = with_exclusive_prefix_sum(
                self._results.keep(tied_df),
                ["pool"],
                ["content", "turn"],
                "size",
                self._results,
            )
            offsets_df = offsets_df.filter(~at_cutoff).unionByName(
                tied_offsets_df.drop("content", "turn")
            )
        partial_epoch_sql = """CASE WHEN key < last_key THEN size
                            WHEN key = last_key THEN least(size, greatest(last_words - before, 0))
                            ELSE 0 END"""
        return offsets_df.withColumn(
            "taken", F.expr(f"epochs * size + {partial_epoch_sql}")
        )


def _compute_budgets(
    sized_df: DataFrame, config: MixConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a remainder ``rest``."""
    sizes_df = scratch.keep(
        sized_df.groupBy("pool").agg(F.sum("size").alias("source_size"))
    )
    sources_df = scratch.keep(_assign_weights(sizes_df, config.weights, scratch))
    max_words = F.col("source_size") * float(config.max_epochs)
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(sources_df, max_words, config.scale),
    )
    return sources_df.select("pool", "source_size", target.alias("target")).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _assign_weights(
    sizes_df: DataFrame, weights: Mapping | Sequence, scratch: ScratchDirectory
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.lit(
            ["null" if source is None else f"={source}" for source in weights]
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sizes_df.withColumn(
            "weight", F.coalesce(weight_map[F.col("pool")], F.lit(0.0))
        )
    ranked_df = with_exclusive_prefix_sum(
        sizes_df.withColumn("one", F.lit(1)), [], ["pool"], "one", scratch
    )
    assigned_weight = F.lit([float(weight) for weight in weights])[
        F.col("before") % len(weights)
    ]
    return ranked_df.select("pool", "source_size", assigned_weight.alias("weight"))


def _solve_words_per_weight(
    sources_df: DataFrame, max_words: Column, scale: float
) -> float:
    """Increase the words per unit weight until uncapped sources cover the shortfall of capped ones."""
    rate, weight = 0.0, F.col("weight")
    while True:
        is_capped = max_words <= weight * rate
        remaining = F.sum("source_size") * float(scale) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_rate,) = sources_df.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate
