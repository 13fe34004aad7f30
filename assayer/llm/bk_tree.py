"""Find near-duplicate 64-bit fingerprints by Hamming distance, using a forest of BK-trees.

In a BK-tree (Burkhard and Keller, 1973) a node's children are keyed by their Hamming distance to
it. By the triangle inequality, a query at distance ``d`` from a node only needs to follow the edges
from ``d - radius`` to ``d + radius``.

Searching every tree for every fingerprint would be quadratic, so the bits are partitioned into
blocks. Two matching fingerprints differ in at most ``radius`` blocks, so sharding by every
combination of all but ``radius`` blocks guarantees that they share a shard. A large cluster of
near-duplicates produces oversized shards, which are resharded on additional bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import union_all
from assayer.operators.skew import salted_join
from assayer.sources.scratch import ScratchDirectory, MaterializedResult

BITS = 64

# Target tree size. Larger shards are split into several trees that are searched against each other.
TREE_NODES = 2048

# A shard with more trees than this is oversized: its quadratic search cost dominates the job.
MOST_TREES = 16

# A forest up to this size is broadcast. Otherwise, each tree is shuffled to its own shard only.
MAX_BROADCAST_BYTES = 4 << 20

_BYTES_PER_NODE = 12
_PROBES_AT_ONCE = 512
_TREE_SCHEMA = (
    "shard bigint, parts bigint, part bigint, nodes array<bigint>, parents array<int>"
)


class BKTree(NamedTuple):
    """A BK-tree stored as distinct fingerprints and their parent indices. Node 0 is the root."""

    nodes: np.ndarray
    parents: np.ndarray

    @classmethod
    def build(cls, nodes: np.ndarray) -> BKTree:
        """Bulk-insert nodes level by level. The first node on an unused edge becomes the child."""
        parents = np.zeros(len(nodes), np.int32)
        pending = np.arange(1, len(nodes))
        while len(pending):
            parent_idx = parents[pending].astype(np.int64)
            edges = parent_idx * (BITS + 1) + hamming_distance(
                nodes[pending], nodes[parent_idx]
            )
            _, first_idx, edge_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            child_idx = pending[first_idx][edge_idx]
            has_collision = child_idx != pending
            pending = pending[has_collision]
            parents[pending] = child_idx[has_collision]
        return cls(nodes, parents)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of queries and the nodes within ``radius``, level by level."""
        # Column d + radius holds the child at distance d, which keeps every lookup in bounds.
        children = np.zeros((len(self.nodes), BITS + 1 + 2 * radius), np.int32)
        edges = hamming_distance(self.nodes, self.nodes[self.parents]) + radius
        children[self.parents, edges] = np.arange(len(self.nodes))
        edge_offsets = np.arange(2 * radius + 1)

        for start in range(0, len(queries), _PROBES_AT_ONCE):
            active_queries = queries[start : start + _PROBES_AT_ONCE]
            node_idx = np.zeros(len(active_queries), np.int32)
            while len(node_idx):
                distance = hamming_distance(active_queries, self.nodes[node_idx])
                is_match = distance <= radius
                yield active_queries[is_match], self.nodes[node_idx[is_match]]
                next_nodes = children[
                    node_idx[:, None], distance[:, None] + edge_offsets
                ]
                query_idx, edge_idx = np.nonzero(next_nodes)
                active_queries = active_queries[query_idx]
                node_idx = next_nodes[query_idx, edge_idx]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)


def build_shard_masks(size: int, radius: int) -> list[int]:
    """Build signed bitmasks such that fingerprints within ``radius`` match under at least one.

    Larger inputs get more and wider masks to keep random collisions rare.
    """
    num_blocks = radius + 1
    while (
        num_blocks < BITS
        and size >> (BITS * (num_blocks - radius) // num_blocks) > TREE_NODES
    ):
        num_blocks += 1
    return _build_block_masks(range(BITS), num_blocks, radius)


def find_spanning_edges(
    fingerprints_df: DataFrame, size: int, radius: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(a, b)`` edges spanning each cluster of the ``size`` distinct ``fingerprint`` values.

    Every pair within ``radius`` is found, but a task emits only one edge per fingerprint, to the
    minimum of its local connected component. This avoids emitting all pairs of a dense cluster.
    """
    sharded_df, max_entries = _shard_fingerprints(
        fingerprints_df, size, radius, scratch
    )
    forest_df = scratch.keep(
        sharded_df.selectExpr(
            "fingerprint", "shard", "parts", "pmod(hash(fingerprint), parts) AS part"
        )
        .groupBy("shard", "part")
        .applyInArrow(_build_tree, _TREE_SCHEMA)
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                queries, nodes, parents = (cell.values.to_numpy() for cell in row)
                matches = zip(*BKTree(nodes, parents).search(queries, radius))
                yield pa.record_batch(
                    _to_star_edges(*map(np.concatenate, matches)), ["a", "b"]
                )

    trees_df = (
        F.broadcast(forest_df)
        if max_entries * _BYTES_PER_NODE <= MAX_BROADCAST_BYTES
        else forest_df
    )
    # Each part queries its own tree and all later ones, so a large shard is parallelized by tree.
    return (
        forest_df.selectExpr(
            "shard", "explode(sequence(part, parts - 1)) AS part", "nodes AS probes"
        )
        .join(trees_df, ["shard", "part"])
        .select("probes", "nodes", "parents")
        .mapInArrow(search_trees, "a bigint, b bigint")
    )


def _build_block_masks(bits: Sequence[int], num_blocks: int, radius: int) -> list[int]:
    """Assign bits to blocks round-robin and return every signed mask omitting ``radius`` blocks."""
    block_masks = [
        sum(1 << bit for bit in bits[block::num_blocks]) for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _shard_fingerprints(
    fingerprints_df: DataFrame, size: int, radius: int, scratch: ScratchDirectory
) -> tuple[DataFrame, int]:
    """Return one row per fingerprint and shard, with its ``parts``, and a row count upper bound.

    Two fingerprints within ``radius`` that match under a mask also match on at least one of any
    ``radius + 1`` bit blocks. Extending the masks of oversized shards with each block therefore
    splits those shards without losing a pair. This repeats while it reduces the number of searches.
    """
    is_oversized = F.col("parts") > MOST_TREES
    search_cost = F.expr("coalesce(sum(parts * parts), 0)")
    masks = build_shard_masks(size, radius)
    max_entries, finalized_dfs = size * len(masks), []
    unmasked_df = fingerprints_df.selectExpr("fingerprint", "0L AS mask")
    sharded_df, large_shards = _assign_shards(
        unmasked_df, masks, max_entries, 0, scratch
    )
    while large_shards.matching:
        num_trees, previous_cost = (
            large_shards.rows.filter(is_oversized)
            .agg(F.sum("parts"), search_cost)
            .first()
        )
        masks = _build_block_masks(
            Random(len(finalized_dfs)).sample(range(BITS), BITS), radius + 1, radius
        )
        oversized_df = scratch.keep(
            sharded_df.filter(is_oversized).select("fingerprint", "mask")
        )
        new_entries = num_trees * TREE_NODES * len(masks)
        resharded_df, large_shards = _assign_shards(
            oversized_df, masks, new_entries, max_entries, scratch
        )
        if (
            num_trees * len(masks) + large_shards.rows.agg(search_cost).first()[0]
            >= previous_cost
        ):
            break
        finalized_dfs.append(sharded_df.filter(~is_oversized))
        sharded_df = resharded_df
        max_entries = max_entries + new_entries
    return union_all([*finalized_dfs, sharded_df]), max_entries


def _assign_shards(
    rows: DataFrame,
    masks: list[int],
    max_entries: int,
    shard_offset: int,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, MaterializedResult]:
    """Shard rows by their mask ORed with each of ``masks``. Also return the multi-tree shards."""
    extended_masks = F.array(*(F.col("mask").bitwiseOR(F.lit(mask)) for mask in masks))
    shard_sql = (
        f"pmod(xxhash64(mask, fingerprint & mask), {1 + 2 * max_entries // TREE_NODES})"
    )
    exploded_df = rows.withColumn("mask", F.explode(extended_masks))
    exploded_df = exploded_df.withColumn("shard", F.expr(shard_sql) + shard_offset)
    sizes_df = exploded_df.groupBy("shard").agg(
        F.ceil(F.count("*") / TREE_NODES).alias("parts")
    )
    large_shards = scratch.keep_counted(
        sizes_df.filter("parts > 1"), F.col("parts") > MOST_TREES
    )
    sharded_df = salted_join(
        exploded_df, large_shards.rows, "shard", "left", size=max_entries
    )
    return sharded_df.fillna(1, "parts"), large_shards


def _build_tree(members: pa.Table) -> pa.Table:
    tree = BKTree.build(np.unique(members["fingerprint"].to_numpy()))
    shard_columns = {name: members[name][:1] for name in ("shard", "parts", "part")}
    return pa.table({**shard_columns, "nodes": [tree.nodes], "parents": [tree.parents]})


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to edges that link each value to the minimum of its connected component."""
    values, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(values))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_leaf = values != values[root]
    return [values[root][is_leaf], values[is_leaf]]
