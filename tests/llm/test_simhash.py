"""Test SimHash grouping and BK-trees against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from assayer.frames import create_small_df
from assayer.llm import bk_tree
from assayer.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from assayer.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    add_conflicting_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius]


def generate_clustered_fingerprints(size):
    """Generate random walks of 1-3 bit flips per step to produce many chains and near misses."""
    rng = random.Random(1)
    fingerprints = [
        0,
        (1 << 64) - 1,
        1 << 63,
        *(rng.getrandbits(64) for _ in range(20)),
    ]
    while len(fingerprints) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(map(signed, fingerprints)))


@pytest.fixture(scope="module")
def rows():
    base_words = prose(0, 900).split()
    near_duplicates = [(10 + n, " ".join(base_words[: 900 - 3 * n])) for n in range(25)]
    exact_duplicates = [(100 + n, prose(1, 50)) for n in range(30)]
    unique_rows = [(200 + n, prose(200 + n, 40)) for n in range(20)]
    return [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *exact_duplicates,
        *unique_rows,
        (300, prose(3, 30_000)),
        (None, prose(1, 50)),
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(700)
    tree = bk_tree.BKTree.build(np.array(fingerprints[::2]))
    actual = [
        pair
        for level in tree.search(np.array(fingerprints), radius)
        for pair in zip(*level)
    ]
    expected = [
        (p, node)
        for p in fingerprints
        for node in fingerprints[::2]
        if distance(p, node) <= radius
    ]
    assert sorted(actual) == expected
    edges = zip(
        tree.parents[1:],
        bk_tree.hamming_distance(tree.nodes, tree.nodes[tree.parents])[1:],
    )
    assert len(set(edges)) == len(tree.nodes) - 1


@pytest.mark.parametrize("size", [10, 10**11])
def test_any_two_bit_flips_leave_a_shard_key_unchanged(size):
    masks = bk_tree.build_shard_masks(size, 2)
    assert len(masks) == (3 if size == 10 else 6)
    for first_bit, second_bit in combinations(range(64), 2):
        assert any(not mask & (1 << first_bit | 1 << second_bit) for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_shards_preserve_connected_components(
    spark, monkeypatch, small_hot_keys, broadcast_bytes
):
    monkeypatch.setattr(bk_tree, "TREE_NODES", 8)
    monkeypatch.setattr(bk_tree, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_clustered_fingerprints(400)
    df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with ScratchDirectory(spark, "test") as scratch:
        edges = bk_tree.find_spanning_edges(df, len(fingerprints), 2, scratch).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_splitting_oversized_shards_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(bk_tree, "TREE_NODES", 8)
    # All fingerprints match under one initial mask, so they start in one shard of over 100 trees.
    fingerprints = sorted(
        {
            value & ~bk_tree.build_shard_masks(1000, 2)[0]
            for value in generate_clustered_fingerprints(1200)
        }
    )
    df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with ScratchDirectory(spark, "test") as scratch:
        sharded_df, entry_count = bk_tree._shard_fingerprints(
            df, len(fingerprints), 2, scratch
        )
        max_trees, row_count = sharded_df.selectExpr("max(parts)", "count(*)").first()
        edges = bk_tree.find_spanning_edges(df, len(fingerprints), 2, scratch).collect()
    assert (
        len(fingerprints) > 800
        and max_trees <= bk_tree.MOST_TREES
        and row_count <= entry_count
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_near_duplicate_groups_match_brute_force(spark, rows, small_hot_keys):
    signatures = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in signatures}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def build_expected_row(doc_id, value):
        member_ids = [
            other_id
            for other_id, other_value in signatures
            if other_value in components[value]
        ]
        return (
            doc_id,
            value,
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        )

    actual = find_near_duplicate_groups(add_conflicting_columns(documents(spark, rows)))
    assert sort_rows(actual) == sort_rows(
        build_expected_row(*signature) for signature in signatures
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (2, "the same text"),
        (1, "THE  same\ntext"),
        (None, "the same text"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[index] for index in (0, 3, 5, 6, 8, 9, 11)]
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
