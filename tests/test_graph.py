"""Tests comparing the graph algorithms with a BFS reference on a graph of edge-case topologies."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest

from assayer.operators.descendants import descendant_counts
from assayer.operators.graph import connected_components, nearest_origins
from assayer.sources.scratch import ScratchDirectory
from tests.comparing import to_multiset
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("spark")


def chain(length: int) -> list[tuple[int, int]]:
    return list(pairwise(range(length)))


def ring(length: int) -> list[tuple[int, int]]:
    return [*chain(length), (length - 1, 0)]


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    rng = random.Random(5)
    subgraphs = [
        *map(chain, (2, 3, 7, 8, 9, 16, 17, 33)),
        *map(ring, (2, 3, 8, 21)),
        [*chain(30), (3, 0)],
        [*chain(20), (19, 16)],
        [*chain(12), (0, 11)],
        [(0, leaf) for leaf in range(1, 30)],
        [
            *((source, 0) for source in range(1, 6)),
            *((0, leaf) for leaf in range(6, 12)),
        ],
        *([(rng.randrange(node), node) for node in range(1, 25)] for _ in range(3)),
        *(
            [tuple(rng.sample(range(14), 2)) for _ in range(num_edges)]
            for num_edges in range(6, 30)
        ),
        # Trees rooted on a simple cycle, some with a few extra edges.
        *(
            [((node + rng.randrange(1, 20)) % 20, node) for node in range(20)]
            + [tuple(rng.sample(range(20), 2)) for _ in range(i % 3)]
            for i in range(36)
        ),
    ]
    node_ids = defaultdict(iter(rng.sample(range(-5000, 5000), 2000)).__next__)
    return sorted(
        {
            (node_ids[i, a], node_ids[i, b])
            for i, subgraph in enumerate(subgraphs)
            for a, b in subgraph
        }
    )


@pytest.fixture
def step_sizes(monkeypatch) -> list[int]:
    """Record the number of rows written by each step of an algorithm."""
    row_counts = []
    original_keep_counted = ScratchDirectory.keep_counted

    def keep_counted_spy(*args, **kwargs):
        checkpoint = original_keep_counted(*args, **kwargs)
        row_counts.append(checkpoint.size)
        return checkpoint

    monkeypatch.setattr(ScratchDirectory, "keep_counted", keep_counted_spy)
    return row_counts


def compute_shortest_distances(
    edges: list[tuple[int, int]],
) -> dict[int, dict[int, int]]:
    """Return the minimum hop count from each node to every reachable node, including itself."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    all_distances = {node: {node: 0} for edge in edges for node in edge}
    for start, distances in all_distances.items():
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for target in adjacency[node]:
                if target not in distances:
                    distances[target] = distances[node] + 1
                    queue.append(target)
    return all_distances


def test_connected_components(edges):
    distances = compute_shortest_distances(edges + [edge[::-1] for edge in edges])
    # Include duplicate edges and a self-loop.
    edges_df = make_df([*edges, *edges[:5], (9999, 9999)], "a bigint, b bigint")
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        [
            (node, min(component), len(component))
            for node, component in distances.items()
        ]
    )


def test_nearest_origins(edges):
    distances = {**compute_shortest_distances(edges), 9999: {9999: 0}}
    deepest_root = max(distances, key=lambda node: max(distances[node].values()))
    origins = {
        9999,
        deepest_root,
        *random.Random(1).sample(
            sorted(distances.keys() - distances[deepest_root]), 50
        ),
    }
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in distances[origin].items():
            candidates_by_node[node].append((hops, origin))

    result_df = nearest_origins(
        make_df(edges, "source bigint, target bigint"),
        make_df([(o,) for o in origins], "node bigint"),
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, *min(pairs)) for node, pairs in candidates_by_node.items()]
    )


def assert_counts_descendants(edges: list[tuple[int, int]]) -> None:
    expected = [
        (
            node,
            list(distances.values()).count(1),
            len(distances) - 1,
            max(distances.values()),
        )
        for node, distances in compute_shortest_distances(edges).items()
        if len(distances) > 1
    ]
    assert to_multiset(
        descendant_counts(make_df(edges, "source bigint, target bigint"))
    ) == to_multiset(expected)


def test_descendant_counts(edges):
    assert_counts_descendants(edges)


def test_long_chains_ending_in_merge_diamond_or_cycle_avoid_transitive_closure(
    step_sizes,
):
    extra_edge_sets = [
        [(-1, 999)],
        [(997, -1), (-1, 999)],
        [(0, 999)],
        [(999, 990)],
        [(999, 0)],
    ]
    extra_edge_sets.append([(-node, node) for node in range(1, 1000)])
    subgraphs = enumerate(chain(1000) + extra_edges for extra_edges in extra_edge_sets)
    edge_list = [
        (a + 2000 * i, b + 2000 * i) for i, subgraph in subgraphs for a, b in subgraph
    ]
    assert_counts_descendants(edge_list)
    assert len(step_sizes) < 30 and max(step_sizes) <= len(edge_list) + len(
        extra_edge_sets
    )


def test_converged_nodes_are_excluded_from_later_iterations(step_sizes):
    levels, width = 8, 10
    nodes = range(width, levels * width)
    edge_list = [
        ((n // width - 1) * width + (n + offset) % width, n)
        for n in nodes
        for offset in range(3)
    ]
    origins_df = make_df([(node,) for node in range(width)], "node bigint")
    result_df = nearest_origins(
        make_df(edge_list, "source bigint, target bigint"), origins_df
    )
    assert to_multiset(result_df.drop("origin")) == to_multiset(
        [(n, n // width) for n in range(levels * width)]
    )
    assert (
        step_sizes == sorted(step_sizes, reverse=True) and step_sizes[-1] <= 2 * width
    )


def test_long_chain_converges_quickly_without_transitive_closure(step_sizes):
    length = 1000
    edges_df = make_df(chain(length), "source bigint, target bigint")
    origins_df = make_df([(0,)], "node bigint")
    cases = [
        (
            lambda: connected_components(edges_df.toDF("a", "b")),
            lambda n: (n, 0, length),
            length,
        ),
        (lambda: nearest_origins(edges_df, origins_df), lambda n: (n, n, 0), length),
        (
            lambda: descendant_counts(edges_df),
            lambda n: (n, 1, *[length - 1 - n] * 2),
            length - 1,
        ),
    ]
    for algorithm, expected_row, row_count in cases:
        step_sizes.clear()
        assert to_multiset(algorithm()) == to_multiset(
            [expected_row(node) for node in range(row_count)]
        )
        assert len(step_sizes) < 30 and max(step_sizes) <= length
