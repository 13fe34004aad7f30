"""Iterative graph algorithms built on joins and aggregations.

Each iteration halves the remaining distances or graph size, so long chains converge quickly.
Each is written to the shared checkpoint directory, so a lost executor costs at most one iteration.
Joins on node keys are salted to handle skew, since one node may be incident to most of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import explode_rows, union_all
from assayer.operators.skew import HotKeys, salted_join
from assayer.sources.scratch import ScratchDirectory, MaterializedResult, materialize

# Shortcut lengths would double indefinitely in a cycle. This cap far exceeds any shortest path.
_MAX_SHORTCUT = 1 << 30


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(a, b)`` edges, excluding isolated nodes.

    Returns ``(node, component, component_size)``, where ``component`` is the smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into a nearby
    leader chosen by hash, and the next iteration runs on the contracted graph.
    """
    with ScratchDirectory(edges.sparkSession, "contraction") as scratch:
        remaining = scratch.keep_counted(edges.select("a", "b").filter("a <> b"))
        levels: list[MaterializedResult] = []
        while remaining.size or not levels:
            hot_keys = HotKeys(remaining.rows, ["a", "b"], remaining.size)
            levels.append(
                scratch.keep_counted(
                    _assign_leaders(remaining.rows, hot_keys, seed=len(levels))
                )
            )
            remaining = scratch.keep_counted(
                _contract_edges(remaining.rows, levels[-1].rows, hot_keys)
            )

        labels = levels[-1].rows
        for level in reversed(levels[:-1]):
            final_labels = labels.selectExpr("node AS leader", "leader AS final")
            labels = salted_join(
                level.rows, final_labels, "leader", "left", size=level.size
            ).selectExpr("node", "coalesce(final, leader) AS leader")
        labels = materialize(labels, "components")

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, "leader", size=levels[0].size).drop("leader")


def _assign_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Assign each ``node`` the ``leader`` it will be merged into.

    A node's candidate has the smallest hash among the node and its neighbours, except that a leaf
    always selects its neighbour. The leader is that candidate or the candidate's own candidate,
    whichever has the smaller hash. This contracts a star graph in a single iteration.
    """

    def min_by_hash(x: str, y: str) -> str:
        return f"if(xxhash64({seed}, {x}) < xxhash64({seed}, {y}), {x}, {y})"

    candidates = (
        edges.select(
            explode_rows([{"node": "a", "other": "b"}, {"node": "b", "other": "a"}])
        )
        .groupBy("node")
        .agg(
            F.expr(f"min_by(other, xxhash64({seed}, other)) AS other"),
            F.count("*").alias("n"),
        )
        .selectExpr("node", f"if(n = 1, other, {min_by_hash('node', 'other')}) AS pick")
    )
    return salted_join(
        candidates, candidates.toDF("pick", "onward"), "pick", hot=hot_keys
    ).selectExpr("node", f"{min_by_hash('pick', 'onward')} AS leader")


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = edges
    for endpoint in ("a", "b"):
        joined = salted_join(
            joined, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, hot=hot_keys
        )
    return (
        joined.filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the nearest origin of every reachable node, breaking ties by the smallest ``origin``.

    ``edges`` are distinct ``(source, target)`` pairs, and ``origins`` are distinct ``node`` values,
    which reach themselves at 0 hops. Returns ``(node, hops, origin)``.

    Computes multi-source shortest paths by relaxing edges until no label improves. An edge is
    removed once it has propagated a final label, or if its source has no incoming edges. A node
    with no remaining edges is settled and excluded from later iterations. An edge whose source has
    in-degree 1 is replaced by a shortcut from that source's predecessor, which doubles the distance
    each iteration covers along chains.
    """
    in_edges = edges.selectExpr("target AS node", "source AS via", "1L AS steps")
    origin_labels = origins.selectExpr(
        "node", "struct(0L AS hops, node AS origin) AS best"
    )
    active_origins = origin_labels.join(
        edges.selectExpr("source AS node").distinct(), "node", "left_semi"
    )
    initial = union_all(
        [salted_join(in_edges, origins, "node", "left_anti"), active_origins], pad=True
    )

    with ScratchDirectory(edges.sparkSession, "relaxation") as scratch:
        states = [scratch.keep_counted(initial.withColumn("settled", F.lit(False)))]
        while states[-1].matching:
            states.append(scratch.keep_counted(_relax(states[-1]), F.col("improved")))
        partial_results = [
            *(state.rows.filter("settled") for state in states[1:-1]),
            states[-1].rows,
        ]
        by_node = union_all(partial_results).filter("best.hops > 0").groupBy("node")
        reached = materialize(by_node.agg(F.min("best").alias("best")), "origins")
    return reached.unionByName(origin_labels).selectExpr(
        "node", "int(best.hops) AS hops", "best.origin"
    )


def _relax(state: MaterializedResult) -> DataFrame:
    """Run one iteration of edge relaxation.

    Each row is an edge of length ``steps`` from ``via`` to ``node``, or only a label for ``node``
    if ``via`` is null.
    """
    unsettled = state.rows.filter("NOT settled")
    edges = unsettled.filter("via IS NOT NULL")
    sources = edges.selectExpr("via AS node", "true AS feeds")
    by_node = union_all([unsettled, sources], pad=True).groupBy("node")
    nodes = by_node.agg(
        F.count("feeds").alias("feeds"),
        F.min("best").alias("known"),
        F.count("via").alias("ways"),
        F.max("via").alias("only_via"),
        F.expr("max(steps) FILTER (WHERE via IS NOT NULL) AS only_steps"),
        F.expr("min(best) FILTER (WHERE via IS NULL) AS fixed"),
    )
    # Keep nodes with outgoing edges unsettled, since a new shortcut may reference them.
    labels = nodes.selectExpr("node", "fixed AS best", "ways + feeds = 0 AS settled")

    candidate_label = (
        "if(known IS NULL, NULL, struct(known.hops + steps AS hops, known.origin))"
    )
    can_shortcut = f"ways = 1 AND steps + only_steps < {_MAX_SHORTCUT}"
    upstream = nodes.withColumnRenamed("node", "via")
    relaxed_edges = salted_join(edges, upstream, "via", size=state.size).selectExpr(
        "node",
        f"CASE WHEN {can_shortcut} THEN only_via WHEN ways > 0 THEN via END AS via",
        f"if({can_shortcut}, steps + only_steps, steps) AS steps",
        f"least(best, {candidate_label}) AS best",
        f"NOT least(best, {candidate_label}) <=> best AS improved",
        "false AS settled",
    )
    return union_all([relaxed_edges, labels], pad=True).filter(
        "via IS NOT NULL OR best IS NOT NULL"
    )
