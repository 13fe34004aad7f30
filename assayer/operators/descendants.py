"""Count each node's descendants in a directed graph without building the full transitive closure.

A node with one parent is reachable only through that parent, so the graph decomposes into trees.
Each tree's *root* is a node with zero or multiple parents, or one chosen node of a simple cycle.
Every non-tree edge is an *exit edge*, from a *gateway* node in a tree to a root. A node reaches its
own subtree plus every tree reachable through its exit edges. Trees are disjoint, so their sizes can
be summed.

Nodes with the same gateways in their subtrees form an unbranched path, or *run*, and reach the same
roots. Each run is contracted to one weighted edge, and distances are computed only between the
remaining nodes. A chain, tree, cycle or diamond needs one row per node, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.frames import explode_rows, union_all
from assayer.operators.skew import blocked_join, salted_join
from assayer.sources.scratch import ScratchDirectory, MaterializedResult, materialize

# Grouping key shared by all nodes in the same run.
_GATEWAY_COLUMNS = ["first_gate", "gates"]


def descendant_counts(edges: DataFrame) -> DataFrame:
    """Compute the exact descendant count of every source node.

    ``edges`` must be distinct ``(source, target)`` pairs with no self-loops.

    Returns ``(node, children, descendants, max_hops)``: the out-degree, the number of other
    reachable nodes, and the maximum shortest-path distance to any of them.
    """
    with ScratchDirectory(edges.sparkSession, "descendants") as scratch:
        pruned_sources = scratch.keep(_find_single_edge_sources(edges))
        core_counts = scratch.keep(
            _compute_reachability(
                salted_join(edges, pruned_sources, "source", "left_anti"), scratch
            )
        )
        pruned_counts = salted_join(
            pruned_sources, core_counts, "node", "left"
        ).selectExpr(
            "source AS node",
            "1L AS children",
            "1 + coalesce(descendants, 0) AS descendants",
            "1 + coalesce(max_hops, 0) AS max_hops",
        )
        return materialize(core_counts.unionByName(pruned_counts), "reach")


def _find_single_edge_sources(edges: DataFrame) -> DataFrame:
    """Find each ``source`` with no incoming edges and a single outgoing edge, to ``node``.

    Its counts can be derived from that node's, and no path passes through it. Pruning it prevents
    a chain in which every node has its own extra source from splitting into one tree per node.
    """
    endpoints = explode_rows(
        [{"source": "source", "node": "target"}, {"source": "target", "node": "NULL"}]
    )
    only_target = F.expr("if(count(*) = 1, max(node), NULL) AS node")
    return (
        edges.select(endpoints)
        .groupBy("source")
        .agg(only_target)
        .filter("node IS NOT NULL")
    )


def _compute_reachability(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    forest = _with_parents(edges, scratch)
    roots = forest.filter("parent IS NULL").selectExpr("node AS target")
    exit_edges = scratch.keep(salted_join(edges, roots, "target", "left_semi"))
    nodes = _compute_subtree_stats(forest, exit_edges, scratch)
    downstream_stats = scratch.keep(
        _compute_downstream_stats(nodes, exit_edges, scratch)
    )

    stats = salted_join(
        nodes.filter("children > 0"),
        downstream_stats.drop("root"),
        _GATEWAY_COLUMNS,
        "left",
    )
    stats = salted_join(
        stats,
        _compute_cycle_level_stats(nodes, downstream_stats),
        ["root", "depth"],
        "left",
    )
    # A node with a path back to its own root also reaches the rest of its own tree.
    max_outside_depth = (
        "CASE WHEN depth + height < tree_height THEN tree_height ELSE aside END"
    )
    max_exit_hops = f"run_end - depth + greatest(farthest, if(depth > 0, back + {max_outside_depth}, NULL))"
    return stats.selectExpr(
        "node",
        "children",
        "coalesce(reached, 0) + if(back IS NULL, size, 0) - 1 AS descendants",
        f"int(greatest(height, {max_exit_hops})) AS max_hops",
    )


def _with_parents(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``(node, parent, children)`` for every node. Roots have a null parent."""
    endpoints = edges.selectExpr("target AS node", "source AS parent").unionByName(
        edges.selectExpr("source AS node"), allowMissingColumns=True
    )
    nodes = scratch.keep(
        endpoints.groupBy("node").agg(
            F.expr("if(count(parent) = 1, max(parent), NULL) AS parent"),
            F.expr("count_if(parent IS NULL) AS children"),
        )
    )
    internal_nodes = nodes.filter("parent IS NOT NULL AND children > 0")
    cycle_roots = _find_cycle_min_nodes(internal_nodes, scratch).withColumn(
        "cut", F.lit(True)
    )
    return nodes.join(cycle_roots, "node", "left").selectExpr(
        "node", "if(cut, NULL, parent) AS parent", "children"
    )


def _find_cycle_min_nodes(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Find each cycle's minimum node, which is its own smallest ancestor, by pointer doubling.

    A node is dropped when its ancestor chain ends. The loop converges when no node is dropped and
    none finds a smaller ancestor. Only cycles and their descendants then remain, and each node has
    traversed its entire cycle.
    """
    state = scratch.keep_counted(
        nodes.selectExpr("node", "parent AS up", "parent AS least")
    )
    should_continue = state.size
    while should_continue:
        ancestors = state.rows.selectExpr(
            "node AS up", "up AS further", "least AS least_above"
        )
        doubled = salted_join(state.rows, ancestors, "up", size=state.size).selectExpr(
            "node",
            "further AS up",
            "least(least, least_above) AS least",
            "least_above < least AS new",
        )
        previous_size = state.size
        state = scratch.keep_counted(doubled, F.col("new"))
        should_continue = state.size and (state.matching or state.size < previous_size)
    return state.rows.filter("least = node").select("node")


def _compute_subtree_stats(
    nodes: DataFrame, exit_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Add each node's ``root`` and ``depth``, and its subtree's ``size``, ``height`` and gateways.

    Loop invariant: a node's subtree statistics cover the nodes fewer than ``span`` levels below it,
    and ``up`` is its ancestor exactly ``span`` levels above.
    """
    gateways = exit_edges.selectExpr(
        "source AS node", "source AS first_gate"
    ).distinct()
    initial = nodes.join(gateways, "node", "left").selectExpr(
        "*",
        "parent AS up",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "1L AS size",
        "0L AS height",
        "bigint(first_gate IS NOT NULL) AS gates",
    )
    state = scratch.keep_counted(initial, F.isnotnull("up"))
    span = 1
    while state.matching:
        state = scratch.keep_counted(
            _pointer_doubling_step(state, span), F.isnotnull("up")
        )
        span = 2 * span
    return state.rows.drop("up")


def _pointer_doubling_step(state: MaterializedResult, span: int) -> DataFrame:
    ancestors = state.rows.selectExpr("node AS up", "struct(up, root, depth) AS above")
    doubled = salted_join(
        state.rows, ancestors, "up", "left", size=state.size
    ).withColumns(
        {
            "up": F.col("above.up"),
            "root": F.coalesce("above.root", "root"),
            "depth": F.expr("depth + coalesce(above.depth, 0)"),
        }
    )
    propagated_stats = state.rows.filter("up IS NOT NULL").selectExpr(
        "up AS node", "size", f"height + {span} AS height", *_GATEWAY_COLUMNS
    )
    max_agg_columns = ("parent", "children", "up", "root", "depth", "height")
    return (
        union_all([doubled, propagated_stats], pad=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in max_agg_columns),
            *(F.sum(name).alias(name) for name in ("size", "gates")),
            F.min("first_gate").alias("first_gate"),
        )
    )


def _compute_downstream_stats(
    nodes: DataFrame, exit_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Compute reachability statistics from the last node of each run, at depth ``run_end``.

    ``reached`` is the total size of all reachable trees, ``farthest`` is the maximum distance to a
    node in another tree, and ``back`` is the distance to the run's own root (null if unreachable).
    """
    runs = scratch.keep(
        nodes.filter("gates > 0")
        .groupBy(*_GATEWAY_COLUMNS, "root")
        .agg(
            F.expr("min_by(coalesce(parent, node), depth) AS fork"),
            F.max_by("node", "depth").alias("last"),
            F.max("depth").alias("run_end"),
            F.expr("max(depth) - greatest(min(depth) - 1, 0) AS hops"),
        )
    )
    run_edges = runs.filter("hops > 0").selectExpr(
        "fork AS source", "last AS target", "hops"
    )
    distances = _compute_shortest_distances(
        run_edges.unionByName(exit_edges.withColumn("hops", F.lit(1))), scratch
    )

    trees = nodes.filter("depth = 0").selectExpr("node AS target", "size", "height")
    tree_distances = salted_join(distances.rows, trees, "target", size=distances.size)
    run_ends = runs.selectExpr("last AS source", *_GATEWAY_COLUMNS, "root", "run_end")
    return (
        salted_join(tree_distances, run_ends, "source", size=distances.size)
        .groupBy(*_GATEWAY_COLUMNS, "root", "run_end")
        .agg(
            F.sum("size").alias("reached"),
            F.expr("max(hops + height) FILTER (WHERE target <> root) AS farthest"),
            F.expr("max(hops) FILTER (WHERE target = root) AS back"),
        )
    )


def _compute_shortest_distances(
    edges: DataFrame, scratch: ScratchDirectory
) -> MaterializedResult:
    """Compute all-pairs shortest distances in ``hops`` by path doubling, excluding self-pairs."""
    paths = scratch.keep_counted(edges.withColumn("legs", F.lit(1)))
    span = 1
    while paths.matching:
        frontier = paths.rows.filter(F.col("legs") == span)
        prefixes = frontier.selectExpr("source", "target AS middle", "hops AS lead")
        suffixes = paths.rows.withColumnRenamed("source", "middle")
        extended_paths = blocked_join(prefixes, suffixes, "middle").selectExpr(
            "source", "target", "lead + hops AS hops", f"legs + {span} AS legs"
        )
        shortest_paths = (
            paths.rows.unionByName(extended_paths.filter("source <> target"))
            .groupBy("source", "target")
            .agg(F.expr("min(struct(hops, legs)) AS best"))
            .select("source", "target", "best.*")
        )
        span *= 2
        paths = scratch.keep_counted(shortest_paths, F.col("legs") == span)
    return paths


def _compute_cycle_level_stats(
    nodes: DataFrame, downstream_stats: DataFrame
) -> DataFrame:
    """Compute ``tree_height`` and ``aside`` per depth for trees with a cycle through their root.

    For a node at that depth on a longest root-to-leaf path, ``aside`` is the maximum depth outside
    its subtree. The window processes one row per level, regardless of the tree's width.
    """
    cycle_roots = downstream_stats.filter("back IS NOT NULL").select("root").distinct()
    heights = nodes.filter("depth = 0").selectExpr("root", "height AS tree_height")
    other_branch_depth = """if(count_if(depth + height = tree_height) > 1, tree_height,
                  max(depth + height) FILTER (WHERE depth + height < tree_height))"""
    max_other_branch_depth = F.max("rival").over(
        Window.partitionBy("root").orderBy("depth")
    )
    return (
        salted_join(nodes, heights.join(cycle_roots, "root", "left_semi"), "root")
        .groupBy("root", "depth", "tree_height")
        .agg(F.expr(other_branch_depth).alias("rival"))
        .withColumn("aside", F.greatest(max_other_branch_depth, F.col("depth") - 1))
    )
