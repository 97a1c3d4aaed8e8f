"""Graph algorithms on edge tables with the columns `src` and `dst`.

Each algorithm iterates joins and aggregations until convergence. Aggregations combine map-side
before the shuffle, and high-degree nodes are salted in edge-to-node joins. The edges are read
several times, so they should be materialized. Every iteration is written to the checkpoint
directory, so losing an executor costs at most one iteration.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by, xxhash64

from rampwise.operators.joins import Lookup, union, with_aggregates
from rampwise.operators.linear import solve_sparse
from rampwise.sources.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with a `label`, its connected component's representative node.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours,
    until no edges remain. This removes a constant fraction of the nodes regardless of topology, so
    long chains take O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Labels are then propagated back through the contractions.
    """
    remaining_df = edges.select("src", "dst")
    contractions = []
    while not contractions or not remaining_df.isEmpty():
        contraction = Lookup.of(
            _merge_targets(remaining_df, salt=len(contractions)),
            ["node"],
            demand="degree",
        )
        contractions.append(contraction)
        remaining_df = materialize(
            contraction.attach(contraction.attach(remaining_df, "a", "src"), "b", "dst")
            .filter("a.label != b.label")
            .selectExpr(
                "least(a.label, b.label) AS src", "greatest(a.label, b.label) AS dst"
            )
            .distinct()
        )

    labels_df = contractions.pop().rows
    for contraction in reversed(contractions):
        # Later iterations have fewer nodes, and only high-degree nodes are the target of many
        # merges, so this iteration's size and skew statistics also apply to its labels.
        joined_df = replace(contraction, rows=labels_df).attach(
            contraction.rows, "later", "label"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(later.label, label) AS label"
        )
    return labels_df.select("node", "label")


def _merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    candidates_df = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, label)"
    )
    return candidates_df.groupBy("node").agg(
        min_by("label", xxhash64(lit(salt), "label")).alias("label"),
        expr("count(*) div 2 AS degree"),
    )


@keeps_only_its_result
def longest_paths(edges: DataFrame) -> DataFrame:
    """Return each `node` of a DAG with its `depth` and `source`.

    `depth` is the number of edges on the longest path ending at the node. `source` is the smallest
    root (a node with no incoming edges) that reaches it. Raises `ValueError` on a cycle.

    Each iteration updates a node from its predecessors and one distant ancestor, its `shortcut`.
    Pointer jumping then doubles that shortcut by following the ancestor's own, so a chain takes
    O(log n) iterations. The shortcuts are reset once all of them have terminated at a root.
    """
    links = edges.selectExpr("src", "dst AS node", "1L AS hops", "false AS is_shortcut")
    nodes_df = (
        edges.selectExpr("stack(2, src, NULL, dst, src) AS (node, feeder)")
        .groupBy("node")
        .agg(F.min("feeder").alias("shortcut"), count("*").alias("asked"))
        .selectExpr(
            "*",
            "1L AS hops",
            "0L AS depth",
            "IF(shortcut IS NULL, node, NULL) AS source",
        )
    )
    node_state = Lookup.of(nodes_df, ["node"], demand="asked")
    reset_shortcuts = False
    while True:
        node_state = Lookup.of(
            _relax(node_state, links, reset_shortcuts), ["node"], demand="asked"
        )
        num_changed, num_shortcuts, has_cycle = node_state.rows.selectExpr(
            "count_if(changed)", "count(shortcut)", "max(depth) >= count(*)"
        ).first()
        if has_cycle:
            raise ValueError("the graph has a cycle")
        if not num_changed:
            return node_state.rows.select("node", "depth", "source")
        reset_shortcuts = not num_shortcuts


def _relax(known: Lookup, links: DataFrame, start_afresh: bool) -> DataFrame:
    """Run one `longest_paths` iteration. `asked` counts a node's outgoing edges and shortcuts."""
    shortcuts_df = known.rows.filter("shortcut IS NOT NULL").selectExpr(
        "shortcut AS src", "node", "hops", "true AS is_shortcut"
    )
    if start_afresh:
        shortcut, hops = "src", "hops"
    else:
        shortcut = "IF(is_shortcut, feeder.shortcut, NULL)"
        hops = "hops + feeder.hops"
    # Each edge sends a message to its destination, and is counted at `src` and its next shortcut.
    messages_df = known.attach(union(links, shortcuts_df), "feeder", "src").selectExpr(
        f"""stack(3,
              node, feeder.depth + hops, feeder.source, {shortcut}, {hops}, 0,
              src, NULL, NULL, NULL, NULL, int(NOT is_shortcut),
              {shortcut}, NULL, NULL, NULL, NULL, 1
            ) AS (node, depth, source, shortcut, hops, asked)"""
    )
    previous_df = known.rows.selectExpr(
        "node", "depth", "source", "depth AS old_depth", "source AS old_source"
    )
    shortcut_depth = "IF(shortcut IS NULL, NULL, depth)"
    is_unchanged = "max(depth) = max(old_depth) AND min(source) <=> min(old_source)"
    return (
        union(previous_df, messages_df.filter("node IS NOT NULL"))
        .groupBy("node")
        .agg(
            expr("max(depth) AS depth"),
            expr("min(source) AS source"),
            expr(f"max_by(shortcut, {shortcut_depth}) AS shortcut"),
            expr(f"max_by(hops, {shortcut_depth}) AS hops"),
            expr("sum(asked) AS asked"),
            expr(f"NOT ({is_unchanged}) AS changed"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `rank` of each `node`, weighting edges by their positive `weight`.

    The ranks are the solution of ``visits = 1 + damping * arrivals``, normalized to sum to 1, and
    `tolerance` bounds that equation's RMS residual. Dangling nodes teleport uniformly, which only
    rescales the solution, so they need no separate term.
    """
    endpoints_df = edges.selectExpr(
        "stack(2, src, weight, dst, NULL) AS (node, weight)"
    )
    totals_df = endpoints_df.groupBy("node").agg(
        F.sum("weight").alias("leaving"), count("*").alias("edges")
    )
    node_lookup = Lookup.of(totals_df, ["node"], demand="edges")
    transitions_df = node_lookup.attach(edges, "start", "src").selectExpr(
        "dst AS unknown",
        "src AS other",
        f"-{damping!r}D * weight / start.leaving AS entry",
    )
    teleport_df = node_lookup.rows.selectExpr(
        "node AS unknown", "node AS other", "1D AS entry", "1D AS goal"
    )
    visits_df = solve_sparse(
        union(teleport_df, transitions_df), relative_residual=tolerance
    )
    with_total_df = with_aggregates(visits_df, [], {"total": F.sum("value")})
    return with_total_df.selectExpr("unknown AS node", "value / total AS rank")
