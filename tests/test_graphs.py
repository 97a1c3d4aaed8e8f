"""Test the graph operators against brute-force reference implementations."""

import random

import numpy as np
import pytest

from rampwise.operators import graphs
from rampwise.operators.graphs import component_labels, longest_paths, page_rank
from rampwise.plans.network import station_centrality
from rampwise.sources.scratch import materialize
from tests.support import assert_same_rows

# Large enough that consecutive IDs collide if cast to double.
FIRST_ID = 2**60


def test_connected_components(spark, either_plan):
    rng = random.Random(2)
    nodes = rng.sample(range(FIRST_ID, FIRST_ID + 1000), 300)
    chain = list(zip(nodes[:120], nodes[1:120]))
    star = [(nodes[120], n) for n in nodes[121:180]]
    edges = (
        chain
        + star
        + [tuple(rng.choices(nodes[180:], k=2)) for _ in range(60)]
        + [(-5, -5)]
    )
    expected = {node: node for edge in edges for node in edge}
    for _ in edges:
        for src, dst in edges:
            expected[src] = expected[dst] = min(expected[src], expected[dst])

    edges_df = materialize(
        spark.createDataFrame(edges + edges[:9], "src long, dst long")
    )
    labels = dict(component_labels(edges_df).collect())
    min_node_by_label = {
        label: node for node, label in sorted(labels.items(), reverse=True)
    }
    assert {
        node: min_node_by_label[label] for node, label in labels.items()
    } == expected


def test_connected_components_handle_hub_and_giant_component_with_default_config(spark):
    star_df = spark.range(1, 300_000).selectExpr("-id - 1 AS src", "-1L AS dst")
    tree_df = spark.range(1, 20_000).selectExpr(
        "id AS src", "pmod(xxhash64(id), id) AS dst"
    )
    sizes_df = (
        component_labels(materialize(star_df.union(tree_df))).groupBy("label").count()
    )
    assert sorted(size for _, size in sizes_df.collect()) == [20_000, 300_000]


def test_longest_paths(spark, either_plan):
    rng = random.Random(3)
    topo_order = rng.sample(range(FIRST_ID, FIRST_ID + 1000), 120)
    index_pairs = [(i, i + 2) for i in range(0, 118, 2)]
    index_pairs += [tuple(sorted(rng.sample(range(120), 2))) for _ in range(50)]
    expected = {}
    for i in sorted({i for pair in index_pairs for i in pair}):
        predecessors = [
            expected[topo_order[start]] for start, end in index_pairs if end == i
        ]
        depth = max((depth + 1 for depth, _ in predecessors), default=0)
        source = min((source for _, source in predecessors), default=topo_order[i])
        expected[topo_order[i]] = (depth, source)

    edges = [(topo_order[start], topo_order[end]) for start, end in index_pairs]
    edges_df = materialize(spark.createDataFrame(edges, "src long, dst long"))
    expected_rows = [(node, *path_info) for node, path_info in expected.items()]
    assert_same_rows(longest_paths(edges_df).collect(), expected_rows)


def test_longest_paths_converges_quickly_on_long_chain(spark, monkeypatch):
    calls, relax = [], graphs._relax
    monkeypatch.setattr(graphs, "_relax", lambda *args: calls.append(1) or relax(*args))
    # A smaller source ID reaches the chain through a side branch, after the first shortcuts
    # have already skipped past the merge node.
    edges = [(node, node + 1) for node in range(2000)] + [
        (-9, -8),
        (-8, -7),
        (-7, -6),
        (-6, 100),
    ]
    paths_df = longest_paths(
        materialize(spark.createDataFrame(edges, "src long, dst long"))
    )
    expected = [(node, node, 0 if node < 100 else -9) for node in range(2001)]
    assert_same_rows(paths_df.filter("node >= 0").collect(), expected)
    assert len(calls) < 30


def test_longest_paths_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        longest_paths(spark.range(3).selectExpr("id AS src", "(id + 1) % 3 AS dst"))


def exact_page_rank(edges: list[tuple], damping: float) -> dict:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition.T, teleport
            ).tolist(),
        )
    )


def test_page_rank_with_dangling_nodes(spark, either_plan):
    rng = random.Random(4)
    edges = [
        (rng.randrange(10), rng.randrange(2, 14), rng.uniform(1, 9)) for _ in range(40)
    ]
    edges_df = materialize(
        spark.createDataFrame(edges, "src int, dst int, weight double")
    )
    ranks = dict(page_rank(edges_df, damping=0.3, tolerance=1e-5).collect())
    assert ranks == pytest.approx(exact_page_rank(edges, 0.3), abs=1e-5)
