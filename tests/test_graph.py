"""Test connected components and nearest-source search against brute force on adversarial graphs."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from payvigil.operators import components, graph
from payvigil.operators.graph import connected_groups, nearest_sources
from tests.support import LARGE_DATA_SETTINGS, settings


def build_chain_edges(nodes: list[int], item_prefix: str) -> set[tuple[int, str]]:
    return {
        (node, f"{item_prefix}-{index + offset}")
        for index, node in enumerate(nodes)
        for offset in (0, 1)
    }


def build_mixed_graph() -> set[tuple[int, str]]:
    """Build a graph with two chains, a cycle, a star on one item, a high-degree node, large IDs and random edges."""
    rng = Random(3)
    return (
        build_chain_edges(rng.sample(range(1000, 1060), 60), "shuffled")
        | build_chain_edges(list(range(2000, 2060)), "rising")
        | build_chain_edges([2**62 + 1, -(2**62) - 1, 2**62 + 3], "huge")
        | {
            (5000 + index, f"circle-{(index + offset) % 7}")
            for index in range(7)
            for offset in (0, 1)
        }
        | {(node, "wallet") for node in range(3000, 3200)}
        | {
            (node, f"spoke-{index}")
            for index in range(50)
            for node in (3000, 4000 + index)
        }
        | {(rng.randrange(150), f"random-{rng.randrange(150)}") for _ in range(200)}
    )


def relax_until_converged(edges: set[tuple[int, str]], labels: dict, propagate) -> dict:
    """Propagate labels between neighbours until convergence, keeping the minimum label for each node."""
    neighbours = [
        (a, b)
        for a, item in edges
        for b, other_item in edges
        if item == other_item and a != b
    ]
    while True:
        candidates = [(b, propagate(labels[a])) for a, b in neighbours if a in labels]
        updates = {
            node: label
            for node, label in candidates
            if node not in labels or label < labels[node]
        }
        if not updates:
            return labels
        labels |= updates


def create_edges_df(spark, edges):
    nodes, items = zip(*sorted(edges))
    return spark.createDataFrame(pa.table({"node": nodes, "item": items}))


@pytest.fixture(
    params=[{}, LARGE_DATA_SETTINGS], ids=["broadcast joins", "salted joins"]
)
def joins(spark, request):
    with settings(spark, request.param):
        yield


@pytest.mark.parametrize("max_item_nodes", [None, 199])
def test_connected_groups(spark, joins, max_item_nodes):
    edges = build_mixed_graph()
    eligible_edges = {
        edge for edge in edges if max_item_nodes is None or edge[1] != "wallet"
    }
    groups = relax_until_converged(
        eligible_edges, {node: node for node, _ in eligible_edges}, lambda group: group
    )
    expected = {
        node: group
        for node, group in groups.items()
        if list(groups.values()).count(group) > 1
    }
    assert sorted(
        connected_groups(create_edges_df(spark, edges), max_item_nodes).collect()
    ) == sorted(expected.items())


def test_nearest_sources(spark, joins):
    edges = build_mixed_graph()
    sources = [2000, 2040, 2**62 + 1, 3100, 3050, 5, 17, 90, 777_777]
    expected = relax_until_converged(
        edges,
        {node: (0, node) for node in sources},
        lambda best: (best[0] + 1, best[1]),
    )
    actual = nearest_sources(
        create_edges_df(spark, edges),
        spark.createDataFrame(pa.table({"node": sources})),
    ).collect()
    assert sorted((node, (hops, source)) for node, hops, source in actual) == sorted(
        expected.items()
    )
    assert expected[2020] == (20, 2000)


def test_long_chain_converges_in_few_iterations_with_single_row_batches(spark):
    nodes = Random(4).sample(range(10_000), 4000)
    with (
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}),
        patch.object(
            components, "_large_star", wraps=components._large_star
        ) as large_star_spy,
    ):
        groups = connected_groups(
            create_edges_df(spark, build_chain_edges(nodes, "long"))
        ).collect()
    assert dict(groups) == dict.fromkeys(nodes, min(nodes))
    assert 5 <= large_star_spy.call_count <= 14


def test_nearest_sources_traverses_long_chain_with_leaf_nodes_in_few_iterations(spark):
    nodes = Random(5).sample(range(10_000), 4000)
    edges = build_chain_edges(nodes, "long") | {
        (20_000 + index, f"long-{index}") for index in range(1, 4000)
    }
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        actual = nearest_sources(
            create_edges_df(spark, edges),
            spark.range(nodes[0], nodes[0] + 1).toDF("node"),
        ).collect()
    expected = {node: hops for hops, node in enumerate(nodes)} | {
        20_000 + hops: hops for hops in range(1, 4000)
    }
    assert {row.node: row.hops for row in actual} == expected
    assert materialize_spy.call_count <= 22
