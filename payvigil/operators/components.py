"""Connected components for graphs with integer node IDs, using the same distributed algorithm at any scale."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize

BATCHES_PER_CONTRACTION = 64


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` with its `group`, the smallest node ID in its component. Self-loops are ignored.

    Each row of `pairs` holds the two endpoints of an edge. Alternating large-star and small-star steps turn each
    component into a star rooted at its smallest node, in a number of iterations logarithmic in its size (Kiveris
    et al., "Connected Components in MapReduce and Beyond"). The edge count never grows. Each iteration is
    materialized to scratch storage to truncate lineage and survive executor loss.
    """
    edges = _contract_local_edges(pairs)
    while not _is_star_forest(edges):
        edges = _contract_local_edges(_small_star(_large_star(edges), probe=edges))
    node_groups = edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("group")
    )
    return node_groups.distinct()


def local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node IDs of an edge array and the smallest node ID in each node's component."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    edges = node_indices.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return nodes, nodes[parent]


def _contract_local_edges(pairs: DataFrame) -> DataFrame:
    """Contract edges into stars within each partition, returning (`high`, `low`) edges with the same components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CONTRACTION):
            nodes, roots = local_connected_components(
                np.concatenate([np.column_stack(batch.columns) for batch in chunk])
            )
            yield pa.record_batch({"high": nodes, "low": roots}).filter(nodes != roots)

    left, right = (pairs[index].cast("long") for index in range(2))
    edges = pairs.filter(left != right).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    return materialize(
        edges.distinct().mapInArrow(contract_partition, "high long, low long")
    )


def _lowest_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges, _lowest_neighbours(edges, "low"), ["low"], spread_by=["high"]
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = salted_join(
        edges,
        _lowest_neighbours(edges, "high"),
        ["high"],
        spread_by=["low"],
        probe=probe,
    )
    return joined_df.selectExpr("if(low = lowest, high, low) AS node", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root: itself or its only smaller neighbour."""
    roots = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return (
        roots.groupBy("node")
        .agg((F.min("low") < F.max("low")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
