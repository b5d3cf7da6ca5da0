"""Connected components and shortest paths for nodes linked by shared items.

The input is always a table of distinct (`node`, `item`) links, such as users and their cards. Null items create no
connections. Node pairs are never enumerated, so an item with a million nodes costs a million rows. Each step is
materialized to scratch storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.operators.components import connected_components
from payvigil.operators.frames import explode_rows, union_all
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize


def connected_groups(links: DataFrame, max_item_nodes: int | None = None) -> DataFrame:
    """Return each `node` that shares an item, along with its `group`, the smallest node ID in its component.

    If `max_item_nodes` is set, items linked to more nodes than that are ignored.
    """
    links = materialize(links)
    hubs = (
        links.groupBy("item")
        .agg(F.min("node").alias("hub"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    if max_item_nodes is not None:
        hubs = hubs.filter(F.col("nodes") <= max_item_nodes)
    hub_edges = salted_join(links, hubs, ["item"], spread_by=["node"], how="inner")
    return connected_components(hub_edges.select("node", "hub"))


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `node`, `hops` and the nearest `source` for every node reachable from a `node` in `sources`.

    Ties go to the smallest source ID. Nodes and items form a bipartite graph. Nodes with a single item are excluded
    from the search, and non-branching paths are contracted by pointer doubling in O(log(path length)) iterations.
    The search then takes one iteration per branch vertex along a path, regardless of the distance between them.
    """
    links = materialize(links)
    shared_items = links.groupBy("item").count().filter("count > 1").select("item")
    links = materialize(
        salted_join(links, shared_items, ["item"], spread_by=["node"], how="left_semi")
    )
    seeds = sources.select(
        _vertex_id("node").alias("tail"),
        F.lit(0).alias("steps"),
        F.col("node").alias("source"),
    )
    search_nodes = union_all(
        links.groupBy("node").count().filter("count > 1"), sources
    ).select("node")
    edges = _contract_paths(
        salted_join(links, search_nodes, ["node"], spread_by=["item"], how="left_semi"),
        seeds,
    )

    branch_paths = _search_shortest_paths(edges, seeds)
    vertex_paths = _select_shortest_paths(
        union_all(branch_paths, _candidate_paths(edges, branch_paths))
    )
    item_edges = links.select(
        _vertex_id("node").alias("tail"),
        _vertex_id("item").alias("head"),
        F.lit(1).alias("length"),
    )
    node_paths = _select_shortest_paths(
        union_all(seeds, _candidate_paths(item_edges, vertex_paths))
    )
    return node_paths.selectExpr(
        "bigint(substring(tail, 2)) AS node", "int(steps div 2) AS hops", "source"
    )


def _vertex_id(kind: str) -> Column:
    return F.concat(F.lit(kind[0]), F.col(kind).cast("string"))


def _contract_paths(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extend each edge from its `tail` to the first branch, leaf or seed vertex (`head`), recording the `length`."""
    node = _vertex_id("node")
    item = _vertex_id("item")
    edges = materialize(
        links.select(
            explode_rows([{"tail": node, "head": item}, {"tail": item, "head": node}])
        )
    )
    degree_two_vertices = (
        edges.groupBy("head")
        .agg(
            F.count("*").alias("degree"),
            F.min("tail").alias("one"),
            F.max("tail").alias("other"),
        )
        .filter("degree = 2")
        .join(seeds.select(F.col("tail").alias("head")), "head", "left_anti")
    )
    # Paths are keyed by `tail` and `first` hop. If a path ends at a non-seed degree-2 vertex, `onward` is its next hop.
    paths = salted_join(
        edges, degree_two_vertices, ["head"], spread_by=["tail"]
    ).selectExpr(
        "tail",
        "head AS first",
        "head",
        "if(tail = one, other, one) AS onward",
        "1 AS length",
    )
    active_count = None
    while True:
        paths = materialize(paths)
        is_active = F.col("onward").isNotNull()
        previous_count = active_count
        active_count = paths.filter(is_active).count()
        # If an iteration completes no paths, the remaining ones are cycles that the search cannot reach.
        if active_count in (0, previous_count):
            return paths.filter(~is_active).select("tail", "head", "length")
        successors = paths.selectExpr(
            "tail AS head", "first AS onward", "struct(head, onward, length) AS sequel"
        )
        extended_paths = (
            paths.filter(is_active)
            .join(successors, ["head", "onward"])
            .selectExpr(
                "tail",
                "first",
                "sequel.head",
                "sequel.onward",
                "length + sequel.length AS length",
            )
        )
        paths = union_all(paths.filter(~is_active), extended_paths)


def _candidate_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return a candidate path from `tail` to a source for each edge whose `head` already has a path."""
    joined_df = salted_join(
        edges,
        paths.withColumnRenamed("tail", "head"),
        ["head"],
        spread_by=["tail"],
        how="inner",
    )
    return joined_df.selectExpr("tail", "steps + length AS steps", "source")


def _select_shortest_paths(paths: DataFrame, *tie_breakers: str) -> DataFrame:
    shortest = F.min(F.struct("steps", "source", *tie_breakers))
    return paths.groupBy("tail").agg(shortest.alias("way")).select("tail", "way.*")


def _search_shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find each branch vertex's shortest path to a source, relaxing only the edges of newly improved vertices."""
    branch_edges = salted_join(
        edges,
        edges.selectExpr("head AS tail").distinct(),
        ["tail"],
        ["head"],
        "left_semi",
    )
    branch_edges = materialize(branch_edges)
    paths = seeds.withColumn("improved", F.lit(True))
    while True:
        candidates = _candidate_paths(
            branch_edges, paths.filter("improved")
        ).withColumn("improved", F.lit(True))
        paths = materialize(
            _select_shortest_paths(
                union_all(paths.withColumn("improved", F.lit(False)), candidates),
                "improved",
            )
        )
        if paths.filter("improved").isEmpty():
            return paths.drop("improved")
