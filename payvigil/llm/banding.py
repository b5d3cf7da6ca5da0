"""Build verified clusters of similar texts from band hashes, without materializing a row per pair.

Exact duplicates are first collapsed into one node. Buckets with the same lowest-ranked member are then merged into one
neighbourhood, so texts that collide in many bands are grouped only once. A neighbourhood too large for one task is
partitioned into blocks, which are compared pairwise. Each block pair returns one row per linked text: its link count
and its component root. Texts that share several neighbourhoods are compared only in the lowest-ranked one, so links
are not double-counted.

Each text is first compared with the hub, the lowest-ranked member of its neighbourhood, so a huge group of
near-duplicates costs only a few comparisons per text. When only clusters are needed, texts that match the hub need not
be compared with each other. When links are counted, texts within half the distance threshold of the hub form a clique:
by the triangle inequality every pair is linked, so their link counts follow from the clique size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.llm.columns import (
    ROW_KEY_COLUMNS,
    doc_id,
    to_keyed_rows,
    row_key_columns,
    sanitized_text,
)
from payvigil.operators.components import (
    connected_components,
    local_connected_components,
)
from payvigil.operators.frames import union_all
from payvigil.operators.skew import fits_broadcast, salted_join
from payvigil.sources.scratch import materialize

BLOCK_TEXTS = 256
BLOCK_BYTES = 2 << 20

_COLUMNS_PER_PRODUCT = 8192

# Takes a block pair's texts and the left and right indices of candidate pairs; returns a mask of the linked pairs.
Verifier = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def cluster_similar_documents(
    docs: DataFrame,
    sketch: Column,
    verify: Verifier,
    texts_per_block: int = BLOCK_TEXTS,
    verify_half_distance: Verifier | None = None,
) -> DataFrame:
    """Assign each row to a cluster of similar documents.

    Returns `doc_id`, the row key, `class_id`, `class_size`, `is_first` (in its cluster) and, optionally, `n_links`.

    `sketch` is a struct of `digest`, equal only for exact duplicates, and `bands`, an array of hashes. A cluster is a
    connected component, labelled with its smallest id. `n_links` counts the other rows that are duplicates or direct
    matches. To include it, pass `verify_half_distance`, a verifier with half the distance threshold of `verify`. The
    distance must be a metric.
    """
    sketched = docs.select(
        doc_id(),
        *row_key_columns(),
        F.octet_length(sanitized_text()).alias("bytes"),
        sketch.alias("sketch"),
    )
    rows = materialize(sketched.select("doc_id", *ROW_KEY_COLUMNS, "bytes", "sketch.*"))
    deduplicated = rows.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id")).alias("first"),
        F.max("bytes").alias("bytes"),
        F.any_value("bands").alias("bands"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    memberships = _build_bucket_memberships(nodes)
    candidates = materialize(
        nodes.join(memberships, "node", "left_semi").select("node", "copies", "first.*")
    )
    texts = docs.select(*row_key_columns(), sanitized_text().alias("text"))
    if fits_broadcast(candidates):
        texts = texts.join(F.broadcast(candidates), ROW_KEY_COLUMNS, "left_semi")
    texts = materialize(
        texts.dropDuplicates(ROW_KEY_COLUMNS)
        .join(candidates, ROW_KEY_COLUMNS)
        .select("node", "copies", "text")
    )

    hub_matches = materialize(
        _compare_with_hubs(
            _assign_blocks(memberships, texts, texts_per_block),
            verify_half_distance or verify,
        )
    )
    if verify_half_distance:
        hub_matches = _assign_cliques(hub_matches, candidates)
        memberships = _mark_largest_cliques_resolved(memberships, hub_matches)
    else:
        memberships = memberships.join(hub_matches, ["hub", "node"], "left").withColumn(
            "settled", F.col("root").isNotNull()
        )
    block_matches = materialize(
        _compare_block_pairs(
            _assign_blocks(memberships, texts, texts_per_block), verify
        )
    )
    clusters = _add_cluster_metadata(rows, nodes, union_all(block_matches, hub_matches))
    return clusters if verify_half_distance else clusters.drop("n_links")


def keep_first_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the row of `docs` with the smallest id in each cluster from `cluster_similar_documents`."""
    deduplicated = to_keyed_rows(docs).dropDuplicates(ROW_KEY_COLUMNS)
    return deduplicated.join(
        clusters.filter("is_first"), ROW_KEY_COLUMNS, "left_semi"
    ).select("row.*")


def pairwise_intersection_sizes(
    values: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return a matrix of the number of distinct values shared by each pair of sets. The diagonal is undefined."""
    _, columns, value_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts > 1
    set_ids = set_ids[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (num_sets, min(_COLUMNS_PER_PRODUCT, num_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _build_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return one row per (`node`, `hub`) for buckets with multiple members. A node has at most one hub per band."""
    members = nodes.select(
        "node", F.xxhash64("digest").alias("rank"), F.explode("bands").alias("band")
    )
    hubs = (
        members.groupBy("band")
        .agg(F.min("rank").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    collisions = salted_join(
        members.drop("rank"), hubs, ["band"], spread_by=["node"], how="inner"
    )
    memberships = collisions.select("node", "hub").distinct().join(nodes, "node")
    initial_state = ("false AS settled", "node AS clique")
    return materialize(
        memberships.selectExpr(
            "node", "hub", "bytes", "xxhash64(digest) = hub AS is_hub", *initial_state
        )
    )


def _assign_blocks(
    memberships: DataFrame, texts: DataFrame, texts_per_block: int
) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, adding each member's `block`, `text` and `hubs`.

    `blocks` is the total block count; the first `open` blocks hold the unresolved members.
    """

    def count_blocks(condition: Column) -> Column:
        num_texts = F.count_if(condition)
        total_bytes = F.sum(F.when(condition, F.col("bytes")))
        return F.ceil(
            F.greatest(
                num_texts / texts_per_block,
                F.least(total_bytes / BLOCK_BYTES, num_texts),
            )
        )

    is_resolved = F.col("settled")
    node_hash = F.xxhash64("node")
    block_counts = memberships.groupBy("hub").agg(
        count_blocks(~is_resolved).alias("open"),
        count_blocks(is_resolved).alias("closed"),
    )
    block = F.when(is_resolved, F.col("open") + F.pmod(node_hash, "closed")).otherwise(
        F.pmod(node_hash, "open")
    )
    num_blocks = (F.col("open") + F.col("closed")).alias("blocks")
    membership = F.struct(
        "hub", "is_hub", "settled", "clique", "open", num_blocks, block.alias("block")
    )
    by_node = (
        salted_join(memberships, block_counts, ["hub"], ["node"])
        .groupBy("node")
        .agg(F.collect_list(membership).alias("seats"))
    )
    assignments = texts.join(by_node, "node").select(
        *texts.columns, F.col("seats.hub").alias("hubs"), F.inline("seats")
    )
    return assignments.filter("open > 0")


def _compare_with_hubs(assignments: DataFrame, verify: Verifier) -> DataFrame:
    """Return `hub`, `node` and `root` (the hub's node id) for each hub and every member that matches it."""

    def compare(block: pa.Table) -> pa.Table:
        hub_idx = block["is_hub"].to_numpy().argmax()
        others = np.delete(np.arange(len(block)), hub_idx)
        linked = others[
            verify(
                block["text"].combine_chunks(), np.full_like(others, hub_idx), others
            )
        ]
        matches = block.select(["hub", "node"]).take(np.append(linked, hub_idx))
        return matches.append_column(
            "root", pa.repeat(block["node"][hub_idx], len(matches))
        )

    target_blocks = F.when(
        F.col("is_hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array("block"))
    exploded = assignments.select(
        "hub", "node", "is_hub", "text", F.explode(target_blocks).alias("block")
    )
    hub_matches = exploded.groupBy("hub", "block").applyInArrow(
        compare, "hub long, node long, root long"
    )
    return hub_matches.groupBy("hub", "node").agg(F.min("root").alias("root"))


def _assign_cliques(hub_matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each `node` the `root` of its lowest-ranked matching hub and count its `links` within that clique."""
    roots = hub_matches.groupBy("node").agg(F.min_by("root", "hub").alias("root"))
    members = materialize(roots.join(candidates.select("node", "copies"), "node"))
    sizes = members.groupBy("root").agg(F.sum("copies").alias("size"))
    return salted_join(members, sizes, ["root"], ["node"]).selectExpr(
        "node", "root", "size - copies AS links"
    )


def _mark_largest_cliques_resolved(
    memberships: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Add each node's `clique` and mark the largest per neighbourhood as `settled` to skip comparisons within it."""
    memberships = materialize(
        memberships.join(cliques, "node", "left").withColumn(
            "clique", F.coalesce("root", "node")
        )
    )
    sizes = memberships.groupBy("hub", "clique").count()
    largest = sizes.groupBy("hub").agg(
        F.max(F.struct("count", "clique"))["clique"].alias("largest")
    )
    flagged = salted_join(memberships, largest, ["hub"], ["node"]).withColumn(
        "settled", F.expr("clique = largest")
    )
    return materialize(flagged)


def _compare_block_pairs(assignments: DataFrame, verify: Verifier) -> DataFrame:
    """Compare every pair of blocks in a neighbourhood, skipping pairs where both are resolved."""

    def compare(block_pair: pa.Table) -> pa.Table:
        return _find_links_in_block_pair(block_pair, verify)

    paired = assignments.withColumn(
        "other", F.expr("explode(sequence(0, if(settled, open, blocks) - 1))")
    )
    pair_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    block_pairs = paired.select(
        "hub", *pair_key, "block", "node", "copies", "clique", "hubs", "text"
    )
    return block_pairs.groupBy("hub", "low", "high").applyInArrow(
        compare, "node long, root long, links long"
    )


def _find_links_in_block_pair(block_pair: pa.Table, verify: Verifier) -> pa.Table:
    nodes, copies, blocks, cliques = (
        block_pair[name].to_numpy() for name in ("node", "copies", "block", "clique")
    )
    hub, low, high = (block_pair[name][0].as_py() for name in ("hub", "low", "high"))
    hub_lists = block_pair["hubs"].combine_chunks()
    hubs = hub_lists.flatten().to_numpy()
    row_indices = hub_lists.value_parent_indices().to_numpy()
    should_compare = (
        pairwise_intersection_sizes(
            hubs[hubs < hub], row_indices[hubs < hub], len(nodes)
        )
        == 0
    )
    should_compare &= cliques[:, None] != cliques
    if low != high:
        should_compare &= blocks[:, None] != blocks
    left, right = np.nonzero(np.triu(should_compare, 1))
    if len(left):
        is_linked = verify(block_pair["text"].combine_chunks(), left, right)
        left, right = left[is_linked], right[is_linked]

    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    members, roots = local_connected_components(np.column_stack([left, right]))
    return pa.table(
        {
            "node": nodes[members],
            "root": nodes[roots],
            "links": link_counts[members].astype(np.int64),
        }
    )


def _add_cluster_metadata(
    rows: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    components = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_nodes = nodes.join(
        components.join(link_counts, "node"), "node", "left"
    ).selectExpr(
        "digest",
        "copies",
        "first",
        "coalesce(group, node) AS group",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    clustered_nodes = materialize(clustered_nodes)
    clusters = clustered_nodes.groupBy("group").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    metadata = salted_join(
        clustered_nodes, clusters, ["group"], spread_by=["digest"]
    ).drop("group", "copies", "first")
    return salted_join(
        rows, metadata, ["digest"], spread_by=ROW_KEY_COLUMNS
    ).selectExpr(
        "doc_id",
        *ROW_KEY_COLUMNS,
        "leader.doc_id AS class_id",
        "class_size",
        "n_links",
        "place = leader.place AND variant = leader.variant AS is_first",
    )
