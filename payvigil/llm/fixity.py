"""Audit replicas of a WARC archive using Merkle trees.

Leaves are records. The levels above are increasingly wide offset ranges, then files, file name shards, and the root.
A node is identified by its `path` from the root, and its hash covers the sorted names and hashes of its children.
Ranges have fixed offset boundaries, so corruption in one record does not affect the hashes of other ranges.

Each tree is stored as one table per level. It can be built at the replica's location, or persisted at ingest time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvigil.llm.warc import hash_records
from payvigil.operators.parallel import map_parallel
from payvigil.sources import files
from payvigil.sources.scratch import scratch_folder

# Offset ranges of 256 MB, 4 MB and 64 KB.
RANGE_BITS = (28, 22, 16)
SHARD_DIGITS = 3
LEAF_DEPTH = len(RANGE_BITS) + 3


def audit_replica(spark: SparkSession, trusted_dir: str, replica_dir: str) -> DataFrame:
    """Return the differences between the archives in `replica_dir` and `trusted_dir`; see `compare_merkle_trees`.

    Records are identified by file and offset, and may be empty, duplicated or of any size. Missing header fields are
    null. An empty file is treated as a missing file, and two empty archives are equal.
    """

    def build_archive_tree(archive_dir: str) -> str:
        tree_dir = scratch_folder(spark, "merkle")
        build_merkle_tree(hash_records(spark, archive_dir), tree_dir)
        return tree_dir

    return compare_merkle_trees(
        spark, *map_parallel(spark, build_archive_tree, [trusted_dir, replica_dir])
    )


def build_merkle_tree(records: DataFrame, tree_dir: str) -> None:
    """Write the Merkle tree of `hash_records` output to the new directory `tree_dir`. Empty input yields no nodes."""
    offset = F.col("offset")
    range_ids = [F.shiftright(offset, bits) for bits in RANGE_BITS]
    shard = F.substring(F.sha2("file", 256), 1, SHARD_DIGITS)
    path = F.array(
        shard,
        "file",
        *(F.lpad(F.hex(value), 16, "0") for value in (*range_ids, offset)),
    )
    nodes = records.withColumn("path", path)
    for depth in range(LEAF_DEPTH, 0, -1):
        level_df = _write_level(nodes, tree_dir, depth)
        child = F.struct(
            F.element_at("path", depth).alias("name"), F.hex("sha256").alias("sha256")
        )
        digest = F.unhex(F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256))
        nodes = (
            level_df.groupBy(F.slice("path", 1, depth - 1).alias("parent"))
            .agg(digest)
            .toDF("path", "sha256")
        )
    _write_level(nodes, tree_dir, 0)


def read_root_hash(spark: SparkSession, tree_dir: str) -> str | None:
    """Return the root hash as a hex string, or None if the replica has no records."""
    root = spark.read.parquet(_level_path(tree_dir, 0)).first()
    return root and root["sha256"].hex()


def compare_merkle_trees(
    spark: SparkSession, expected_dir: str, actual_dir: str
) -> DataFrame:
    """Return one row per record that differs between two stored trees, or no rows if their root hashes match.

    Each level compares only the children of nodes that differed on the level above. Returns `file`, `offset`,
    `problem`, `length`, `record_id`, `target_uri`, `expected_sha256` and `actual_sha256`. `problem` is one of:

    - `changed`: the record at this offset is readable but its bytes differ.
    - `unreadable`: the data at this offset is corrupt.
    - `missing`: no record starts at this offset, e.g. because the file is truncated, empty or missing.
    - `moved`: the record is intact at another offset, because bytes were removed or inserted before it.
    - `unexpected`: only the actual replica has an entry at this offset.
    """

    def read_level_union(depth: int) -> DataFrame:
        expected_df, actual_df = (
            spark.read.parquet(_level_path(tree_dir, depth))
            for tree_dir in (expected_dir, actual_dir)
        )
        return expected_df.withColumn("expected", F.lit(True)).unionByName(
            actual_df.withColumn("expected", F.lit(False))
        )

    if read_root_hash(spark, expected_dir) == read_root_hash(spark, actual_dir):
        return _classify_differences(read_level_union(LEAF_DEPTH).limit(0))
    is_mismatch = (F.count("*") == 1) | (F.min("sha256") != F.max("sha256"))
    nodes = read_level_union(1)
    for depth in range(2, LEAF_DEPTH + 1):
        parents = (
            nodes.groupBy(F.col("path").alias("parent"))
            .agg(is_mismatch.alias("differs"))
            .filter("differs")
        )
        nodes = read_level_union(depth).join(
            parents, F.slice("path", 1, depth - 1) == F.col("parent"), "left_semi"
        )
    return _classify_differences(nodes)


def _level_path(tree_dir: str, depth: int) -> str:
    return files.join(tree_dir, f"level-{depth}")


def _write_level(nodes: DataFrame, tree_dir: str, depth: int) -> DataFrame:
    nodes.write.parquet(_level_path(tree_dir, depth))
    return nodes.sparkSession.read.schema(nodes.schema).parquet(
        _level_path(tree_dir, depth)
    )


def _classify_differences(leaves: DataFrame) -> DataFrame:
    """Compare the leaves of mismatched ranges and label each difference with its problem type."""
    is_expected = F.col("expected")
    hash_window = Window.partitionBy("file", "sha256")
    counted_df = leaves.withColumn(
        "twins", F.count("*").over(hash_window.orderBy("offset").rangeBetween(0, 0))
    )
    in_both_trees = F.bool_or(is_expected).over(hash_window) & F.bool_or(
        ~is_expected
    ).over(hash_window)
    unmatched_df = (
        counted_df.filter("twins = 1")
        .withColumn("moved", in_both_trees)
        .filter(is_expected | ~F.col("moved"))
    )

    leaf = F.struct(
        "length",
        "record_id",
        "target_uri",
        "readable",
        F.lower(F.hex("sha256")).alias("sha256"),
    )
    paired_df = unmatched_df.groupBy("file", "offset", "moved").agg(
        F.max(F.when(is_expected, leaf)).alias("wanted"),
        F.max(F.when(~is_expected, leaf)).alias("found"),
    )
    expected_leaf = F.col("wanted")
    actual_leaf = F.col("found")
    problem = (
        F.when(F.col("moved"), "moved")
        .when(expected_leaf.isNull(), "unexpected")
        .when(actual_leaf.isNull(), "missing")
        .when(actual_leaf["readable"], "changed")
        .otherwise("unreadable")
    )
    return paired_df.select(
        "file",
        "offset",
        problem.alias("problem"),
        *(
            F.coalesce(expected_leaf, actual_leaf)[name].alias(name)
            for name in ("length", "record_id", "target_uri")
        ),
        expected_leaf["sha256"].alias("expected_sha256"),
        actual_leaf["sha256"].alias("actual_sha256"),
    )
