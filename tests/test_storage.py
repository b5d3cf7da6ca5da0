"""Tests for stored tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from payvigil.functions.constants import literal_dataframe
from payvigil.operators.parallel import run_parallel
from payvigil.sources.buckets import build_bucket_filter, sort_by_bucket
from payvigil.sources.scratch import (
    materialize,
    materialize_wide,
    scratch_folder,
    scratch_scope,
)
from payvigil.sources.sizes import row_count
from payvigil.sources.stored import StoredTable
from tests.support import SimulatedCrash, settings, stopping_before_commit


def create_key_value_df(spark, values: dict):
    return literal_dataframe(
        spark,
        [{"key": key, "value": values[key]} for key in values],
        "key: int, value: int",
    )


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng, expected = Random(1), {}
    for step in range(9):
        keys = rng.sample(range(12), 6)
        upserts, deletes = {
            key: rng.choice([None, step]) for key in keys[:4]
        }, dict.fromkeys(keys[4:])
        table = StoredTable(spark, tmp_path, keys=["key"])
        table.upsert(
            create_key_value_df(spark, upserts),
            f"step_{step}",
            removed=create_key_value_df(spark, deletes),
        )
        previous, expected = expected, {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert (
            step == 0 or dict(table.read_before(f"step_{step}").collect()) == previous
        )
    assert len(table.current()) <= 4 and table.superseded()
    lookup_keys_df = create_key_value_df(spark, dict.fromkeys(range(6))).select("key")
    assert dict(table.read(within=lookup_keys_df).collect()) == {
        key: value for key, value in expected.items() if key < 6
    }


def count_scanned_rows(spark, df) -> int:
    """Execute `df` and return the number of rows output by its Parquet scans, before Spark applies any filter."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = (scans.apply(index).metrics() for index in range(scans.size()))
    return sum(
        metrics.apply("numOutputRows").value()
        for metrics in scan_metrics
        if metrics.contains("numFiles")
    )


@pytest.mark.parametrize("keyed", [True, False], ids=["upserts", "appends"])
def test_small_batches_avoid_rewrite_and_full_scan_of_large_table(
    spark, tmp_path, keyed
):
    def open_table() -> StoredTable:
        return StoredTable(spark, tmp_path, keys=["key"] * keyed, lookup="key")

    open_table().replace(
        spark.range(300_000, numPartitions=2).selectExpr("int(id) AS key", "0 AS value")
    )
    (base_commit,), expected = open_table().current(), {(key, 0) for key in range(40)}
    for step in range(1, 31):
        if keyed:
            open_table().upsert(
                create_key_value_df(spark, {0: step}),
                f"step_{step}",
                removed=create_key_value_df(spark, {step: None}),
            )
            expected = {(key, value) for key, value in expected if key not in (0, step)}
        else:
            open_table().append(create_key_value_df(spark, {0: step}), f"step_{step}")
        expected.add((0, step))
        assert (
            len(open_table().current()) <= 8
            and open_table().current()[0] == base_commit
        )

    assert sorted(
        open_table().read(within=spark.range(40).toDF("key")).collect()
    ) == sorted(expected)
    assert (
        0
        < count_scanned_rows(
            spark, open_table().read(within=spark.range(77, 78).toDF("key"))
        )
        < 300_000 / 20
    )


def test_bucket_filter_merges_many_keys_into_single_range(spark):
    lookup_keys_df = spark.range(20_000).toDF("key")
    bucket_filter = build_bucket_filter(lookup_keys_df, "key")
    assert str(bucket_filter).count(">=") == 1
    assert sort_by_bucket(lookup_keys_df, "key").filter(bucket_filter).count() == 20_000


def test_append_is_idempotent_per_commit_id(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for commit_id, key in [("a", 1), ("b", 2), ("a", 3)]:
        table.append(create_key_value_df(spark, {key: 0}), commit_id)
    assert sorted(table.read().collect()) == [(1, 0), (2, 0)]


def test_append_unseen_returns_same_rows_on_commit_replay(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append_unseen(create_key_value_df(spark, {1: 0}), "a")
    for _ in range(2):
        assert table.append_unseen(
            create_key_value_df(spark, {1: 0, 2: 0}), "b"
        ).collect() == [(2, 0)]


def test_crash_before_commit_marker_preserves_previous_data(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    table.replace(create_key_value_df(spark, {1: 1}))
    with stopping_before_commit("table"), pytest.raises(SimulatedCrash):
        table.replace(create_key_value_df(spark, {2: 2}))
    assert table.read().collect() == [(1, 1)]
    assert table.replace(create_key_value_df(spark, {3: 3})).collect() == [(3, 3)]


def test_replace_preserves_unrelated_files_and_previous_snapshot(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    snapshot_df = StoredTable(spark, tmp_path).replace(
        create_key_value_df(spark, {1: 1})
    )
    StoredTable(spark, tmp_path).replace(create_key_value_df(spark, {2: 2}))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert snapshot_df.collect() == [(1, 1)]


def test_publish_detects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another writer"):
        StoredTable(spark, tmp_path).publish(
            lambda _: StoredTable(spark, tmp_path).replace(
                create_key_value_df(spark, {1: 1})
            )
        )
    assert StoredTable(spark, tmp_path).read().collect() == [(1, 1)]


def test_reading_a_table_without_commits_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        (scoped_df,) = run_parallel(spark, lambda: materialize(spark.range(7)))
        assert get_first_input_file(scoped_df).exists()
        assert (row_count(outer_df), row_count(scoped_df)) == (5, 7)
    assert (
        get_first_input_file(outer_df).exists()
        and not get_first_input_file(scoped_df).exists()
    )
    assert get_first_input_file(outer_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "table")


def test_materialize_wide_preserves_extreme_and_null_values(spark):
    rows = [
        (0, 2**63 - 1, float("inf"), "Ї 😀"),
        (1, -(2**63), float("nan"), ""),
        (2, None, 5e-324, None),
    ]
    df = spark.createDataFrame(
        rows, "place int, whole long, fraction double, text string"
    )
    assert repr(sorted(map(tuple, materialize_wide(df).collect()))) == repr(rows)
    assert materialize_wide(df.limit(0)).collect() == []


def test_wide_table_dictionary_encodes_only_low_cardinality_columns(spark, tmp_path):
    flag_exprs = (f"double(id % 2) AS flag_{index}" for index in range(100))
    table = StoredTable(spark, str(tmp_path))
    stored_df = table.replace(
        spark.range(20_000, numPartitions=1).selectExpr(
            "double(id % 4000) AS varied", *flag_exprs
        )
    )
    (path,) = Path(table.latest()).glob("*.parquet")
    row_group = pq.read_metadata(path).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        False,
        True,
    ]
    assert (
        stored_df.select("varied").toArrow()["varied"].to_pylist()
        == list(range(4000)) * 5
    )
