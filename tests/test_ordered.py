"""Test sliced windows, salted joins and quantiles against reference implementations, and check skew mitigation."""

from __future__ import annotations

from bisect import bisect_left
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payvigil.operators.frames import to_aliased_columns
from payvigil.operators.ordered import (
    OrderedGroups,
    count_before,
    group_min,
    group_sum,
    max_before,
    number_rows,
    sum_before,
)
from payvigil.operators.quantiles import quantile_sql, with_cumulative_counts
from payvigil.operators.search import with_count_below
from payvigil.operators.skew import (
    MAX_BROADCAST_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    fits_broadcast,
    salted_join,
)
from payvigil.sources.scratch import materialize
from tests.support import assert_same_rows, index_by_key, settings

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Generate skewed records: about half have key 3, a quarter have key -1, and half share one time value."""
    rng = Random(5)
    return [
        {
            "key": rng.choice([3, 3, -1, rng.randrange(200)]),
            "time": rng.choice([0, rng.randrange(-50, 50)]),
            "id": index,
            "value": rng.choice([None, 1.5, float(rng.randrange(1000))]),
            "text": rng.choice([None, "", "é'\"\\", "b"]),
        }
        for index in range(ROW_COUNT)
    ]


@pytest.fixture
def rows(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.fixture
def uncoalesced(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        yield


def get_largest_partition_share(df) -> float:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
        / ROW_COUNT
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "time"], []])
def test_sliced_groups_match_native_windows(rows, as_if_huge, keys):
    value = F.col("value")
    order_cols = [name for name in ("time", "id") if name not in keys]
    ordered = OrderedGroups(
        rows, keys, order_cols, previous={"last_text": "text", "last_value": "value"}
    )
    assert ordered.is_sliced
    actual = ordered.accumulate(
        {
            "place": count_before(),
            "so_far": sum_before(value),
            "peak": max_before(value),
            "total": group_sum(value),
            "lowest": group_min(value),
        }
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = rows.withColumns(
        {
            "last_text": F.lag("text").over(group_window.orderBy(*order_cols)),
            "last_value": F.lag(value).over(group_window.orderBy(*order_cols)),
            "place": F.count("*").over(preceding_window),
            "so_far": F.zeroifnull(F.sum(value).over(preceding_window)),
            "peak": F.max(value).over(preceding_window),
            "total": F.zeroifnull(F.sum(value).over(group_window)),
            "lowest": F.min(value).over(group_window),
        }
    )
    assert_same_rows(actual, expected)


def test_small_table_is_not_sliced(rows):
    assert not OrderedGroups(rows, ["key"], ["id"]).is_sliced


def test_lookup_table_joins_to_every_slice_without_duplicates(spark, rows, as_if_huge):
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        OrderedGroups(rows, ["key"], ["id"]).accumulate({}, lookup_df),
        rows.join(lookup_df, "key", "left"),
    )


def test_number_rows_assigns_global_row_numbers(rows, records, as_if_huge):
    numbered = index_by_key(
        number_rows(rows, [-F.col("time"), F.col("id")], "place"), "id"
    )
    sorted_records = sorted(records, key=lambda row: (-row["time"], row["id"]))
    assert [numbered[row["id"]]["place"] for row in sorted_records] == list(
        range(1, ROW_COUNT + 1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key", ["key", "text"])
def test_salted_join_matches_unsalted_join(rows, as_if_huge, how, key):
    counts_df = rows.where("key > 0 AND text != ''").groupBy(key).count()
    assert_same_rows(
        salted_join(rows, counts_df, [key], ["id"], how), rows.join(counts_df, key, how)
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, rows, ["key"], ["id"], "full")


def test_hot_keys_are_split_across_partitions(spark, rows, as_if_huge, uncoalesced):
    lookup_df = spark.range(-1, 200).selectExpr("id AS key", "string(id) AS name")
    assert get_largest_partition_share(rows.join(lookup_df, "key")) > 0.45
    assert (
        get_largest_partition_share(salted_join(rows, lookup_df, ["key"], ["id"])) < 0.1
    )
    assert (
        get_largest_partition_share(
            number_rows(rows, [F.col("time"), F.col("id")], "place", ["key"])
        )
        < 0.1
    )


def test_broadcast_requires_known_size_within_limit(spark, rows):
    assert not fits_broadcast(rows)
    assert fits_broadcast(materialize(rows))
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: str(ROW_COUNT - 1)}):
        assert not fits_broadcast(materialize(rows))


def test_exact_quantiles_match_numpy(rows, records, as_if_huge):
    levels = {"low": 0.0, "tenth": 0.1, "median": 0.5, "upper": 0.75, "high": 1.0}
    counts_df = (
        rows.dropna(subset="value")
        .groupBy("key", "value")
        .agg(F.count("*").alias("uses"))
    )
    quantiles = to_aliased_columns(
        {name: quantile_sql("value", level) for name, level in levels.items()}
    )
    actual = index_by_key(
        with_cumulative_counts(counts_df, "key", "value", probe=rows)
        .groupBy("key")
        .agg(*quantiles),
        "key",
    )
    values_by_key: dict[int, list[float]] = {}
    for row in records:
        if row["value"] is not None:
            values_by_key.setdefault(row["key"], []).append(row["value"])
    assert actual.keys() == values_by_key.keys()
    for key, group in values_by_key.items():
        assert [actual[key][name] for name in levels] == pytest.approx(
            np.quantile(group, list(levels.values()))
        )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 30_000])
def test_count_below_matches_bisect_left(spark, size):
    boundaries = sorted(Random(size).choices(range(100), k=size))
    actual = with_count_below(
        spark.range(-1, 102), "below", F.col("id"), boundaries, "long"
    ).collect()
    assert actual == [
        (value, bisect_left(boundaries, value)) for value in range(-1, 102)
    ]


@pytest.mark.parametrize("size", [6000, 12_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size).selectExpr("id", "id div 2 AS key")
    with settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        numbered = OrderedGroups(df, ["key"], ["id"]).accumulate(
            {"place": count_before()}
        )
    partitions = (
        numbered.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("every(place = id % 2)"))
        .collect()
    )
    assert all(
        row_count < 200 and is_correct for _, row_count, is_correct in partitions
    )


def test_hot_key_window_state_carries_across_bounded_partitions(spark, as_if_huge):
    df = spark.range(ROW_COUNT).selectExpr("id", "id % 2 AS key")
    with settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        numbered = OrderedGroups(df, ["key"], ["id"]).accumulate(
            {"place": count_before()}
        )
        lagged = OrderedGroups(df, ["key"], ["id"], {"prev": "id"}).accumulate(
            {"place": count_before()}
        )
    assert_same_rows(numbered, df.selectExpr("*", "id div 2 AS place"))
    assert_same_rows(
        lagged,
        df.selectExpr("*", "if(id < 2, NULL, id - 2) AS prev", "id div 2 AS place"),
    )
