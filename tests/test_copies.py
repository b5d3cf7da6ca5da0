"""Test duplicate counts against a plain groupBy and check that partition sizes stay bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

from payvigil.operators.copies import count_duplicates
from payvigil.operators.skew import ROWS_PER_TASK_SETTING
from tests.support import assert_same_rows, settings


def test_counts_duplicates_exactly_with_bounded_partition_size(spark, as_if_huge):
    df = spark.range(9000).selectExpr(
        "if(id < 3000, NULL, id % 5000) AS a", "if(id % 2 = 0, NULL, 'x') AS b"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        counts_df = count_duplicates(df, ["a", "b"])
    assert_same_rows(counts_df, df.groupBy("a", "b").agg(F.count("*").alias("copies")))
    assert (
        max(
            size
            for _, size in counts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 150
    )
