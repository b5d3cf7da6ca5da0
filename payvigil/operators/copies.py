"""Count duplicates in tables where most rows are unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.operators.skew import (
    MIN_HOT_KEY_SAMPLES,
    repartition_if_large,
    skew_sample,
)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count (`copies`) for each combination of `keys`, treating nulls as equal.

    A plain `groupBy` holds all distinct rows of a file split in memory for partial aggregation, which gains nothing
    when duplicates are rare. Instead, rows are shuffled into bounded-size partitions first, and only hot keys are
    aggregated before the shuffle.
    """

    def count_by_keys(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(F.count("*").alias("copies"))

    sample_df = skew_sample(df)
    key_hash = F.xxhash64(*keys)
    if sample_df is None:
        return count_by_keys(df)
    is_hot = key_hash.isin(
        [
            row[0]
            for row in sample_df.groupBy(key_hash)
            .count()
            .filter(F.col("count") >= MIN_HOT_KEY_SAMPLES)
            .collect()
        ]
    )
    return count_by_keys(
        repartition_if_large(df.filter(~is_hot), keys, df)
    ).unionByName(count_by_keys(df.filter(is_hot)))
