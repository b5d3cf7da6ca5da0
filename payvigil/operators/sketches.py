"""Approximate aggregations using mergeable sketches, with a single shuffle and bounded memory per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.operators.categories import stack_categories

QUANTILE_ACCURACY = 500
DISTINCT_SKETCH_BITS = 14


def estimated_quantiles(
    df: DataFrame, key: str, value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return the exact `n_values` and quantiles at `levels` per `key`, with a rank error of 1 / `QUANTILE_ACCURACY`."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                value_col, list(levels.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            key,
            "n_values",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(levels)
            ),
        )
    )


def estimated_degrees(attempts_df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Count attempts (exact) and distinct users (about 1% error) for each value of each key column.

    The HLL sketch uses a sparse representation at low cardinality, so the many values with only a few users stay
    compact and exact. `approx_count_distinct` would allocate a full set of registers for each of them.
    """
    approx_users = F.hll_sketch_estimate(
        F.hll_sketch_agg("id_user", DISTINCT_SKETCH_BITS)
    )
    return (
        stack_categories(
            attempts_df,
            {key_type: F.col(column) for key_type, column in keys.items()},
            ["id_user"],
        )
        .groupBy(F.col("field").alias("key_type"), F.col("category").alias("key_value"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.least(approx_users, F.count("*")).alias("approx_users"),
        )
    )
