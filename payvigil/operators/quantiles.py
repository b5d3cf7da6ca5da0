"""Exact quantiles per group, for groups of any size.

Spark's `percentile` holds a group's values in one buffer. This module instead counts and ranks the distinct values,
then uses a regular aggregate to select the two to interpolate between, so no task sees more than a slice of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.operators.ordered import OrderedGroups, group_sum, sum_before


def with_cumulative_counts(
    counts_df: DataFrame,
    key: str,
    value_col: str,
    probe: DataFrame | None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add the cumulative count of smaller values (`below`) and each group's `total` count and `mean`.

    `counts_df` must hold the frequency (`uses`) of each `key` and non-null `value_col` pair.
    """
    count = F.col("uses")
    aggs = {
        "below": sum_before(count),
        "total": group_sum(count),
        "mean": group_sum(count * F.col(value_col)),
    }
    ranked_df = OrderedGroups(
        counts_df, [key], [value_col], probe=probe, may_be_hot=may_be_hot
    ).accumulate(aggs)
    return ranked_df.withColumn("mean", F.expr("mean / total"))


def quantile_sql(value_col: str, level: float) -> str:
    """Build a SQL aggregate over cumulative counts that linearly interpolates at sorted position `level * (n - 1)`."""
    position = f"(total - 1) * {level}D"
    lower, upper = (
        f"max({value_col}) FILTER (WHERE below <= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + max({position} - floor({position})) * ({upper} - {lower}))"
