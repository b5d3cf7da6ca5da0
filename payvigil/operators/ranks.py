"""Percentile ranks of scores across a whole population, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.operators.frames import explode_rows
from payvigil.operators.ordered import OrderedGroups, group_sum, sum_before
from payvigil.operators.search import with_count_below
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize

PERCENTILE_STEPS = 512
SKETCH_ACCURACY = 1000


def with_rank_percentiles(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add exact percentile ranks to rows with a unique `id_user`. `columns` maps output columns to score columns.

    Ranks ascend from 1 within each `by` group, ties get their average rank, and the result is divided by the group
    size. Only distinct scores are sorted, for all columns at once, and then joined back.
    """
    df = materialize(df)
    stacked_df = df.select(
        "*",
        explode_rows(
            [
                {"_column": index, "_score": F.col(score)}
                for index, score in enumerate(columns.values())
            ]
        ),
    )
    keys = [*by, "_column"]
    counts_df = stacked_df.groupBy(*keys, "_score").agg(F.count("*").alias("ties"))
    percentiles_df = (
        OrderedGroups(counts_df, keys, ["_score"], probe=stacked_df)
        .accumulate(
            {"below": sum_before(F.col("ties")), "size": group_sum(F.col("ties"))}
        )
        .select(
            *keys,
            "_score",
            ((F.col("below") + (F.col("ties") + 1) / 2) / F.col("size")).alias(
                "_percentile"
            ),
        )
    )
    return (
        salted_join(
            stacked_df,
            percentiles_df,
            [*keys, "_score"],
            spread_by=["id_user"],
            how="inner",
        )
        .groupBy(*df.columns)
        .agg(
            *(
                F.max(F.when(F.col("_column") == i, F.col("_percentile"))).alias(name)
                for i, name in enumerate(columns)
            )
        )
    )


def compute_percentile_boundaries(
    df: DataFrame, score_cols: Sequence[str]
) -> dict[str, list[float]]:
    """Estimate the boundaries of `PERCENTILE_STEPS` equal-frequency buckets for each score column in one pass."""
    levels = F.expr(
        f"array({', '.join(f'{step / PERCENTILE_STEPS}D' for step in range(1, PERCENTILE_STEPS))})"
    )
    boundaries = df.agg(
        *(
            F.percentile_approx(name, levels, SKETCH_ACCURACY).alias(name)
            for name in score_cols
        )
    ).first()
    return {name: boundaries[name] or [] for name in score_cols}


def with_estimated_percentiles(
    df: DataFrame, columns: Mapping[str, str], boundaries: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add percentile ranks estimated from `boundaries`, accurate to within one bucket plus the sketch error."""
    for name, score in columns.items():
        df = with_count_below(df, name, F.col(score), boundaries[score], "double")
    return df.withColumns({name: F.col(name) / PERCENTILE_STEPS for name in columns})
