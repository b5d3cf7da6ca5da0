"""Compute statistics for multiple categorical fields in one pass and join them back to the input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.operators.folds import N_FOLDS
from payvigil.operators.frames import explode_rows
from payvigil.operators.skew import fits_broadcast, salted_join
from payvigil.sources.scratch import materialize


def stack_categories(
    df: DataFrame, fields: Mapping[str, Column], keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot `fields` into (`field`, `category`) rows, retaining `keep_cols` and dropping null categories."""
    pairs = explode_rows(
        [{"field": name, "category": value} for name, value in fields.items()]
    )
    return df.select(*keep_cols, pairs).filter(F.col("category").isNotNull())


def join_category_values(
    df: DataFrame,
    fields: Mapping[str, Column],
    lookup_df: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add one column per field with its category's `value` from `lookup_df`, or null if there is no match.

    Each field's lookup rows are broadcast if they are small enough. Otherwise a salted join handles skew, for
    example when there are millions of email domains and one of them covers most users.
    """
    lookup_df = materialize(lookup_df)
    can_broadcast_all = fits_broadcast(lookup_df)
    keyed_df = result_df = df.withColumns(
        {f"_{name}": value for name, value in fields.items()}
    )
    for name in fields:
        key = f"_{name}"
        field_df = lookup_df.filter(F.col("field") == name).select(
            F.col("category").alias(key), F.col("value").alias(name)
        )
        if can_broadcast_all:
            result_df = result_df.join(F.broadcast(field_df), key, "left")
        else:
            result_df = salted_join(
                result_df, materialize(field_df), [key], spread_by, probe=keyed_df
            )
    return result_df.select(*df.columns, *fields)


def smoothed_rate(
    fraud_count: Column, total_count: Column, prior: float, smoothing: Column | float
) -> Column:
    """Return the fraud rate shrunk towards `prior`, using `smoothing` as the pseudocount."""
    return (fraud_count + smoothing * prior) / (total_count + smoothing)


def out_of_fold_rates(
    df: DataFrame,
    fields: Mapping[str, Column],
    smoothing: Mapping[str, float],
    prior: float,
    weight: str | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute smoothed out-of-fold fraud rates per `field` and `category` in a single aggregation.

    The `value` array holds one rate per held-out fold, followed by the rate over all folds. `df` must have
    `is_fraud` and `fold` columns. `weight` optionally names a column of frequency weights.
    """
    row_weight = F.col("_size")
    label = F.col("is_fraud")
    fold = F.col("fold")
    field_smoothing = F.coalesce(
        *(F.when(F.col("field") == name, smoothing[name]) for name in fields)
    )

    def compute_rate(held_out_fold: int) -> Column:
        train_weight = F.when(fold != held_out_fold, row_weight).otherwise(0)
        return smoothed_rate(
            F.sum(train_weight * label), F.sum(train_weight), prior, field_smoothing
        )

    keep_cols = [label, fold, (F.col(weight) if weight else F.lit(1)).alias("_size")]
    return (
        stack_categories(df.filter(label.isNotNull()), fields, keep_cols)
        .groupBy("field", "category")
        .agg(
            F.array(
                *(compute_rate(held_out_fold) for held_out_fold in range(n_folds + 1))
            ).alias("value")
        )
    )


def encode_with_rates(
    df: DataFrame,
    fields: Mapping[str, Column],
    rates_df: DataFrame,
    prior: float,
    spread_by: Sequence[str],
) -> DataFrame:
    """Target-encode each field with the rate from `out_of_fold_rates` that excludes the row's own fold.

    Rows with a null fold use the rate over all folds. Null and unseen categories fall back to `prior`.
    """
    rate_index = F.coalesce(F.col("fold") + 1, F.lit(-1))
    return join_category_values(df, fields, rates_df, spread_by).withColumns(
        {
            name: F.coalesce(F.element_at(name, rate_index), F.lit(prior))
            for name in fields
        }
    )
