"""Class balance and stratified folds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.operators.ordered import number_rows

N_FOLDS = 5


def class_balance(users_df: DataFrame) -> DataFrame:
    """Return one row with user counts per class, the fraud prior and the class-balancing positive weight."""
    label = F.col("is_fraud")
    return users_df.agg(
        F.count(label).alias("labelled"),
        F.count_if(label == 1).alias("frauds"),
        F.count_if(label == 0).alias("legit"),
        F.count_if(label.isNull()).alias("unlabelled"),
    ).withColumns(
        {
            "prior": F.try_divide("frauds", "labelled"),
            "pos_weight": F.try_divide("legit", "frauds"),
        }
    )


def fraud_prior(users_df: DataFrame) -> float:
    """Return the fraud rate among labelled users, or 0 if there are none."""
    return users_df.agg(F.avg("is_fraud")).first()[0] or 0.0


def assign_folds(
    users_df: DataFrame, n_folds: int = N_FOLDS, seed: int | None = None
) -> DataFrame:
    """Add a stratified `fold` column, assigned round-robin so fold sizes within a class differ by at most one.

    Users are ordered by ID, or by a hash of their ID if `seed` is given. In both cases the assignment is independent
    of partitioning and input row order. Unlabelled users get a null fold.
    """
    order_by = (
        [F.col("id_user")]
        if seed is None
        else [F.xxhash64(F.lit(seed), "id_user"), F.col("id_user")]
    )
    is_labelled = F.col("is_fraud").isNotNull()
    numbered_df = number_rows(
        users_df.drop("fold").filter(is_labelled), order_by, "fold", keys=["is_fraud"]
    )
    return numbered_df.withColumn(
        "fold", ((F.col("fold") - 1) % n_folds).cast("int")
    ).unionByName(
        users_df.filter(~is_labelled).withColumn("fold", F.lit(None).cast("int"))
    )


def out_of_fold(predictions: Sequence[Column]) -> Column:
    """Select the prediction for the row's `fold`, or the mean of all fold models' predictions if `fold` is null.

    Each prediction is referenced only once, because Spark evaluates a column that is referenced twice for every
    row, even where its value is not needed.
    """
    fold = F.col("fold")
    masked = (
        F.when(fold.isNull() | (fold == index), value).otherwise(0.0)
        for index, value in enumerate(predictions)
    )
    return reduce(add, masked) / F.when(fold.isNull(), len(predictions)).when(
        fold.between(0, len(predictions) - 1), 1
    )
