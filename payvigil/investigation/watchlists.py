"""Rule-based watchlists of users and cards, which need no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.features.catalog import compute_user_features
from payvigil.functions.logic import share
from payvigil.operators.ordered import number_rows
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize

CARD_COLUMN = "card_mask_hash"


def find_card_testers(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return users who switched cards right after a failed attempt, ranked by switch count, then by card count."""
    feature_names = [
        "tx_count",
        "u_cards",
        "fail_rate",
        "max_consec_fails",
        "fail_switch_cnt",
    ]
    suspects = materialize(
        compute_user_features(users, attempts, feature_names).filter(
            "fail_switch_cnt > 0"
        )
    )
    return number_rows(
        suspects,
        [-F.col("fail_switch_cnt"), -F.col("u_cards"), F.col("id_user")],
        "screen_rank",
    )


def find_shared_cards(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return cards used by two or more accounts, with fraud statistics, cardholder count and first and last use."""
    card_attempts = attempts.filter(F.col(CARD_COLUMN).isNotNull())
    card_usage = card_attempts.groupBy(CARD_COLUMN, "id_user").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("status") == "fail").alias("n_fails"),
        F.min("timestamp_tr").alias("first_use"),
        F.max("timestamp_tr").alias("last_use"),
    )
    shared_cards = (
        salted_join(
            card_usage,
            users.select("id_user", "is_fraud"),
            ["id_user"],
            spread_by=[CARD_COLUMN],
            probe=attempts,
        )
        .groupBy(CARD_COLUMN)
        .agg(
            F.count("*").alias("n_users"),
            F.count("is_fraud").alias("labelled_users"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_users"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_fails").alias("n_fails"),
            F.min("first_use").alias("first_use"),
            F.max("last_use").alias("last_use"),
        )
        .filter("n_users > 1")
    )
    holder_counts = card_attempts.groupBy(CARD_COLUMN).agg(
        F.count_distinct("card_holder").alias("n_holders")
    )
    return shared_cards.join(holder_counts, CARD_COLUMN).select(
        CARD_COLUMN,
        "n_users",
        "labelled_users",
        "fraud_users",
        share("fraud_users", "labelled_users").alias("fraud_rate"),
        "n_holders",
        "n_attempts",
        "n_fails",
        "first_use",
        "last_use",
    )


def find_toxic_cards(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return cards used by a known fraud user, with the number of labelled users and the fraud rate among them."""
    links = (
        attempts.filter(F.col(CARD_COLUMN).isNotNull())
        .select("id_user", CARD_COLUMN)
        .distinct()
    )
    labels = users.filter(F.col("is_fraud").isNotNull()).select("id_user", "is_fraud")
    return (
        salted_join(
            links,
            labels,
            ["id_user"],
            spread_by=[CARD_COLUMN],
            how="inner",
            probe=attempts,
        )
        .groupBy(CARD_COLUMN)
        .agg(
            F.count("*").alias("labelled_users"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_users"),
        )
        .filter("fraud_users > 0")
        .withColumn("toxicity", share("fraud_users", "labelled_users"))
    )
