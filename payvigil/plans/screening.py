"""Queries for fraud analysts: suspicious users, shared cards, fraud rings and approximate aggregates on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.investigation import rings, watchlists
from payvigil.operators.sketches import estimated_degrees, estimated_quantiles
from payvigil.sources.tables import read_table, read_users_and_attempts


def card_tester_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suspected card testers: users who retry with a different card after a failure."""
    return watchlists.find_card_testers(*read_users_and_attempts(spark, data_dir))


def shared_card_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each card shared by multiple accounts with its users, known fraud, cardholder names and usage period."""
    return watchlists.find_shared_cards(*read_users_and_attempts(spark, data_dir))


def card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings: the connected components of the shared-card graph."""
    return rings.find_card_rings(read_table(spark, data_dir, "attempts"))


def identity_ring_report(
    spark: SparkSession, data_dir: str, max_link_users: int = rings.MAX_LINK_USERS
) -> DataFrame:
    """Report account groups linked by shared cards or names (excluding very common ones) and their known fraud."""
    return rings.find_identity_rings(
        *read_users_and_attempts(spark, data_dir), max_link_users
    )


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest known fraudulent account in the shared-card graph and its distance in hops."""
    return rings.distance_to_fraud(*read_users_and_attempts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's amount quartiles in a single shuffle."""
    quartiles = {"amt_q25": 0.25, "amt_q50": 0.5, "amt_q75": 0.75}
    estimates_df = estimated_quantiles(
        read_table(spark, data_dir, "attempts"), "id_user", "amount", quartiles
    )
    return estimates_df.withColumnRenamed("n_values", "n_amounts")


def approx_sharing_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct account count per card and per cardholder name in a single shuffle."""
    key_columns = {"card": "card_mask_hash", "holder": "card_holder"}
    return estimated_degrees(read_table(spark, data_dir, "attempts"), key_columns)
