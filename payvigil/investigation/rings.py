"""Graph analysis of accounts connected through shared cards or cardholder names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.functions.logic import share
from payvigil.operators.categories import stack_categories
from payvigil.operators.frames import union_all
from payvigil.operators.graph import connected_groups, nearest_sources
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize

MAX_LINK_USERS = 50


def _build_card_edges(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        F.col("id_user").alias("node"), F.col("card_mask_hash").alias("item")
    ).distinct()


def find_card_rings(attempts: DataFrame) -> DataFrame:
    """Return each paying user's ring id (lowest user id), user count and card count. Isolated users are singletons."""
    edges = materialize(_build_card_edges(attempts))
    non_null_edges = edges.filter(F.col("item").isNotNull())
    components = materialize(connected_groups(edges))
    cards_per_user = edges.groupBy("node").agg(F.count("item").alias("cards"))
    # Summing per-user counts includes a shared card once per user, so subtract the overcount at its lowest user id.
    corrections = non_null_edges.groupBy("item").agg(
        F.min("node").alias("node"), (1 - F.count("*")).alias("cards")
    )
    contributions = union_all(
        cards_per_user.withColumn("users", F.lit(1)), corrections.filter("cards < 0")
    )
    sum_exprs = [F.sum("users").alias("users"), F.sum("cards").alias("cards")]
    ring_sizes = (
        components.join(contributions.groupBy("node").agg(*sum_exprs), "node")
        .groupBy("group")
        .agg(*sum_exprs)
    )
    members = salted_join(
        components,
        ring_sizes.withColumnRenamed("cards", "all_cards"),
        ["group"],
        spread_by=["node"],
    )
    return cards_per_user.join(members, "node", "left").selectExpr(
        "node AS id_user",
        "coalesce(group, node) AS ring_id",
        "coalesce(users, 1) AS ring_users",
        "coalesce(all_cards, cards) AS ring_cards",
    )


def find_identity_rings(
    users: DataFrame, attempts: DataFrame, max_link_users: int = MAX_LINK_USERS
) -> DataFrame:
    """Return rings of two or more accounts connected by cards or cardholder names, with their fraud statistics.

    Values shared by more than `max_link_users` accounts, such as wallet cards or placeholder names, are ignored.
    """
    values = stack_categories(
        attempts, {"c": F.col("card_mask_hash"), "h": F.col("card_holder")}, ["id_user"]
    )
    edges = values.select(
        F.col("id_user").alias("node"), F.concat("field", "category").alias("item")
    ).distinct()
    members = connected_groups(edges, max_link_users).selectExpr(
        "node AS id_user", "group AS ring_id"
    )
    return (
        members.join(attempts.groupBy("id_user").count(), "id_user")
        .join(users.select("id_user", "is_fraud"), "id_user", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("n_users"),
            F.count("is_fraud").alias("labelled_users"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_users"),
            share(F.sum("is_fraud"), F.count("is_fraud")).alias("fraud_rate"),
            F.sum("count").alias("n_attempts"),
        )
    )


def distance_to_fraud(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each user's nearest fraud user (lowest id on ties) and shared-card hop count, or nulls if unreachable."""
    fraud_nodes = users.filter(F.col("is_fraud") == 1).select(
        F.col("id_user").alias("node")
    )
    shortest_paths = nearest_sources(_build_card_edges(attempts), fraud_nodes)
    distances = shortest_paths.select(
        F.col("node").alias("id_user"), "hops", F.col("source").alias("nearest_fraud")
    )
    return users.select("id_user").join(distances, "id_user", "left")
