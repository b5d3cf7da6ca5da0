"""Streaming jobs that track card usage across accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvigil.investigation.watchlists import find_toxic_cards
from payvigil.operators.frames import to_aliased_columns, explode_rows, union_all
from payvigil.operators.parallel import run_parallel
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize
from payvigil.streaming.job import StreamJob, with_first_seen_markers

CARD_KEY = "card_mask_hash"


class CardSharing(StreamJob):
    """Maintains each card's distinct user count and its two earliest users.

    A user's first-use time can only move earlier, so only the two stored users and those in the batch can rank in the
    top two. The cost per card therefore depends on its new attempts, not on how many users it already has.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.cards = self.table("cards", keys=[CARD_KEY])

    def transform(self, attempts: DataFrame) -> DataFrame:
        card_uses = attempts.filter(F.col(CARD_KEY).isNotNull()).select(
            CARD_KEY, "id_user", F.col("timestamp_tr").alias("used")
        )
        return with_first_seen_markers(
            card_uses, [CARD_KEY, "id_user"]
        ).withColumnRenamed("first_seen", "n_users")

    def apply(self, batch: DataFrame, commit: str) -> None:
        stored_cards = self.cards.read_before(commit, within=batch.select(CARD_KEY))
        earliest_user_rows = [
            {
                "id_user": F.col("first_user"),
                "used": F.col("first_use"),
                "n_users": F.col("n_users"),
            },
            {
                "id_user": F.col("second_user"),
                "used": F.col("shared_since"),
                "n_users": 0,
            },
        ]
        card_uses = union_all(
            batch,
            (
                None
                if stored_cards is None
                else stored_cards.select(CARD_KEY, explode_rows(earliest_user_rows))
            ),
        )
        aggregates = {
            "first_user": "max(id_user) FILTER (WHERE place = 1)",
            "first_use": "min(used)",
            "second_user": "max(id_user) FILTER (WHERE place = 2)",
            "shared_since": "max(used) FILTER (WHERE place = 2)",
        }
        # Spark also applies the row_number limit before the shuffle, so a hot card shuffles only two rows per task.
        first_two_users = (
            card_uses.filter("used IS NOT NULL")
            .groupBy(CARD_KEY, "id_user")
            .agg(F.min("used").alias("used"))
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy(CARD_KEY).orderBy("used", "id_user")
                ),
            )
            .filter("place <= 2")
            .groupBy(CARD_KEY)
            .agg(*to_aliased_columns(aggregates))
        )
        user_counts = card_uses.groupBy(CARD_KEY).agg(F.sum("n_users").alias("n_users"))
        self.cards.upsert(user_counts.join(first_two_users, CARD_KEY, "left"), commit)

    def result(self) -> DataFrame:
        """Return the cards with two or more users."""
        return (
            self.cards.read()
            .filter("n_users > 1")
            .select(CARD_KEY, "n_users", "first_user", "shared_since")
        )


class ToxicCardAlerts(StreamJob):
    """Alerts when an unlabelled user pays with a card that known fraudulent users have used."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.cards = self.table("toxic_cards", lookup=CARD_KEY)
        self.labelled = self.table("labelled_users", lookup="id_user")
        self.alerts = self.table("alerts")

    def prepare(
        self, users: DataFrame, history: DataFrame, version: str = "initial"
    ) -> ToxicCardAlerts:
        """Build and store the lookup tables. A resumed job reuses them until it is given a new `version`."""
        labelled_users = users.filter(F.col("is_fraud").isNotNull()).select("id_user")
        run_parallel(
            self.spark,
            lambda: self.cards.reuse_or_build(
                version, lambda: find_toxic_cards(users, history)
            ),
            lambda: self.labelled.reuse_or_build(version, lambda: labelled_users),
        )
        return self

    def transform(self, attempts: DataFrame) -> DataFrame:
        return attempts.filter(F.col(CARD_KEY).isNotNull()).select(
            "tx_id", "id_user", "timestamp_tr", CARD_KEY
        )

    def apply(self, batch: DataFrame, commit: str) -> None:
        toxic_cards = self.cards.read(within=batch.select(CARD_KEY))
        matched = materialize(
            salted_join(
                batch, toxic_cards, [CARD_KEY], spread_by=["tx_id"], how="inner"
            )
        )
        labelled_users = self.labelled.read(within=matched.select("id_user"))
        alerts = salted_join(
            matched, labelled_users, ["id_user"], spread_by=["tx_id"], how="left_anti"
        )
        self.alerts.append(
            alerts.select(*batch.columns, "labelled_users", "fraud_users", "toxicity"),
            commit,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
