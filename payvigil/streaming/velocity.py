"""Streaming counts of attempts, distinct cards and failures per user and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.features.definitions import AggregateFeature
from payvigil.features.timing import DAILY_VELOCITY
from payvigil.functions import clock
from payvigil.operators.frames import to_aliased_columns
from payvigil.operators.parallel import run_parallel
from payvigil.sources.scratch import materialize
from payvigil.streaming.job import StreamJob, with_first_seen_markers


def _period_counts(
    attempts_df: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Build a streaming aggregation of `uses`, distinct `cards` and `fails` per user and period."""
    timestamped_df = attempts_df.filter(F.col("timestamp_tr").isNotNull())
    period_attempts_df = timestamped_df.select(
        "id_user", period.alias(period_name), "card_mask_hash", "status"
    )
    count_aggs = {
        "uses": "count_if(first_seen = 0)",
        "cards": "sum(first_seen)",
        "fails": "count_if(status = 'fail')",
    }
    marked_df = with_first_seen_markers(
        period_attempts_df, ["id_user", period_name, "card_mask_hash"]
    )
    return marked_df.groupBy("id_user", period_name).agg(
        *to_aliased_columns(count_aggs)
    )


class HourlyVelocity(StreamJob):
    """Maintains one row of counts per user and UTC clock hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.hours = self.table("hours", keys=["id_user", "hour_start"])

    def transform(self, attempts_df: DataFrame) -> DataFrame:
        counts_df = _period_counts(
            attempts_df, "hour_start", clock.utc_hour_start("timestamp_tr")
        )
        return counts_df.withColumnsRenamed(
            {"uses": "n_attempts", "cards": "n_cards", "fails": "n_fails"}
        )

    def apply(self, batch_df: DataFrame, commit_id: str) -> None:
        self.hours.upsert(batch_df, commit_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class DailyVelocity(StreamJob):
    """Maintains each user's daily velocity features, using the same definitions as the feature matrix."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.days = self.table("days", keys=["id_user", "tx_date"])
        self.features = self.table("features", keys=["id_user"])

    def transform(self, attempts_df: DataFrame) -> DataFrame:
        return _period_counts(attempts_df, "tx_date", clock.utc_date("timestamp_tr"))

    def apply(self, batch_df: DataFrame, commit_id: str) -> None:
        affected_users_df, _ = run_parallel(
            self.spark,
            lambda: materialize(batch_df.select("id_user").distinct()),
            lambda: self.days.upsert(batch_df, commit_id),
        )
        feature_aggs = {
            name: feature.sql
            for name, feature in DAILY_VELOCITY.items()
            if isinstance(feature, AggregateFeature)
        }
        self.features.upsert(
            self.days.read(within=affected_users_df)
            .groupBy("id_user")
            .agg(*to_aliased_columns(feature_aggs)),
            commit_id,
        )

    def result(self) -> DataFrame:
        return self.features.read()
