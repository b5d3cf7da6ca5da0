"""Streaming jobs that depend on the event-time order of a user's attempts, which can arrive out of order.

Attempts are logged and aggregated per user and clock hour. Each batch re-sorts only the affected hours and then
merges the hourly summaries, which are bounded at 24 per user per day.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvigil.functions import clock
from payvigil.functions.logic import flag
from payvigil.operators.frames import to_aliased_columns, union_all
from payvigil.operators.ordered import OrderedGroups, count_before, sum_before
from payvigil.operators.parallel import run_parallel
from payvigil.sources.scratch import materialize
from payvigil.streaming.job import StreamJob

FRAUD_DECLINES = ("fraud", "antifraud")

_HOUR_KEYS = ["id_user", "hour"]
_ORDER_COLUMNS = ["micros", "tx_id"]


class _ReorderingJob(StreamJob):
    logged_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.log = self.table("log", lookup="day")
        self.hours = self.table("hours", keys=_HOUR_KEYS)

    def transform(self, attempts_df: DataFrame) -> DataFrame:
        return attempts_df.filter(F.col("timestamp_tr").isNotNull()).select(
            "id_user",
            clock.period_number("timestamp_tr", clock.MICROS_PER_DAY).alias("day"),
            clock.period_number("timestamp_tr", clock.MICROS_PER_HOUR).alias("hour"),
            F.unix_micros("timestamp_tr").alias("micros"),
            "tx_id",
            *self.logged_columns,
        )

    def apply(self, batch_df: DataFrame, commit_id: str) -> None:
        logged_df = self.log.read_before(
            commit_id, within=batch_df.select("day", *_HOUR_KEYS)
        )
        run_parallel(
            self.spark,
            lambda: self.log.append(batch_df, commit_id),
            lambda: self.apply_hours(
                materialize(union_all(batch_df, logged_df)), commit_id
            ),
        )

    @abstractmethod
    def apply_hours(self, attempts_df: DataFrame, commit_id: str) -> None:
        """Update the tables from all existing and new attempts in the hours affected by the batch."""


class FailStreaks(_ReorderingJob):
    """Maintains each user's failure streak count, longest streak and current streak."""

    logged_columns = ("status",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.streaks = self.table("streaks", keys=["id_user"])

    def apply_hours(self, attempts_df: DataFrame, commit_id: str) -> None:
        self.hours.upsert(_streaks_within_hours(attempts_df), commit_id)
        self.streaks.upsert(
            _merge_hourly_streaks(
                self.hours.read(within=attempts_df.select("id_user"))
            ),
            commit_id,
        )

    def result(self) -> DataFrame:
        return self.streaks.read()


def _streaks_within_hours(attempts_df: DataFrame) -> DataFrame:
    """Aggregate streaks per user and hour, with the leading and trailing failure counts needed to merge hours."""
    ends_run = 1 - flag(F.col("status") == "fail")
    numbered_df = OrderedGroups(attempts_df, _HOUR_KEYS, _ORDER_COLUMNS).accumulate(
        {"run": sum_before(ends_run), "place": count_before()}
    )
    run_aggs = {
        "size": "count(*)",
        "fails": "count_if(status = 'fail')",
        "last_tx_id": "max_by(tx_id, place)",
    }
    hour_aggs = {
        "size": "sum(size)",
        "last_tx_id": "max_by(last_tx_id, run)",
        "streaks": "count_if(fails > 0)",
        "longest": "max(fails)",
        "opening": "min_by(fails, run)",
        "closing": "max_by(if(fails = size, fails, 0), run)",
    }
    return (
        numbered_df.groupBy(*_HOUR_KEYS, "run")
        .agg(*to_aliased_columns(run_aggs))
        .groupBy(*_HOUR_KEYS)
        .agg(*to_aliased_columns(hour_aggs))
    )


def _merge_hourly_streaks(hourly_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("id_user")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    user_aggs = {
        "n_attempts": "sum(size)",
        "last_tx_id": "max_by(last_tx_id, hour)",
        "num_fail_streaks": "sum(streaks) - count_if(carried > 0 AND opening > 0)",
        "max_consec_fails": "max(greatest(longest, carried + opening))",
        "open_streak": "sum(size) - coalesce(max(last_break), 0)",
    }
    return (
        hourly_df.withColumn(
            "start", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
        )
        .withColumn(
            "last_break", F.expr("if(closing < size, start + size - closing, NULL)")
        )
        .withColumn(
            "carried",
            F.col("start")
            - F.coalesce(F.max("last_break").over(preceding_window), F.lit(0)),
        )
        .groupBy("id_user")
        .agg(*to_aliased_columns(user_aggs))
    )


class CardSwitchAlerts(_ReorderingJob):
    """Alerts on a card change right after a fraud decline; retracts the alert if a late attempt falls in between."""

    logged_columns = ("error_group", "card_mask_hash")
    _compared = (*_ORDER_COLUMNS, *logged_columns)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.alerts = self.table("alerts", keys=["tx_id"])

    def apply_hours(self, attempts_df: DataFrame, commit_id: str) -> None:
        attempt_struct = F.struct(*self._compared)
        boundaries_df = attempts_df.groupBy(*_HOUR_KEYS).agg(
            F.min(attempt_struct).alias("first"), F.max(attempt_struct).alias("last")
        )
        self.hours.upsert(
            boundaries_df.withColumn("updated_by", F.lit(commit_id)), commit_id
        )

        pairs_df = union_all(
            self._pairs_within_hours(attempts_df),
            self._pairs_between_hours(attempts_df, commit_id),
        )
        follows_fraud_decline = F.col("prev_error_group").isin(*FRAUD_DECLINES)
        is_alert = flag(follows_fraud_decline) > flag(
            F.col("card_mask_hash") == F.col("prev_card_mask_hash")
        )
        alerts_df = pairs_df.filter(is_alert).select(
            "tx_id",
            "id_user",
            F.timestamp_micros("micros").alias("timestamp_tr"),
            "prev_tx_id",
            F.col("prev_error_group").alias("prev_error"),
            ((F.col("micros") - F.col("prev_micros")) / clock.MICROS_PER_SECOND).alias(
                "gap_seconds"
            ),
        )
        retracted_df = self.alerts.read_before(
            commit_id, within=pairs_df.filter(~is_alert).select("tx_id")
        )
        self.alerts.upsert(alerts_df, commit_id, removed=retracted_df)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _pairs_within_hours(self, attempts_df: DataFrame) -> DataFrame:
        ordered_groups = OrderedGroups(
            attempts_df,
            _HOUR_KEYS,
            _ORDER_COLUMNS,
            {f"prev_{name}": name for name in self._compared},
        )
        return ordered_groups.accumulate({}).filter("prev_tx_id IS NOT NULL")

    def _pairs_between_hours(self, attempts_df: DataFrame, commit_id: str) -> DataFrame:
        """Pair each hour's first attempt with the user's previous attempt, if the batch updated either hour."""
        user_window = Window.partitionBy("id_user").orderBy("hour")
        is_updated = F.col("updated_by") == commit_id
        return (
            self.hours.read(within=attempts_df.select("id_user"))
            .withColumns(
                {
                    "prev": F.lag("last").over(user_window),
                    "open": is_updated | F.lag(is_updated).over(user_window),
                }
            )
            .filter("open AND prev IS NOT NULL")
            .selectExpr(
                "id_user",
                "first.*",
                *(f"prev.{name} AS prev_{name}" for name in self._compared),
            )
        )
