"""Aggregate each new user's first 24 hours of activity from the registration and attempt streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.features.timing import FIRST_DAY_HOURS
from payvigil.functions import clock
from payvigil.functions.logic import flag
from payvigil.operators.categories import stack_categories
from payvigil.operators.frames import union_all
from payvigil.operators.parallel import run_parallel
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize
from payvigil.streaming.job import StreamJob

_ATTEMPT_COLUMNS = [
    "id_user",
    "tx_id",
    "timestamp_tr",
    "status",
    "transaction_type",
    "card_mask_hash",
    "card_holder",
]
_DISTINCT_COUNT_COLUMNS = {
    "ew24_cards": "card_mask_hash",
    "ew24_holders": "card_holder",
}
_PROFILE_COLUMNS = [
    "ew24_count",
    "ew24_fails",
    "ew24_init_fail",
    *_DISTINCT_COUNT_COLUMNS,
]


class FirstDayActivity(StreamJob):
    """Maintains one row per user with an attempt during or before their first day.

    Each attempt is evaluated once, as soon as both it and its user's registration have arrived. Only attempts that
    arrive before the registration are buffered. A stream-stream join would keep every attempt in state, with all
    those of the most active user in one state partition.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.registrations = self.table("registrations", lookup="id_user")
        self.waiting = self.table("waiting", keys=["id_user", "tx_id"])
        self.seen_values = self.table("seen_values", lookup="id_user")
        self.profiles = self.table("profiles", keys=["id_user"])

    def transform(self, users: DataFrame, attempts: DataFrame) -> DataFrame:
        timestamped_attempts = attempts.filter(
            F.col("timestamp_tr").isNotNull()
        ).select(*_ATTEMPT_COLUMNS)
        return union_all(timestamped_attempts, users.select("id_user", "timestamp_reg"))

    def apply(self, batch: DataFrame, commit: str) -> None:
        new_users = batch.filter("tx_id IS NULL").select("id_user", "timestamp_reg")
        new_attempts = batch.filter("tx_id IS NOT NULL").select(*_ATTEMPT_COLUMNS)
        buffered_attempts = self.waiting.read_before(
            commit, within=new_users.select("id_user")
        )
        candidates = union_all(new_attempts, buffered_attempts)
        known_users = union_all(
            new_users,
            self.registrations.read_before(
                commit, within=new_attempts.select("id_user")
            ),
        )
        joined = salted_join(
            candidates,
            known_users.withColumn("known", F.lit(True)),
            ["id_user"],
            spread_by=["tx_id"],
        )
        is_within_cutoff = (
            clock.elapsed("timestamp_reg", "timestamp_tr", clock.MICROS_PER_HOUR)
            <= FIRST_DAY_HOURS
        )
        joined = materialize(joined.filter(is_within_cutoff | F.col("known").isNull()))
        run_parallel(
            self.spark,
            lambda: self.registrations.append(new_users, commit),
            lambda: self.waiting.upsert(
                joined.filter("known IS NULL").select(*_ATTEMPT_COLUMNS),
                commit,
                removed=buffered_attempts,
            ),
            lambda: self._count(joined.filter("known"), commit),
        )

    def result(self) -> DataFrame:
        return self.profiles.read()

    def _count(self, attempts: DataFrame, commit: str) -> None:
        values = stack_categories(
            attempts,
            {name: F.col(column) for name, column in _DISTINCT_COUNT_COLUMNS.items()},
            ["id_user"],
        )
        new_values = self.seen_values.append_unseen(values, commit)
        is_failed = F.col("status") == "fail"
        increments = union_all(
            attempts.select(
                "id_user",
                F.lit(1).alias("ew24_count"),
                flag(is_failed).alias("ew24_fails"),
                flag(is_failed & (F.col("transaction_type") == "card_init")).alias(
                    "ew24_init_fail"
                ),
            ),
            new_values.select(
                "id_user",
                *(
                    flag(F.col("field") == name).alias(name)
                    for name in _DISTINCT_COUNT_COLUMNS
                ),
            ),
            self.profiles.read_before(commit, within=attempts.select("id_user")),
        )
        totals = increments.groupBy("id_user").agg(
            *(F.sum(name).alias(name) for name in _PROFILE_COLUMNS)
        )
        self.profiles.upsert(totals.fillna(0), commit)
