"""Streaming sessionization in which late-arriving attempts can extend or merge sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvigil.features.attempts import SESSION_GAP_SECONDS
from payvigil.functions import clock
from payvigil.operators.frames import to_aliased_columns, union_all
from payvigil.operators.parallel import run_parallel
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize
from payvigil.streaming.job import StreamJob

_SLOT_KEYS = ["id_user", "day", "slot"]
_SESSION_KEYS = ["id_user", "session_start"]
_IDENTITY_COLUMNS = ["card_mask_hash", "card_holder"]
_MERGE_AGGREGATES = {
    "s_tx": "sum(s_tx)",
    "s_fails": "sum(s_fails)",
    "first": "min(first)",
    "last": "max(last)",
}


class Sessions(StreamJob):
    """Maintains one row per session, replacing sessions that are changed by newly arrived attempts.

    Attempts are aggregated into time slots the length of the session gap, so a slot never spans two sessions.
    Sessions are then built from slots, which are bounded at 48 per user per day with the default gap. Spark's session
    windows would require a watermark and would shuffle all of a user's attempts to a single task.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, location)
        self.gap_seconds = gap_seconds
        self.slots = self.table("slots", keys=_SLOT_KEYS)
        self.identities = self.table("identities", lookup="day")
        self.sessions = self.table("sessions", keys=_SESSION_KEYS)

    def transform(self, attempts_df: DataFrame) -> DataFrame:
        slot_micros = self.gap_seconds * clock.MICROS_PER_SECOND
        slot = clock.period_number("timestamp_tr", slot_micros)
        day = clock.period_number(
            F.timestamp_micros(slot * slot_micros), clock.MICROS_PER_DAY
        )
        timestamped_df = attempts_df.filter(F.col("timestamp_tr").isNotNull())
        return timestamped_df.select(
            "id_user",
            day.alias("day"),
            slot.alias("slot"),
            "timestamp_tr",
            "status",
            *_IDENTITY_COLUMNS,
        )

    def apply(self, batch_df: DataFrame, commit_id: str) -> None:
        slots_df, _ = run_parallel(
            self.spark,
            lambda: materialize(self._slots_of_changed_sessions(batch_df, commit_id)),
            lambda: self.identities.append(
                batch_df.select(*_SLOT_KEYS, *_IDENTITY_COLUMNS).distinct(), commit_id
            ),
        )
        superseded_df = slots_df.filter(F.col("old_start") != F.col("session_start"))
        run_parallel(
            self.spark,
            lambda: self.slots.upsert(
                slots_df.filter("arrived").select(*_SLOT_KEYS, *_MERGE_AGGREGATES),
                commit_id,
            ),
            lambda: self.sessions.upsert(
                self._summarise(slots_df),
                commit_id,
                removed=superseded_df.selectExpr(
                    "id_user", "old_start AS session_start"
                ),
            ),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _slots_of_changed_sessions(
        self, batch_df: DataFrame, commit_id: str
    ) -> DataFrame:
        """Return all slots of sessions with new attempts; `old_start` marks slots that previously began a session."""
        slot_aggs = {
            "s_tx": "count(*)",
            "s_fails": "count_if(status = 'fail')",
            "first": "min(timestamp_tr)",
            "last": "max(timestamp_tr)",
        }
        new_slots_df = (
            batch_df.groupBy(*_SLOT_KEYS)
            .agg(*to_aliased_columns(slot_aggs))
            .withColumn("is_new", F.lit(True))
        )
        stored_slots_df = self.slots.read_before(
            commit_id, within=batch_df.select("id_user")
        )
        old_bound_aggs = {
            f"old_{bound}": f"{_MERGE_AGGREGATES[bound]} FILTER (WHERE is_new IS NULL)"
            for bound in ("first", "last")
        }
        agg_columns = to_aliased_columns(
            _MERGE_AGGREGATES | old_bound_aggs | {"arrived": "bool_or(is_new)"}
        )
        slots_df = (
            union_all(new_slots_df, stored_slots_df)
            .groupBy(*_SLOT_KEYS)
            .agg(*agg_columns)
        )

        user_window = Window.partitionBy("id_user").orderBy("slot")

        def detect_session_start(first_col: str, last_col: str):
            prev_end = F.max(last_col).over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.when(
                clock.elapsed(prev_end, first_col, clock.MICROS_PER_SECOND)
                <= self.gap_seconds,
                None,
            ).otherwise(F.col(first_col))

        return (
            slots_df.withColumns(
                {
                    "start": detect_session_start("first", "last"),
                    "old_start": detect_session_start("old_first", "old_last"),
                }
            )
            .withColumn(
                "session_start",
                F.max("start").over(
                    user_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumn(
                "changed", F.bool_or("arrived").over(Window.partitionBy(*_SESSION_KEYS))
            )
            .filter("changed")
            .select(
                *_SLOT_KEYS, *_MERGE_AGGREGATES, "arrived", "old_start", "session_start"
            )
        )

    def _summarise(self, slots_df: DataFrame) -> DataFrame:
        identities_df = self.identities.read(within=slots_df.select("day"))
        distinct_aggs = {
            "s_cards": "count(DISTINCT card_mask_hash)",
            "s_holders": "count(DISTINCT card_holder)",
        }
        session_identities_df = salted_join(
            identities_df,
            slots_df,
            _SLOT_KEYS,
            spread_by=_IDENTITY_COLUMNS,
            how="inner",
        )
        distinct_counts_df = session_identities_df.groupBy(*_SESSION_KEYS).agg(
            *to_aliased_columns(distinct_aggs)
        )
        return (
            slots_df.groupBy(*_SESSION_KEYS)
            .agg(*to_aliased_columns(_MERGE_AGGREGATES))
            .join(distinct_counts_df, _SESSION_KEYS)
            .selectExpr(
                *_SESSION_KEYS,
                "last AS session_end",
                "s_tx",
                "s_fails",
                *distinct_aggs,
                "s_fails / s_tx AS s_fail_rate",
            )
        )
