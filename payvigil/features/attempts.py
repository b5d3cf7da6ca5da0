"""Per-attempt columns, in increasing order of cost: row-level, joined from registration, and windowed over history."""

from __future__ import annotations

from collections.abc import Collection, Hashable, Mapping, Sequence
from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.functions import clock
from payvigil.functions.logic import differs_or_null, flag
from payvigil.functions.text import word_count
from payvigil.operators.folds import assign_folds
from payvigil.operators.frames import (
    to_aliased_columns,
    extract_identifiers,
    quote_identifiers,
)
from payvigil.operators.ordered import (
    Accumulator,
    OrderedGroups,
    count_before,
    group_min,
    group_sum,
    max_before,
    sum_before,
)
from payvigil.operators.skew import salted_join
from payvigil.sources import schemas
from payvigil.sources.scratch import materialize
from payvigil.sources.sizes import propagate_row_count

SESSION_GAP_SECONDS = 1800

REGISTRATION_COLUMNS = ("timestamp_reg", "reg_country")
LABEL_COLUMNS = ("is_fraud", "fold")

_NULL_TIME_SENTINEL = 2**63 - 1


@cache
def row_columns() -> dict[str, Column]:
    """Return row-level columns: UTC calendar fields, failure flag, holder name stats and card/payment country mismatch."""
    return {
        "tx_micros": F.unix_micros("timestamp_tr"),
        "tx_date": clock.utc_date("timestamp_tr"),
        "tx_hour": clock.utc_hour("timestamp_tr"),
        "tx_dow": F.weekday(clock.utc_date("timestamp_tr")),
        "clock_hour": clock.period_number("timestamp_tr", clock.MICROS_PER_HOUR),
        "is_night": clock.is_night("timestamp_tr"),
        "is_fail": flag(F.col("status") == "fail"),
        "holder_len": F.coalesce(F.length("card_holder"), F.lit(0)),
        "holder_words": word_count("card_holder"),
        "mm_card_pay": differs_or_null("card_country", "payment_country"),
    }


@cache
def account_columns() -> dict[str, Column]:
    """Return account age and country mismatch columns. Requires attempts joined with `REGISTRATION_COLUMNS`."""
    mm_card_reg = differs_or_null("card_country", "reg_country")
    mm_pay_reg = differs_or_null("payment_country", "reg_country")
    return {
        "h_since_reg": clock.elapsed(
            "timestamp_reg", "timestamp_tr", clock.MICROS_PER_HOUR
        ),
        "mm_card_reg": mm_card_reg,
        "mm_pay_reg": mm_pay_reg,
        "mm_total": row_columns()["mm_card_pay"] + mm_card_reg + mm_pay_reg,
    }


_LAG_COLUMNS = {
    "prev_status": "status",
    "prev_type": "transaction_type",
    "prev_error": "error_group",
    "prev_card": "card_mask_hash",
    "prev_time": "timestamp_tr",
}


def _seconds_since_previous() -> Column:
    return clock.elapsed("prev_time", "timestamp_tr", clock.MICROS_PER_SECOND)


def _is_session_start() -> Column:
    return 1 - flag(_seconds_since_previous() <= SESSION_GAP_SECONDS)


@cache
def _build_accumulators() -> dict[str, Accumulator]:
    """Build the window aggregates. Rows are sorted by time, so a running max gives the latest preceding timestamp."""
    timestamp = F.col("timestamp_tr")
    status = F.col("status")
    return {
        "tx_rank": count_before(),
        "history_size": group_sum(F.lit(1)),
        "earlier_sessions": sum_before(_is_session_start()),
        "earlier_non_fails": sum_before(1 - flag(status == "fail")),
        "second_last_time": max_before(F.col("prev_time")),
        "last_fail": max_before(F.when(status == "fail", timestamp)),
        "last_init": max_before(
            F.when(F.col("transaction_type") == "card_init", timestamp)
        ),
        "first_succ_time": group_min(F.when(status == "success", timestamp)),
    }


@cache
def sequence_columns() -> dict[str, Column]:
    """Return columns that depend on the order of a user's attempts. `streak_id` counts the preceding non-failures."""
    is_fail = F.col("status") == "fail"
    is_init = F.col("transaction_type") == "card_init"
    return {
        **{
            name: F.col(name)
            for name in (
                "tx_rank",
                "first_succ_time",
                "prev_status",
                "prev_type",
                "prev_error",
            )
        },
        "card_changed": differs_or_null("card_mask_hash", "prev_card"),
        "tdiff": _seconds_since_previous(),
        "acceleration": clock.elapsed(
            "second_last_time", "prev_time", clock.MICROS_PER_SECOND
        )
        - _seconds_since_previous(),
        "fail_gap": F.when(
            is_fail, clock.elapsed("last_fail", "timestamp_tr", clock.MICROS_PER_SECOND)
        ),
        "init_gap": F.when(
            is_init, clock.elapsed("last_init", "timestamp_tr", clock.MICROS_PER_SECOND)
        ),
        "in_first_half": 2 * F.col("tx_rank") < F.col("history_size"),
        "session_id": F.col("earlier_sessions") + _is_session_start(),
        "streak_id": F.when(is_fail, F.col("earlier_non_fails")),
    }


class Timeline:
    """Each user's attempts, ordered by timestamp (nulls last) and then by `tx_id`, which may be any sortable type."""

    def __init__(self, attempts: DataFrame, may_be_hot: bool = True):
        self._columns = attempts.columns
        sortable_df = attempts.withColumn(
            "sort_time",
            F.coalesce(F.unix_micros("timestamp_tr"), F.lit(_NULL_TIME_SENTINEL)),
        )
        self._ordered = OrderedGroups(
            propagate_row_count(sortable_df, attempts),
            ["id_user"],
            ["sort_time", "tx_id"],
            _LAG_COLUMNS,
            may_be_hot=may_be_hot,
        )

    @property
    def has_hot_users(self) -> bool:
        return self._ordered.is_sliced

    def is_hot_user(self) -> Column:
        return self._ordered.in_hot_group() if self.has_hot_users else F.lit(False)

    def rows(self, users: DataFrame | None = None) -> DataFrame:
        """Return the attempts with `sequence_columns` and the columns of `users`, using one shuffle and one sort.

        Catalyst prunes the window functions of unused columns.
        """
        user_columns = (
            []
            if users is None
            else [name for name in users.columns if name != "id_user"]
        )
        sequenced_df = self._ordered.accumulate(
            _build_accumulators(), users
        ).withColumns(sequence_columns())
        return sequenced_df.selectExpr(
            *quote_identifiers([*self._columns, *user_columns, *sequence_columns()])
        )


def aggregate_attempts(
    attempts: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    return attempts.groupBy("id_user", *keys).agg(
        *to_aliased_columns({"uses": "count(*)", **measures})
    )


class PopulationStats(NamedTuple):
    """Population-wide inputs to the cross-user features: the fraud prior and per-grain statistics.

    `links` holds each grain's labelled links for the users in the history, if they are already stored.
    """

    prior: float
    statistics: Mapping[Hashable, DataFrame]
    links: Mapping[Hashable, DataFrame] | None = None


class History:
    """Users and their attempts. Joins and window functions are applied only when the requested columns need them.

    Pass `population` if `users` is a subset of all users. Missing attempt columns are filled with nulls.
    """

    def __init__(
        self,
        users: DataFrame,
        attempts: DataFrame,
        population: PopulationStats | None = None,
    ):
        self.users, self.population = users, population
        missing_fields = [
            field for field in schemas.ATTEMPTS if field.name not in attempts.columns
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        self._raw = (
            propagate_row_count(attempts.withColumns(null_columns), attempts)
            if null_columns
            else attempts
        )
        self._ordered: Timeline | None = None
        self._lock = Lock()

    def attempts(self, columns: Collection[str]) -> DataFrame:
        """Return all attempts, including those of unknown users, with at least the per-attempt columns in `columns`."""
        needs_registration = not account_columns().keys().isdisjoint(columns)
        if not sequence_columns().keys().isdisjoint(columns):
            df = self._timeline.rows(
                self.users.select("id_user", *REGISTRATION_COLUMNS)
                if needs_registration
                else None
            )
        else:
            df = (
                self._join_users(self._raw, REGISTRATION_COLUMNS, spread_by=["tx_id"])
                if needs_registration
                else self._raw
            )
        available_columns = row_columns() | account_columns()
        return df.withColumns(
            {name: expr for name, expr in available_columns.items() if name in columns}
        )

    def to_sample(self, columns: Collection[str]) -> tuple[DataFrame, bool]:
        """Return `attempts` and whether any user may be a hot key. If so, the DataFrame is cheap to sample."""
        df = self.attempts(columns)
        if sequence_columns().keys().isdisjoint(columns):
            return propagate_row_count(df, self._raw), True
        if not self._timeline.has_hot_users:
            return df, False
        return (
            materialize(
                df.select(
                    *(name for name in df.columns if name in {"id_user", *columns})
                )
            ),
            True,
        )

    def usage(
        self, keys: Sequence[str], user_columns: Sequence[str] = (), **measures: str
    ) -> DataFrame:
        """Group attempts by user and `keys`, computing the attempt count as `uses` and any SQL `measures`.

        `user_columns` are joined after the aggregation, when there are far fewer rows to shuffle.
        """
        usage_df = aggregate_attempts(
            self.attempts(extract_identifiers([*keys, *measures.values()])),
            keys,
            measures,
        )
        return (
            self._join_users(usage_df, user_columns, spread_by=keys)
            if user_columns
            else usage_df
        )

    @property
    def _timeline(self) -> Timeline:
        with self._lock:
            self._ordered = self._ordered or Timeline(self._raw)
            return self._ordered

    def _join_users(
        self, df: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        needs_folds = "fold" in columns and "fold" not in self.users.columns
        users = (
            assign_folds(self.users.select("id_user", "is_fraud"))
            if needs_folds
            else self.users
        )
        return salted_join(
            df,
            users.select("id_user", *columns),
            ["id_user"],
            spread_by,
            probe=self._raw,
        )


class SequencedHistory(History):
    """A history backed by precomputed `Timeline` rows that include the user columns, for reuse across features."""

    def __init__(self, users: DataFrame, timeline_df: DataFrame, may_be_hot: bool):
        super().__init__(users, timeline_df)
        self._complete = propagate_row_count(
            timeline_df.withColumns(row_columns() | account_columns()), timeline_df
        )
        self._may_be_hot = may_be_hot

    def attempts(self, columns: Collection[str]) -> DataFrame:
        return self._complete

    def to_sample(self, columns: Collection[str]) -> tuple[DataFrame, bool]:
        return self._complete, self._may_be_hot

    def usage(
        self, keys: Sequence[str], user_columns: Sequence[str] = (), **measures: str
    ) -> DataFrame:
        return aggregate_attempts(self._complete, [*keys, *user_columns], measures)
