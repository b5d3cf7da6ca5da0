"""Incremental updates of stored users and features from a delivery of CSV lines.

Each step commits under an id derived from the delivery's content and reads table snapshots from before that commit.
Updates are therefore idempotent: replaying a delivery, or resuming an interrupted one, produces the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.features.catalog import compute_user_features
from payvigil.jobs.ingest import select_rejected_lines, select_valid_records
from payvigil.operators.frames import union_all
from payvigil.operators.parallel import run_parallel
from payvigil.operators.skew import salted_join
from payvigil.sources import files, schemas
from payvigil.sources.lines import ATTEMPT_LAYOUT, USER_LAYOUT, Layout, parse_delivery
from payvigil.sources.scratch import materialize, scratch_scope
from payvigil.sources.stored import StoredTable

CARD_COLUMN = "card_mask_hash"
PER_USER_FEATURES = ("tx_count", "tx_fail", "u_cards", "max_consec_fails")
MAX_CARD_USERS_COLUMN = "max_card_n_users"

INITIAL = "initial"

_REQUIRED_COLUMNS = ("id_user", "timestamp_tr", "status", CARD_COLUMN)


def _parse_delivery(lines: DataFrame, layout: Layout) -> tuple[DataFrame, str]:
    """Return the parsed lines and a commit id that is unaffected by row order or redelivered lines.

    A line is identified by its `place` and `line_hash`. For file input, `place` is the position within the file.
    """
    position = F.col("line_no" if "line_no" in lines.columns else "line_id")
    key_columns = {
        "place": position,
        "line_hash": F.xxhash64(position, "file_name", "line"),
    }
    parsed = materialize(parse_delivery(lines, layout).withColumns(key_columns))
    digest = parsed.agg(F.hex(F.coalesce(F.bit_xor("line_hash"), F.lit(0)))).first()[0]
    return parsed, f"delivery_{digest}"


class UserStore:
    """The user table, stored under `location` and updated incrementally from deliveries."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.users = StoredTable(spark, files.join(location, "users"), keys=["id_user"])
        self.quarantine = StoredTable(spark, files.join(location, "quarantine"))

    def initialise(self, users: DataFrame) -> None:
        self.users.upsert(users, INITIAL)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert the last valid record of each user, writing only rows that change.

        Returns the merged table with each row's `outcome`: 'inserted', 'updated' or 'unchanged'.
        """
        changes, _ = self.apply(lines)
        merged = self.users.read().join(
            changes.select("id_user", "outcome"), "id_user", "left"
        )
        return merged.fillna({"outcome": "unchanged"})

    def apply(self, lines: DataFrame) -> tuple[DataFrame, str]:
        """Upsert as in `merge`; return the changed rows, with their `outcome` and `old_label`, and the commit id."""
        parsed, commit_id = _parse_delivery(lines, USER_LAYOUT)
        record = F.struct(*schemas.USERS.names)
        latest = (
            select_valid_records(parsed)
            .groupBy("id_user")
            .agg(F.max_by(record, "line_id").alias("new"))
        )
        stored = self.users.read_before(
            commit_id, within=latest.select("id_user")
        ).select("id_user", record.alias("old"))
        changes = materialize(
            latest.join(stored, "id_user", "left")
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .selectExpr(
                "new.*",
                "if(old IS NULL, 'inserted', 'updated') AS outcome",
                "old.is_fraud AS old_label",
            )
        )
        run_parallel(
            self.spark,
            lambda: self.quarantine.append(select_rejected_lines(parsed), commit_id),
            lambda: self.users.upsert(changes.drop("outcome", "old_label"), commit_id),
        )
        return changes, commit_id


class FeatureStore:
    """Per-user features of `users` and `attempts`, stored under `location` and updated from deliveries of attempts.

    Attempts by user and user-card links are stored alongside the features, because `max_card_n_users` can change
    for a user with no new attempts when another user starts using their card.
    """

    def __init__(self, users: DataFrame, attempts: DataFrame, location: str):
        self.spark = users.sparkSession
        self.users = users
        self.attempts = attempts
        self.delivered = StoredTable(
            self.spark, files.join(location, "delivered_attempts"), lookup="id_user"
        )
        self.earlier = StoredTable(
            self.spark, files.join(location, "earlier_attempts"), lookup="id_user"
        )
        self.links = StoredTable(
            self.spark, files.join(location, "card_links"), lookup=CARD_COLUMN
        )
        self.features = StoredTable(
            self.spark, files.join(location, "features"), keys=["id_user"]
        )
        self.quarantine = StoredTable(self.spark, files.join(location, "quarantine"))

    def initialise(self) -> None:
        if not self.features.exists():
            links, _ = run_parallel(
                self.spark,
                lambda: self.links.append_unseen(
                    _select_card_links(self.attempts), INITIAL
                ),
                lambda: self.earlier.append(
                    self.attempts.select("tx_id", *_REQUIRED_COLUMNS), INITIAL
                ),
            )
            user_features = compute_user_features(
                self.users, self.attempts, PER_USER_FEATURES
            ).withColumn("new_attempts", F.expr("0L"))
            self.features.upsert(
                _with_max_card_users(user_features, _count_users_per_card(links)),
                INITIAL,
            )

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Append a delivery's valid attempts, upsert the affected users' features, and return the full table."""
        with scratch_scope(self.spark):
            parsed, commit_id = _parse_delivery(lines, ATTEMPT_LAYOUT)
            if not self.features.has(commit_id):
                new_attempts = self._append_attempts(parsed, commit_id)
                user_features, card_user_counts, _ = run_parallel(
                    self.spark,
                    lambda: self._recompute_payers(new_attempts),
                    lambda: self._reach_of_changed_cards(new_attempts, commit_id),
                    lambda: self.quarantine.append(
                        select_rejected_lines(parsed), commit_id
                    ),
                )
                self.features.upsert(
                    self._changed_rows(user_features, card_user_counts), commit_id
                )
        return self.features.read()

    def _append_attempts(self, parsed: DataFrame, commit_id: str) -> DataFrame:
        """Append and return the valid records, deduplicated against earlier deliveries."""
        delivery_no = F.lit(self.delivered.commit_count() + 1)
        records = (
            select_valid_records(parsed)
            .withColumnRenamed("line_id", "tx_id")
            .withColumn("delivery", delivery_no)
        )
        return self.delivered.append_unseen(
            records, commit_id, identity=["id_user", "place", "line_hash"]
        )

    def _recompute_payers(self, new_attempts: DataFrame) -> DataFrame:
        """Recompute features of users with new attempts from full history, as late-arriving data can split a streak."""
        user_ids = materialize(new_attempts.select("id_user").distinct())
        all_attempts = union_all(
            self.earlier.read(user_ids).withColumn("delivery", F.lit(0)),
            self.delivered.read(user_ids),
        )
        # Line numbers may collide with existing ids, so break timestamp ties by delivery number first.
        history = materialize(
            all_attempts.select(
                F.struct("delivery", "tx_id").alias("tx_id"), *_REQUIRED_COLUMNS
            )
        )
        delivered_counts = (
            history.filter("tx_id.delivery > 0")
            .groupBy("id_user")
            .agg(F.count("*").alias("new_attempts"))
        )
        user_features = compute_user_features(
            self.users.join(user_ids, "id_user", "left_semi"),
            history,
            PER_USER_FEATURES,
        )
        return materialize(user_features.join(delivered_counts, "id_user"))

    def _reach_of_changed_cards(
        self, new_attempts: DataFrame, commit_id: str
    ) -> DataFrame:
        new_links = self.links.append_unseen(
            _select_card_links(new_attempts), commit_id
        )
        return materialize(
            _count_users_per_card(
                materialize(self.links.read(within=new_links.select(CARD_COLUMN)))
            )
        )

    def _changed_rows(
        self, user_features: DataFrame, card_user_counts: DataFrame
    ) -> DataFrame:
        """Build the rows to upsert. A card's user count never drops, so take the max of stored and updated counts."""
        stored = self.features.read(
            within=union_all(user_features, card_user_counts).select("id_user")
        )
        indirectly_affected = stored.join(user_features, "id_user", "left_anti").drop(
            MAX_CARD_USERS_COLUMN
        )
        return _with_max_card_users(
            union_all(user_features, indirectly_affected),
            union_all(card_user_counts, stored),
        )


def _select_card_links(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col(CARD_COLUMN).isNotNull()).select(
        "id_user", CARD_COLUMN
    )


def _count_users_per_card(links: DataFrame) -> DataFrame:
    """Return the user id and the card's user count for each user-card link."""
    shared_cards = links.groupBy(CARD_COLUMN).count().filter("count > 1")
    joined = salted_join(links, shared_cards, [CARD_COLUMN], spread_by=["id_user"])
    return joined.select(
        "id_user", F.coalesce("count", F.lit(1)).alias(MAX_CARD_USERS_COLUMN)
    )


def _with_max_card_users(
    user_features: DataFrame, card_user_counts: DataFrame
) -> DataFrame:
    max_counts = card_user_counts.groupBy("id_user").agg(
        F.max(MAX_CARD_USERS_COLUMN).alias(MAX_CARD_USERS_COLUMN)
    )
    joined = user_features.join(max_counts, "id_user", "left").fillna(
        {MAX_CARD_USERS_COLUMN: 0}
    )
    return joined.select(
        "id_user", "new_attempts", *PER_USER_FEATURES, MAX_CARD_USERS_COLUMN
    )
