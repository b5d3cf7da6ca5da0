"""Propagation of late-arriving and corrected labels to the stored toxicity features of affected accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.features.attempts import History, PopulationStats
from payvigil.features.catalog import with_features
from payvigil.features.network import CARD_TOXICITY, HOLDER_TOXICITY
from payvigil.jobs.deliveries import INITIAL, UserStore
from payvigil.jobs.sharing import SharingStore, sharing_stores
from payvigil.operators.frames import to_aliased_columns, union_all
from payvigil.operators.parallel import map_parallel, run_parallel
from payvigil.operators.skew import salted_join
from payvigil.sources import files
from payvigil.sources.scratch import materialize, scratch_scope
from payvigil.sources.stored import StoredTable

TOXICITY_FEATURES = (*CARD_TOXICITY, *HOLDER_TOXICITY)

_MAX_TOXICITY_FEATURES = ("max_card_toxicity", "max_holder_toxicity")
_COUNT_DELTAS = {
    "users": "0",
    "labelled": "count(is_fraud) - count(old_label)",
    "frauds": "count_if(is_fraud = 1) - count_if(old_label = 1)",
}


class ToxicityStore:
    """Per-user card and cardholder toxicity, stored under `location` and updated from deliveries of users.

    A label change adjusts the counts for that user's cards and cardholder names, and only their users are recomputed.
    As with other deliveries, updates are idempotent: replaying or resuming one produces the same state.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.user_store = UserStore(spark, location)
        self.sharing = sharing_stores(spark, location)
        self.values = StoredTable(
            spark, files.join(location, "values_by_user"), lookup="id_user"
        )
        self.features = StoredTable(
            spark, files.join(location, "features"), keys=["id_user"]
        )

    def initialise(self, users: DataFrame, attempts: DataFrame) -> None:
        if self.features.exists():
            return
        with scratch_scope(self.spark):
            keys = [store.key for store in self.sharing]
            user_values = self.values.append_unseen(
                attempts.select("id_user", *keys), INITIAL
            )
            labelled = materialize(
                salted_join(
                    user_values,
                    users.select("id_user", "is_fraud"),
                    ["id_user"],
                    spread_by=keys,
                )
            )
            run_parallel(
                self.spark,
                lambda: self.user_store.initialise(users),
                lambda: map_parallel(
                    self.spark,
                    lambda store: store.initialise(labelled, INITIAL),
                    self.sharing,
                ),
            )
            counts = {store.grain: store.counts.read() for store in self.sharing}
            links = {store.grain: store.links.read() for store in self.sharing}
            self.features.upsert(
                _compute_toxicity(users, user_values, counts, links), INITIAL
            )

    def apply(self, lines: DataFrame) -> DataFrame:
        """Merge a delivery and return each user's features, previous toxicity maxima and `newly_exposed` flag."""
        with scratch_scope(self.spark):
            changes, commit_id = self.user_store.apply(lines)
            if not self.features.has(commit_id):
                relabelled = changes.filter(
                    "outcome = 'inserted' OR NOT is_fraud <=> old_label"
                )
                self._propagate(
                    materialize(relabelled.select("id_user", "is_fraud", "old_label")),
                    commit_id,
                )
        old_columns = [f"old_{name}" for name in _MAX_TOXICITY_FEATURES]
        previous = (
            self.features.read_before(commit_id)
            .select("id_user", *_MAX_TOXICITY_FEATURES)
            .toDF("id_user", *old_columns)
        )
        newly_exposed = (F.greatest(*_MAX_TOXICITY_FEATURES) > 0) & (
            F.greatest(*old_columns, F.lit(0.0)) == 0
        )
        return (
            self.features.read()
            .join(previous, "id_user", "left")
            .withColumn("newly_exposed", newly_exposed)
        )

    def _propagate(self, relabelled: DataFrame, commit_id: str) -> None:
        relabelled_values = materialize(
            self.values.read(within=relabelled.select("id_user"))
        )

        def adjust_counts(store: SharingStore) -> DataFrame:
            links = relabelled_values.select("id_user", store.key).dropna().distinct()
            labelled = salted_join(
                links,
                relabelled,
                ["id_user"],
                spread_by=[store.key],
                probe=relabelled_values,
            )
            deltas = materialize(
                labelled.groupBy(store.key).agg(*to_aliased_columns(_COUNT_DELTAS))
            )
            return store.users_of(
                store.add_counts(
                    deltas.filter("labelled != 0 OR frauds != 0"), commit_id
                )
            )

        affected_ids = union_all(
            relabelled.select("id_user"),
            *map_parallel(self.spark, adjust_counts, self.sharing),
        )
        users = materialize(self.user_store.users.read(within=affected_ids))
        user_values = materialize(self.values.read(within=users.select("id_user")))
        counts = {store.grain: store.counts_of(user_values) for store in self.sharing}
        self.features.upsert(_compute_toxicity(users, user_values, counts), commit_id)


def _compute_toxicity(
    users: DataFrame, user_values: DataFrame, counts: dict, links: dict | None = None
) -> DataFrame:
    history = History(
        users, user_values, PopulationStats(prior=0.0, statistics=counts, links=links)
    )
    return with_features(users, history, TOXICITY_FEATURES).select(
        "id_user", "is_fraud", *TOXICITY_FEATURES
    )
