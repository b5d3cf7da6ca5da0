"""Build the feature matrix used for model training."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from payvigil.features import encodings, network, payments, sequences
from payvigil.features.attempts import (
    REGISTRATION_COLUMNS,
    History,
    PopulationStats,
    SequencedHistory,
    Timeline,
)
from payvigil.features.catalog import (
    CATALOG,
    CROSS_USER_FEATURES,
    INTERMEDIATE_FEATURES,
    PER_USER_FEATURES,
    compute_user_aggregates,
    finalize_features,
)
from payvigil.features.profile import (
    EMAIL_PROVIDERS,
    email_columns,
    registration_columns,
)
from payvigil.operators.folds import assign_folds
from payvigil.operators.frames import join_wide, union_all
from payvigil.operators.parallel import map_parallel, run_parallel
from payvigil.operators.skew import bounded_task_count, is_large
from payvigil.sources import schemas
from payvigil.sources.scratch import cached, materialize, materialize_wide

ROW_COLUMNS = ("id_user", "split", "is_fraud", "fold")

# Features added since the previous version of the matrix, grouped for ablation.
CHALLENGER_ONLY_FEATURE_GROUPS = {
    "cross_user_card": (*network.CARD_SHARING, "shared_cards_x_fail_switch"),
    "card_toxicity": (
        *network.CARD_TOXICITY,
        "card_toxicity_x_cards",
        "card_toxicity_x_fail_rate",
    ),
    "holder_toxicity": tuple(network.HOLDER_TOXICITY),
    "cross_user_holder": tuple(network.HOLDER_SHARING),
    "tx_level_te": tuple(encodings.ATTEMPT_ENCODINGS),
    "low_card": tuple(payments.LOW_ACTIVITY_FLAGS),
    "velocity_accel": tuple(sequences.VELOCITY_ACCELERATION),
    "interactions": ("antifraud_x_country_mm",),
}
CHALLENGER_ONLY_FEATURES = tuple(
    name for group in CHALLENGER_ONLY_FEATURE_GROUPS.values() for name in group
)

# An executor's codegen cache holds 100 classes by default, and all rollups together need more. In a single stage, they
# would be recompiled for every wave of tasks and never be JIT-optimised.
_MAX_CONCURRENT_ROLLUPS = 3

# One user's feature row uses about as much memory as this many attempt rows.
_ATTEMPTS_PER_ROW = 5


def get_feature_names(matrix_df: DataFrame) -> list[str]:
    return [name for name in matrix_df.columns if name not in ROW_COLUMNS]


def with_profile_features(
    users: DataFrame, providers: Sequence[str] = EMAIL_PROVIDERS
) -> DataFrame:
    """Add the features that do not depend on attempts. `users` must have a `fold` column."""
    frequencies_df, encoded_df = run_parallel(
        users.sparkSession,
        lambda: encodings.with_frequencies(users),
        lambda: encodings.with_user_encodings(users),
    )
    return frequencies_df.join(
        encoded_df.select("id_user", *encodings.USER_ENCODINGS), "id_user"
    ).withColumns(email_columns(providers) | registration_columns())


def feature_matrix(
    users: DataFrame,
    attempts: DataFrame,
    providers: Sequence[str] = EMAIL_PROVIDERS,
    fold_seed: int | None = None,
) -> DataFrame:
    """Return one row per user with `ROW_COLUMNS`, followed by 276 features as non-null doubles, sorted by name.

    The out-of-fold target encodings use the same folds as training. An existing `fold` column in `users` is
    preserved; otherwise folds are assigned by id, or randomised with `fold_seed`.
    """
    users = users if "fold" in users.columns else assign_folds(users, seed=fold_seed)
    users = materialize(users.select(*schemas.USERS.names, "fold"))
    return assemble_matrix(
        users, attempts, lambda: with_profile_features(users, providers)
    )


def assemble_matrix(
    users: DataFrame,
    attempts: DataFrame,
    build_profile: Callable[[], DataFrame],
    population: PopulationStats | None = None,
) -> DataFrame:
    """Build the feature matrix for `users`. `build_profile` must return their `with_profile_features` rows.

    Regular users' attempts are repartitioned by user once and cached, so their rollups need no further shuffles.
    Only hot users, which are too large for one task, are split across tasks and aggregated level by level. The
    partition count scales with the row count to keep partition size bounded.
    """
    spark = users.sparkSession
    timeline = Timeline(attempts)
    registrations_df = users.select("id_user", *REGISTRATION_COLUMNS)
    is_hot = timeline.is_hot_user()
    materialize_fn = materialize_wide if is_large(users) else materialize

    def aggregate_per_user(history: History, in_stages: bool = False) -> DataFrame:
        base_df, *rollup_dfs = compute_user_aggregates(
            history, PER_USER_FEATURES | INTERMEDIATE_FEATURES
        )
        with ExitStack() as stack:
            if in_stages:
                rollup_dfs = [stack.enter_context(cached(df)) for df in rollup_dfs]
                map_parallel(
                    spark, lambda df: df.count(), rollup_dfs, _MAX_CONCURRENT_ROLLUPS
                )
            return materialize_fn(join_wide(base_df, rollup_dfs, "id_user"))

    def aggregate_regular_users() -> DataFrame:
        num_partitions = bounded_task_count(attempts)
        partitioned_df = attempts.filter(~is_hot).repartition(num_partitions, "id_user")
        with cached(
            Timeline(partitioned_df, may_be_hot=False).rows(registrations_df)
        ) as timeline_df:
            # Populate the cache: Spark only uses a cached DataFrame's partitioning once it has been computed.
            timeline_df.count()
            history = SequencedHistory(users, timeline_df, may_be_hot=False)
            return aggregate_per_user(
                history,
                in_stages=num_partitions > spark.sparkContext.defaultParallelism,
            )

    def aggregate_hot_users() -> DataFrame | None:
        if not timeline.has_hot_users:
            return None
        timeline_df = materialize(
            Timeline(attempts.filter(is_hot)).rows(registrations_df.filter(is_hot))
        )
        return aggregate_per_user(SequencedHistory(users, timeline_df, may_be_hot=True))

    def build_cross_user_features() -> DataFrame:
        history = History(users, attempts, population)
        profile_df, aggregate_dfs = run_parallel(
            spark,
            build_profile,
            lambda: compute_user_aggregates(history, CROSS_USER_FEATURES),
        )
        return materialize_fn(
            join_wide(profile_df.drop("timestamp_reg"), aggregate_dfs, "id_user")
        )

    regular_df, hot_df, cross_user_df = run_parallel(
        spark, aggregate_regular_users, aggregate_hot_users, build_cross_user_features
    )
    # Set the partition count explicitly: these rows compress so well that Spark would put far too many in one task.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        bounded_task_count(users, _ATTEMPTS_PER_ROW),
    )
    all_users_df = cross_user_df.repartition(num_partitions, "id_user")
    matrix_df = finalize_features(
        all_users_df.join(union_all(regular_df, hot_df), "id_user", "left"),
        CATALOG,
        as_doubles=True,
    )
    feature_names = sorted(
        set(matrix_df.columns)
        - {*schemas.USERS.names, *ROW_COLUMNS, *INTERMEDIATE_FEATURES}
    )
    return matrix_df.selectExpr(
        *ROW_COLUMNS, *(f"double({name}) AS {name}" for name in feature_names)
    )
