"""Registry of all attempt-based features by name, with functions to compute any subset of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import batched

from pyspark.sql import DataFrame

from payvigil.features import cards, encodings, network, payments, sequences, timing
from payvigil.features.attempts import History
from payvigil.features.definitions import (
    AggregateFeature,
    DerivedFeature,
    Feature,
    Grain,
)
from payvigil.operators.frames import join_wide, quote_identifiers
from payvigil.operators.parallel import map_parallel

# Features that depend only on the user's own record and attempts.
PER_USER_FEATURES: dict[str, Feature] = {
    **payments.STATUS_COUNTS,
    **payments.TYPE_COUNTS,
    **payments.AMOUNT_STATS,
    **payments.AMOUNT_PATTERNS,
    **payments.ERROR_PROFILE,
    **payments.DIVERSITY_COUNTS,
    **payments.COUNTRY_MISMATCH_STATS,
    **payments.SUCCESS_PROFILE,
    **payments.LOW_ACTIVITY_FLAGS,
    **cards.CARD_OUTCOMES,
    **cards.HOLDER_CARD_DYNAMICS,
    **cards.HOLDER_NAME_STATS,
    **cards.EMAIL_HOLDER_MATCH,
    **timing.ACCOUNT_AGE_STATS,
    **timing.TIME_OF_DAY_STATS,
    **timing.DAILY_VELOCITY,
    **timing.HOURLY_VELOCITY,
    **timing.EARLY_WINDOWS,
    **sequences.GAP_STATS,
    **sequences.VELOCITY_ACCELERATION,
    **sequences.RAPID_RETRIES,
    **sequences.STREAK_STATS,
    **sequences.CARD_SWITCHING,
    **sequences.TYPE_TRANSITIONS,
    **sequences.SESSION_STATS,
    **sequences.BEHAVIOUR_SHIFT,
}

# Features that can also depend on other users' attempts and labels.
CROSS_USER_FEATURES: dict[str, Feature] = {
    **network.CARD_SHARING,
    **network.HOLDER_SHARING,
    **network.CARD_TOXICITY,
    **network.HOLDER_TOXICITY,
    **network.NETWORK_INTERACTIONS,
    **encodings.ATTEMPT_ENCODINGS,
}

# Inputs to other features. They can be requested directly, but are not passed to models.
INTERMEDIATE_FEATURES: dict[str, Feature] = (
    payments.FIRST_CARD_COUNTRY | cards.DOMINANT_HOLDER
)

CATALOG = PER_USER_FEATURES | CROSS_USER_FEATURES | INTERMEDIATE_FEATURES

# Whole-stage codegen is limited to 100 fields, and a mean or standard deviation uses several buffer fields.
_FEATURES_PER_PASS = 50


def _resolve_feature_dependencies(feature_names: Iterable[str]) -> dict[str, Feature]:
    """Return the named features and their transitive dependencies."""
    resolved: dict[str, Feature] = {}
    for name in feature_names:
        feature = CATALOG[name]
        if isinstance(feature, DerivedFeature):
            resolved |= _resolve_feature_dependencies(
                sorted(feature.inputs & CATALOG.keys())
            )
        resolved[name] = feature
    return resolved


def compute_user_aggregates(
    history: History, features: Mapping[str, Feature]
) -> list[DataFrame]:
    """Compute the aggregates in `features`, batched by grain. Return one DataFrame per batch, keyed by user."""
    by_grain: dict[Grain, list[tuple[str, str]]] = defaultdict(list)
    for name, feature in features.items():
        if isinstance(feature, AggregateFeature):
            by_grain[feature.grain].append((name, feature.sql))
    passes = [
        (grain, dict(batch))
        for grain in by_grain
        for batch in batched(by_grain[grain], _FEATURES_PER_PASS)
    ]
    return map_parallel(
        history.users.sparkSession,
        lambda agg_pass: agg_pass[0].per_user(history, agg_pass[1]),
        passes,
    )


def finalize_features(
    joined_df: DataFrame, features: Mapping[str, Feature], as_doubles: bool = False
) -> DataFrame:
    """Fill null aggregates in `joined_df` with their defaults, then add the derived features."""
    select_exprs = dict(zip(joined_df.columns, quote_identifiers(joined_df.columns)))
    for name, feature in features.items():
        if isinstance(feature, AggregateFeature):
            value_sql = (
                f"double({name})"
                if as_doubles and name not in INTERMEDIATE_FEATURES
                else name
            )
            select_exprs[name] = f"coalesce({value_sql}, {feature.default}) AS {name}"
    derived_features = {
        name: feature
        for name, feature in features.items()
        if isinstance(feature, DerivedFeature)
    }
    return _with_derived_features(
        joined_df.selectExpr(*select_exprs.values()), derived_features
    )


def _with_derived_features(
    df: DataFrame, pending: dict[str, DerivedFeature]
) -> DataFrame:
    while pending:
        ready = {
            name: feature.column()
            for name, feature in pending.items()
            if feature.inputs.isdisjoint(pending)
        }
        df = df.withColumns(ready)
        pending = {
            name: feature for name, feature in pending.items() if name not in ready
        }
    return df


def with_features(
    users: DataFrame, history: History, feature_names: Iterable[str]
) -> DataFrame:
    """Add the named features and their dependencies to `users`.

    The aggregates are all partitioned by user, so joining them needs no additional shuffle.
    """
    features = _resolve_feature_dependencies(feature_names)
    return finalize_features(
        join_wide(users, compute_user_aggregates(history, features), "id_user"),
        features,
    )


def compute_user_features(
    users: DataFrame, attempts: DataFrame, feature_names: Iterable[str]
) -> DataFrame:
    """Return one row per user with `id_user` and the named features, computing only what those features require."""
    feature_names = list(feature_names)
    return with_features(users, History(users, attempts), feature_names).select(
        "id_user", *feature_names
    )
