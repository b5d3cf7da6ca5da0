"""Payment attempt features: one query per feature family, plus the full feature matrix."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from payvigil.evaluation.drift import compute_feature_drift
from payvigil.features import cards, encodings, network, payments, sequences, timing
from payvigil.features.attempts import History, Timeline
from payvigil.features.catalog import compute_user_features
from payvigil.features.matrix import feature_matrix, get_feature_names
from payvigil.plans.settings import SHOP_PROVIDERS
from payvigil.sources.tables import read_table, read_users_and_attempts


def _compute_user_features(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> DataFrame:
    return compute_user_features(*read_users_and_attempts(spark, data_dir), names)


def build_feature_matrix(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = SHOP_PROVIDERS
) -> DataFrame:
    """Return one row per user with the split, label, fold and all 276 features."""
    return feature_matrix(*read_users_and_attempts(spark, data_dir), providers)


def feature_drift_report(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = SHOP_PROVIDERS
) -> DataFrame:
    """Measure drift between train and test users for each of the 276 features."""
    features_df = build_feature_matrix(spark, data_dir, providers)
    return compute_feature_drift(features_df, get_feature_names(features_df))


def enrich_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each attempt with account age, UTC calendar fields, country mismatches and cardholder name metrics."""
    calendar_columns = ["tx_date", "tx_hour", "tx_dow", "is_night"]
    columns = [
        "h_since_reg",
        *calendar_columns,
        *payments.MISMATCH_COLUMNS,
        "is_fail",
        "holder_len",
        "holder_words",
    ]
    return (
        History(*read_users_and_attempts(spark, data_dir))
        .attempts(columns)
        .select("tx_id", "id_user", *columns)
    )


def sequence_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each user's attempts and derive rank, time gap, session ID, card change and first success time."""
    sequenced_df = Timeline(read_table(spark, data_dir, "attempts")).rows()
    return sequenced_df.select(
        "tx_id",
        "id_user",
        "tx_rank",
        "tdiff",
        "session_id",
        "prev_status",
        "card_changed",
        "first_succ_time",
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, successes and failures per user, with derived ratios and flags."""
    return _compute_user_features(spark, data_dir, payments.STATUS_COUNTS)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's attempts by payment type, with the outcomes of initial and recurring card payments."""
    return _compute_user_features(spark, data_dir, payments.TYPE_COUNTS)


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, dispersion, exact quartiles and skewness of each user's amounts, plus totals by outcome."""
    return _compute_user_features(spark, data_dir, payments.AMOUNT_STATS)


def amount_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated and very small amounts, which indicate card testing."""
    return _compute_user_features(spark, data_dir, payments.AMOUNT_PATTERNS)


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's decline counts, affected cards and decline rates by error group."""
    return _compute_user_features(spark, data_dir, payments.ERROR_PROFILE)


def diversity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cards, cardholder names, brands, countries and currencies per user, with the funding mix."""
    return _compute_user_features(spark, data_dir, payments.DIVERSITY_COUNTS)


def country_mismatch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the card, payment and registration countries differ for each user."""
    return _compute_user_features(spark, data_dir, payments.COUNTRY_MISMATCH_STATS)


def success_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's successful payments: initial payments, cards used and country mismatches."""
    return _compute_user_features(spark, data_dir, payments.SUCCESS_PROFILE)


def low_activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk flags for users with one card or few attempts, where card-switching features have no signal."""
    return _compute_user_features(spark, data_dir, payments.LOW_ACTIVITY_FLAGS)


def card_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's cards: failure rates, always-failing and single-use cards, usage counts and lifespans."""
    return _compute_user_features(spark, data_dir, cards.CARD_OUTCOMES)


def holder_card_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cardholder names with multiple cards and cards with multiple names within each account."""
    return _compute_user_features(spark, data_dir, cards.HOLDER_CARD_DYNAMICS)


def holder_name_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length and word count statistics for each user's cardholder names."""
    return _compute_user_features(spark, data_dir, cards.HOLDER_NAME_STATS)


def email_holder_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent cardholder name and whether it resembles their email address."""
    return _compute_user_features(
        spark, data_dir, cards.DOMINANT_HOLDER | cards.EMAIL_HOLDER_MATCH
    )


def account_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's time from registration to payment and the time span of their attempts."""
    return _compute_user_features(spark, data_dir, timing.ACCOUNT_AGE_STATS)


def time_of_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's UTC hour-of-day statistics and share of night attempts."""
    return _compute_user_features(spark, data_dir, timing.TIME_OF_DAY_STATS)


def daily_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak and typical attempt, card and failure counts per active day."""
    return _compute_user_features(spark, data_dir, timing.DAILY_VELOCITY)


def hourly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak attempt, card and failure counts per clock hour."""
    return _compute_user_features(spark, data_dir, timing.HOURLY_VELOCITY)


def early_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's activity up to 1, 6, 24, 72 and 168 hours after registration."""
    return _compute_user_features(spark, data_dir, timing.EARLY_WINDOWS)


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of time gaps between each user's consecutive attempts."""
    return _compute_user_features(spark, data_dir, sequences.GAP_STATS)


def velocity_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each user's attempt velocity; positive values mean it is increasing."""
    return _compute_user_features(spark, data_dir, sequences.VELOCITY_ACCELERATION)


def rapid_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and initial payment attempts made within seconds of the previous one of the same kind."""
    return _compute_user_features(spark, data_dir, sequences.RAPID_RETRIES)


def fail_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's failure streaks and failures before the first success."""
    return _compute_user_features(spark, data_dir, sequences.STREAK_STATS)


def card_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each user switches or reuses a card after a failure, a success or a fraud decline."""
    return _compute_user_features(spark, data_dir, sequences.CARD_SWITCHING)


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count initial payment attempts that directly follow another initial attempt or a failure."""
    return _compute_user_features(spark, data_dir, sequences.TYPE_TRANSITIONS)


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's sessions and peak session activity. A gap of over 30 minutes starts a new session."""
    return _compute_user_features(spark, data_dir, sequences.SESSION_STATS)


def behaviour_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rate and card count between the first and second halves of each user's history."""
    return _compute_user_features(spark, data_dir, sequences.BEHAVIOUR_SHIFT)


def card_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that use each user's cards, across both splits."""
    return _compute_user_features(spark, data_dir, network.CARD_SHARING)


def holder_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that use each user's cardholder names, across both splits."""
    return _compute_user_features(spark, data_dir, network.HOLDER_SHARING)


def card_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out fraud rate among labelled users who share each user's cards."""
    return _compute_user_features(spark, data_dir, network.CARD_TOXICITY)


def holder_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out fraud rate among labelled users who share each user's cardholder names."""
    return _compute_user_features(spark, data_dir, network.HOLDER_TOXICITY)


def network_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions between shared-card risk and each user's failures, card switches and country mismatches."""
    return _compute_user_features(spark, data_dir, network.NETWORK_INTERACTIONS)


def attempt_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean and maximum out-of-fold fraud rate for attempt countries, brands and currencies."""
    return _compute_user_features(spark, data_dir, encodings.ATTEMPT_ENCODINGS)
