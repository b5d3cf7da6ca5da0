"""Queries on the user population: profiles, labels, folds and category statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payvigil.features import encodings, profile
from payvigil.jobs.outputs import publish_table
from payvigil.operators import folds
from payvigil.plans.settings import SHOP_PROVIDERS
from payvigil.sources.scratch import materialize, scratch_folder
from payvigil.sources.tables import read_table, read_users_and_attempts


def email_profile(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = SHOP_PROVIDERS
) -> DataFrame:
    """Extract length, digit, underscore and provider code features from each user's email address."""
    columns = profile.email_columns(providers)
    return (
        read_table(spark, data_dir, "users")
        .withColumns(columns)
        .select("id_user", *columns)
    )


def registration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's registration time, gender and traffic source as numeric features."""
    columns = profile.registration_columns()
    return (
        read_table(spark, data_dir, "users")
        .withColumns(columns)
        .select("id_user", *columns)
    )


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each user's country and email domain using user counts within the same split."""
    return encodings.with_frequencies(read_table(spark, data_dir, "users")).select(
        "id_user", *encodings.FREQUENCIES
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts, fraud prior and positive-class weight."""
    return folds.class_balance(read_table(spark, data_dir, "users"))


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = folds.N_FOLDS, seed: int = 42
) -> DataFrame:
    """Assign labelled users to shuffled, stratified folds that are reproducible across runs."""
    labels_df = read_table(spark, data_dir, "users").select("id_user", "is_fraud")
    return folds.assign_folds(labels_df, n_folds, seed).filter("fold IS NOT NULL")


def user_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode user country, traffic source, email domain and two feature crosses as smoothed out-of-fold fraud rates."""
    users_df = materialize(
        folds.assign_folds(
            read_table(spark, data_dir, "users").drop("timestamp_reg", "split")
        )
    )
    return encodings.with_user_encodings(users_df).select(
        "id_user", "fold", *encodings.USER_ENCODINGS
    )


def category_risk_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a lookup table with the prior and the fraud rate of each country, brand, currency and traffic source."""
    fraud_rates_df = encodings.category_risks(*read_users_and_attempts(spark, data_dir))
    return publish_table(
        fraud_rates_df, output or scratch_folder(spark, "lookup"), "category_risks"
    ).drop("prior")
