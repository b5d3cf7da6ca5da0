"""Queries that validate, load and merge incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.jobs.deliveries import FeatureStore, UserStore
from payvigil.jobs.ingest import load_attempts, load_users
from payvigil.jobs.late_labels import ToxicityStore
from payvigil.jobs.validation import input_faults
from payvigil.sources import files
from payvigil.sources.lines import ATTEMPT_LAYOUT, USER_LAYOUT, Layout, read_line_files
from payvigil.sources.scratch import scratch_folder
from payvigil.sources.tables import read_table, read_users_and_attempts, table_path


def _read_delivery(
    spark: SparkSession, data_dir: str, table: str, layout: Layout
) -> DataFrame:
    """Read a delivery's raw lines from `table`, falling back to its CSV files if the table does not exist."""
    if files.exists(spark, table_path(data_dir, table)):
        return read_table(spark, data_dir, table)
    return read_line_files(spark, data_dir, layout).lines


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in users and attempts that would distort features."""
    return input_faults(*read_users_and_attempts(spark, data_dir))


def load_user_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw train and test users into typed and quarantine tables; return one row per record line."""
    lines_df = _read_delivery(spark, data_dir, "user_lines", USER_LAYOUT)
    return load_users(lines_df, output or scratch_folder(spark, "load")).every_line()


def load_attempt_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw train and test attempts into typed and quarantine tables; return one row per record line."""
    lines_df = _read_delivery(spark, data_dir, "attempt_lines", ATTEMPT_LAYOUT)
    return load_attempts(lines_df, output or scratch_folder(spark, "load")).every_line()


def merge_user_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming users into a stored copy of the user table; return every user with their merge outcome."""
    store = UserStore(spark, output or scratch_folder(spark, "user-store"))
    store.initialise(read_table(spark, data_dir, "users"))
    return store.merge(_read_delivery(spark, data_dir, "user_lines", USER_LAYOUT))


def refresh_features_from_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the feature store, add incoming attempts and refresh affected users; return every user's stored row."""
    store = FeatureStore(
        *read_users_and_attempts(spark, data_dir),
        output or scratch_folder(spark, "feature-store"),
    )
    store.initialise()
    return store.refresh(
        _read_delivery(spark, data_dir, "attempt_lines", ATTEMPT_LAYOUT)
    )


def propagate_late_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the toxicity store, merge late-arriving labels and update users linked by a shared card or name."""
    store = ToxicityStore(spark, output or scratch_folder(spark, "toxicity-store"))
    store.initialise(*read_users_and_attempts(spark, data_dir))
    return store.apply(_read_delivery(spark, data_dir, "user_lines", USER_LAYOUT))
