"""Hot key detection and salted joins that avoid straggler tasks on skewed data.

Sampling only affects how work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.functions.constants import literal_dataframe
from payvigil.sources.sizes import row_count, stored_size

MIN_HOT_ROWS_SETTING = "spark.payvigil.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 50_000

MAX_BROADCAST_ROWS_SETTING = "spark.payvigil.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20

ROWS_PER_TASK_SETTING = "spark.payvigil.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

MAX_HOT_KEYS = 8192
SALTS_AT_THRESHOLD = 4
SAMPLES_PER_SALT = 32
MIN_HOT_KEY_SAMPLES = SALTS_AT_THRESHOLD * SAMPLES_PER_SALT

_SAMPLE_SEED = 17

_salt_counts_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], DataFrame | None]
] = WeakKeyDictionary()


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def task_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a single task is faster than distributing the work."""
    return 2 * _min_hot_rows(spark)


def is_large(df: DataFrame) -> bool:
    """Return whether `df` is large enough for per-row cost to outweigh fixed setup overhead."""
    return row_count(df) > task_row_limit(df.sparkSession)


def bounded_task_count(df: DataFrame, memory_factor: int = 1) -> int:
    """Return the task count for `df`, rounded up to a multiple of the default parallelism.

    Each row is assumed to use as much memory as `memory_factor` rows in a sort.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(memory_factor * row_count(df) / (rows_per_task * cores))
    )


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Repartition `df` by `keys` if it may need more than one task per core.

    The row count of `reference_df` is used as an upper bound for that of `df`. Spark sizes tasks by compressed
    bytes, but sorting and grouping need many times that amount of memory.
    """
    n_tasks = bounded_task_count(reference_df)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def skew_sample(df: DataFrame) -> DataFrame | None:
    """Sample `df` for hot key detection, or return None if it is too small to be worth splitting.

    A key is hot once it would fill half of a shuffle partition, and is expected to have at least
    `MIN_HOT_KEY_SAMPLES` sampled rows. Regardless of table size, the sample is capped at about
    `MAX_HOT_KEYS * MIN_HOT_KEY_SAMPLES` rows, which bounds everything derived from it.
    """
    spark, total_rows = df.sparkSession, row_count(df)
    if total_rows <= task_row_limit(spark):
        return None
    max_keys = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_HOT_KEYS
    )
    hot_key_threshold = max(_min_hot_rows(spark), total_rows / max_keys)
    return df.sample(
        fraction=min(1.0, MIN_HOT_KEY_SAMPLES / hot_key_threshold), seed=_SAMPLE_SEED
    )


def _salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's hash and salt count (at most about `MAX_HOT_KEYS` rows), or None if no key is hot."""
    cache = _salt_counts_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        sample_df, salt_counts_df = skew_sample(df), None
        if sample_df is not None:
            hot_keys = (
                sample_df.groupBy(F.xxhash64(*keys).alias("_key"))
                .agg(F.floor(F.count("*") / SAMPLES_PER_SALT).alias("_ways"))
                .filter(F.col("_ways") >= SALTS_AT_THRESHOLD)
                .collect()
            )
            if hot_keys:
                salt_counts_df = literal_dataframe(
                    df.sparkSession,
                    [row.asDict() for row in hot_keys],
                    "_key: long, _ways: long",
                )
        cache[tuple(keys)] = salt_counts_df
    return cache[tuple(keys)]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is a stored table whose measured size is within the broadcast limits."""
    max_rows = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    size = stored_size(df)
    return (
        size is not None
        and size.rows <= max_rows
        and size.uncompressed_bytes <= MAX_BROADCAST_BYTES
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed, to `lookup_df`, which has few rows per join key.

    `lookup_df` is broadcast if it is known to be small. Otherwise hot keys are salted with the hash of `spread_by`,
    and only their rows in `lookup_df` are replicated for each salt. The salt is deterministic, so a retried task
    sends every row to the same partition. Hot keys are detected in `probe`, which defaults to `df`; pass a stored
    table with the same keys when `df` is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of the salted side.")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salt_counts_df = _salt_counts(df if probe is None else probe, keys)
    if salt_counts_df is None:
        return df.join(lookup_df, list(keys), how)

    def with_salt_counts(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_key", F.xxhash64(*keys)).join(
            F.broadcast(salt_counts_df), "_key", "left"
        )

    n_salts = F.coalesce("_ways", F.lit(1))
    salted_df = with_salt_counts(df).select(
        *df.columns, F.pmod(F.xxhash64(*spread_by), n_salts).alias("_salt")
    )
    replicated_df = with_salt_counts(lookup_df).select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
