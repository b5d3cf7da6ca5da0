"""Measure feature drift between the train and test splits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.functions.constants import literal_array, literal_dataframe
from payvigil.operators.frames import quote_identifiers
from payvigil.operators.parallel import map_parallel
from payvigil.operators.skew import is_large
from payvigil.sources.scratch import materialize, materialize_wide, scratch_scope

# Each split's empirical CDF is accurate to 0.5 / QUANTILES + 1 / SKETCH_ACCURACY + 1 / DOWNSAMPLING_ACCURACY, so the
# Kolmogorov-Smirnov distance is accurate to 0.004.
QUANTILES = 1000
SKETCH_ACCURACY = 1000
DOWNSAMPLING_ACCURACY = 2000
DECIMALS = 6

_SPLITS = ("train", "test")
_FEATURES_PER_PASS = 35
_ROWS_PER_BLOCK = 200_000

# Spark's whole-stage codegen is limited to 100 fields, and each feature's moments use six.
_MOMENTS_PER_PASS = 12


def compute_feature_drift(features_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and standard deviation per `split`, and the train-test Kolmogorov-Smirnov distance.

    Each task emits one mergeable quantile sketch per feature and split, so input rows are not shuffled. Values are
    compared after rounding to `DECIMALS` places. A statistic is null if a split has too few users to compute it.
    """
    probabilities = literal_array(
        [(i + 0.5) / QUANTILES for i in range(QUANTILES)], "double"
    )

    def compute_batch_drift(feature_cols: Sequence[str]) -> list[dict]:
        moments = _compute_moments(materialized_df, feature_cols)
        values = materialized_df.select("split", *feature_cols)
        min_non_null_counts = {
            split: min(stats[name].filled for name in feature_cols)
            for split, stats in moments.items()
        }
        max_blocks = (
            values.rdd.getNumPartitions()
            + sum(stats["n"] for stats in moments.values()) // _ROWS_PER_BLOCK
        )
        # Within each block, both the rank error and the count error are at most half a step.
        steps = {
            split: max(1, count // (max_blocks * DOWNSAMPLING_ACCURACY))
            for split, count in min_non_null_counts.items()
        }
        sketches = (
            F.percentile_approx(name, probabilities, SKETCH_ACCURACY).alias(name)
            for name in feature_cols
        )
        quantiles = {
            row.split: row
            for row in _thinned(values, steps).groupBy("split").agg(*sketches).collect()
        }
        return [
            _summarize_feature_drift(name, moments, quantiles) for name in feature_cols
        ]

    materialize_fn = materialize_wide if is_large(features_df) else materialize
    with scratch_scope(features_df.sparkSession):
        materialized_df = materialize_fn(
            features_df.filter(F.col("split").isin(*_SPLITS))
        )
        batch_results = map_parallel(
            features_df.sparkSession,
            compute_batch_drift,
            batched(features, _FEATURES_PER_PASS),
        )
    return literal_dataframe(
        features_df.sparkSession,
        [row for rows in batch_results for row in rows],
        "feature: string, n_train: bigint, n_test: bigint, train_mean: double, test_mean: double, "
        "train_std: double, test_std: double, ks_distance: double",
    )


def _compute_moments(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, dict]:
    """Return each split's row count `n` and per-feature mean, standard deviation and non-null count (`filled`)."""
    moments_by_split = {}
    for batch_cols in batched(feature_cols, _MOMENTS_PER_PASS):
        agg_exprs = (
            F.struct(
                F.avg(name), F.stddev_samp(name), F.count(name).alias("filled")
            ).alias(name)
            for name in batch_cols
        )
        for row in (
            df.groupBy("split").agg(F.count("*").alias("n"), *agg_exprs).collect()
        ):
            moments_by_split.setdefault(row.split, {}).update(row.asDict())
    return moments_by_split


def _thinned(values: DataFrame, steps: Mapping[str, int]) -> DataFrame:
    """Downsample by sorting each feature within row blocks and keeping the middle of every `steps[split]` values.

    This approximately preserves quantiles, and sorting a block is much cheaper than adding each value to a sketch.
    """
    if all(step == 1 for step in steps.values()):
        return values
    feature_cols = values.drop("split").columns
    block_size = _ROWS_PER_BLOCK

    def downsample_column(column: pa.ChunkedArray, step: int) -> pa.Array:
        # Nulls become NaN, which sorts last.
        indices = np.arange(step // 2, len(column), step)
        return pa.array(
            np.sort(column.to_numpy())[indices],
            mask=indices >= len(column) - column.null_count,
        )

    def downsample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < block_size
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            block = pa.Table.from_batches(buffer)
            for split, step in steps.items():
                split_table = block.filter(pc.equal(block["split"], split))
                samples = [
                    downsample_column(split_table[name], step) for name in feature_cols
                ]
                yield pa.record_batch(
                    [
                        split_table["split"][: len(samples[0])].combine_chunks(),
                        *samples,
                    ],
                    ["split", *feature_cols],
                )

    doubles_df = values.selectExpr(
        "split",
        *(f"double({name}) AS {name}" for name in quote_identifiers(feature_cols)),
    )
    return doubles_df.mapInArrow(downsample_partition, doubles_df.schema)


def _summarize_feature_drift(
    feature: str, moments: dict, quantiles_by_split: dict
) -> dict:
    summary = {"feature": feature, "n_train": 0, "n_test": 0}
    quantiles = []
    for split, stats in moments.items():
        mean, stddev, _ = stats[feature]
        summary |= {
            f"n_{split}": stats["n"],
            f"{split}_mean": mean,
            f"{split}_std": stddev,
        }
        quantiles.append(
            [round(value, DECIMALS) for value in quantiles_by_split[split][feature]]
        )
    if len(quantiles) == len(_SPLITS):
        ranks_a, ranks_b = (
            np.searchsorted(split_quantiles, np.ravel(quantiles), side="right")
            for split_quantiles in quantiles
        )
        summary["ks_distance"] = float(np.abs(ranks_a - ranks_b).max() / QUANTILES)
    return summary
