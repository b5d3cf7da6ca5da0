"""Test feature drift estimates against exact statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from payvigil.evaluation import drift
from payvigil.evaluation.drift import compute_feature_drift
from payvigil.operators.skew import MIN_HOT_ROWS_SETTING
from payvigil.plans import behaviour
from tests.support import index_by_key, settings


def assert_drift_close_to_exact(report: dict, pdf: pd.DataFrame) -> None:
    for name, actual in report.items():
        train, test = (
            pdf.loc[pdf["split"] == split, name] for split in ("train", "test")
        )
        points = pdf[name].round(6)
        train_cdf, test_cdf = (
            np.sort(s.round(6)).searchsorted(points, "right") / len(s)
            for s in (train, test)
        )
        assert actual["ks_distance"] == pytest.approx(
            np.abs(train_cdf - test_cdf).max(), abs=0.004
        )
        expected = [
            len(train),
            len(test),
            train.mean(),
            test.mean(),
            train.std(),
            test.std(),
        ]
        assert list(actual.values())[1:7] == pytest.approx(expected, abs=1e-6, rel=1e-9)


def test_drift_handles_shifts_ties_and_rounding_noise(spark):
    rng = np.random.default_rng(6)
    is_test = np.arange(120_000) % 4 == 0
    features = {
        "shifted": rng.normal(0.3 * is_test),
        "flag": (rng.random(is_test.size) < 0.02 + 0.1 * is_test) * 1.0,
        "heavy_tail": rng.pareto(1.1, is_test.size).round(),
        "noise": 0.3 + 1e-9 * is_test,
    }
    pdf = pd.DataFrame({"split": np.where(is_test, "test", "train"), **features})
    report = index_by_key(
        compute_feature_drift(spark.createDataFrame(pdf), list(features)), "feature"
    )
    assert_drift_close_to_exact(report, pdf)
    assert report["noise"]["ks_distance"] == 0


def test_downsampling_large_splits_preserves_quantiles(spark, monkeypatch):
    original_downsample = drift._thinned
    row_counts = []

    def downsample_spy(values_df, steps):
        sampled_df = original_downsample(values_df, steps)
        row_counts.append(sampled_df.count())
        return sampled_df

    monkeypatch.setattr(drift, "_thinned", downsample_spy)
    df = spark.range(500_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0 AND id > 250000, 'test', 'train') AS split",
        "id AS rising",
        "double(id % 3) AS periodic",
        "exp(3 * randn(1)) AS heavy_tail",
        "if(id % 5 = 0, NULL, randn(2) + id % 3) AS gaps",
    )
    report = index_by_key(compute_feature_drift(df, df.columns[1:]), "feature")
    pdf = df.toPandas()
    non_null = pdf.dropna()
    gaps_stats = report.pop("gaps") | {
        f"n_{split}": size for split, size in non_null["split"].value_counts().items()
    }
    assert_drift_close_to_exact(report, pdf)
    assert_drift_close_to_exact({"gaps": gaps_stats}, non_null)
    assert row_counts[0] < len(pdf) / 10


def test_large_matrix_is_materialized_as_orc(spark, monkeypatch):
    original_downsample = drift._thinned
    input_files = []

    def downsample_spy(values_df, steps):
        input_files.extend(values_df.inputFiles())
        return original_downsample(values_df, steps)

    monkeypatch.setattr(drift, "_thinned", downsample_spy)
    df = spark.range(90).selectExpr(
        "if(id % 3 = 0, 'test', 'train') AS split", "id % 6 / 7 AS share"
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "8"}):
        assert_drift_close_to_exact(
            index_by_key(compute_feature_drift(df, ["share"]), "feature"), df.toPandas()
        )
    assert input_files and all(path.endswith(".orc") for path in input_files)


def test_drift_report_covers_full_feature_matrix(spark, tiny_dir):
    report = index_by_key(behaviour.feature_drift_report(spark, tiny_dir), "feature")
    assert len(report) == 276
    assert_drift_close_to_exact(
        report, behaviour.build_feature_matrix(spark, tiny_dir).toPandas()
    )


def test_empty_split_has_null_statistics(spark):
    train_only_df = spark.sql("SELECT 'train' AS split, 2D AS size")
    assert compute_feature_drift(train_only_df, ["size"]).collect() == [
        ("size", 1, 0, 2, None, None, None, None)
    ]
