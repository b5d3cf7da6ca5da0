"""Test evaluation metrics on hand-computed cases and degenerate labels, and check approximation error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from payvigil.evaluation import curves, decisions, reports, thresholds
from payvigil.evaluation.estimates import (
    PR_AUC_TOLERANCE,
    ROC_AUC_TOLERANCE,
    estimate_ranking_metrics,
)
from payvigil.plans import scores, screening
from payvigil.sources.tables import read_table
from tests.support import index_by_key, write_tables


@pytest.fixture
def four_users(spark):
    return spark.sql(
        "VALUES (1, 0.9D, 1), (2, 0.8D, 0), (3, 0.7D, 1), (4, 0.1D, 0) AS users(id_user, score, is_fraud)"
    )


def test_hand_computed_metrics(four_users):
    report = reports.evaluate(four_users).first()
    assert (report.threshold, report.f1, report.pr_auc, report.brier) == pytest.approx(
        (0.1, 0.8, 5 / 6, 0.1875)
    )
    assert curves.roc_auc(four_users).first().roc_auc == 0.75
    boundary_metrics = thresholds.threshold_sweep(four_users, [70]).first()
    assert (
        boundary_metrics.precision,
        boundary_metrics.recall,
        boundary_metrics.f1,
    ) == (0.5, 0.5, 0.5)


def test_no_policy_is_chosen_when_none_fits_the_budget(four_users):
    policies = decisions.two_stage_policy(four_users).collect()
    assert len(policies) == 110 and not any(row.chosen for row in policies)
    assert decisions.propose_cutoffs(four_users, 0.4) == decisions.Cutoffs(0.4, 0.4)


def test_proposed_cutoffs_block_all_fraud_without_reviews_for_separable_classes(
    four_users,
):
    separable_df = four_users.selectExpr(
        "is_fraud", "if(is_fraud = 1, 0.99D, 0.42D) AS score"
    )
    assert decisions.propose_cutoffs(separable_df, 0.5) == decisions.Cutoffs(
        low=0.45, high=0.9
    )


def test_score_equal_to_threshold_is_not_flagged(spark):
    grid = np.arange(201) / 200
    values = np.concatenate([grid, np.nextafter(grid, 2), np.nextafter(grid, -1)])
    steps = spark.createDataFrame(pa.table({"score": values})).select(
        "score", thresholds.highest_step_below("score")
    )
    for score, step in steps.collect():
        assert step == max((i for i in range(10, 190) if score > i / 200), default=9)


def test_cutoffs_reject_low_above_high():
    with pytest.raises(ValueError):
        decisions.Cutoffs(low=0.9, high=0.3)


DEGENERATE_CASES = {
    "no frauds": [(0, 0.7), (0, 0.2), (None, 0.6)],
    "only frauds": [(1, 0.7), (1, 0.7), (None, 0.01)],
    "frauds below every threshold": [(1, 0.01), (0, 0.6), (0, 0.5), (None, 0.51)],
}


def test_estimated_ranking_metrics_are_within_tolerance(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(60_000) < 0.01).astype("int32")
    signal = 1 / (1 + np.exp(-(rng.normal(-3, 1.5, labels.size) + 4 * labels)))
    model_scores = {
        "spread": signal,
        "tied": signal.round(1),
        "packed": 0.6 + signal * 1e-9,
        "tiny": signal * 1e-12,
    }
    wide_df = spark.createDataFrame(pa.table({"is_fraud": labels, **model_scores}))
    long_df = curves.unpivot_model_scores(wide_df, list(model_scores))
    roc_auc_df = curves.roc_auc(long_df, ["model"]).select("model", "roc_auc")
    exact = index_by_key(
        reports.evaluate(long_df, ["model"]).join(roc_auc_df, "model"), "model"
    )
    for model, estimate in index_by_key(
        estimate_ranking_metrics(wide_df, list(model_scores)), "model"
    ).items():
        assert (estimate["n_users"], estimate["n_frauds"]) == (
            labels.size,
            labels.sum(),
        )
        assert estimate["roc_auc"] == pytest.approx(
            exact[model]["roc_auc"], abs=ROC_AUC_TOLERANCE
        )
        assert estimate["pr_auc"] == pytest.approx(
            exact[model]["pr_auc"], abs=PR_AUC_TOLERANCE
        )


@pytest.mark.parametrize("kept", ["is_fraud = 0", "is_fraud = 1", "false"])
def test_estimated_ranking_metrics_are_null_when_a_class_is_missing(four_users, kept):
    (row,) = estimate_ranking_metrics(
        four_users.where(kept).withColumnRenamed("score", "p"), ["p"]
    ).collect()
    assert (row.roc_auc, row.pr_auc) == (None, None)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimated_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    scores_df = read_table(spark, data_dir, "risk_scores")
    pdf = scores_df.join(
        scores.approx_score_percentiles(spark, data_dir), "id_user"
    ).toPandas()
    assert len(pdf) == scores_df.count()
    for model in scores.CURRENT_MODELS:
        estimate = pdf[f"{model}_pctile"]
        lower = (pdf[model].rank(method="min") - 1) / len(pdf)
        upper = pdf[model].rank(method="max") / len(pdf)
        assert estimate.between(lower - 0.005, upper + 0.005).all()
        assert estimate[pdf[model].sort_values().index].is_monotonic_increasing
        assert (estimate.groupby(pdf[model]).nunique() == 1).all()


def test_estimated_quartiles_have_bounded_rank_error(spark, data_dir):
    amounts = (
        read_table(spark, data_dir, "attempts")
        .select("id_user", "amount")
        .dropna()
        .toPandas()
    )
    estimates = index_by_key(screening.approx_amount_quantiles(spark, data_dir))
    assert estimates.keys() == set(amounts["id_user"])
    for id_user, values in amounts.groupby("id_user")["amount"]:
        assert estimates[id_user]["n_amounts"] == len(values)
        for level in (0.25, 0.5, 0.75):
            estimate = estimates[id_user][f"amt_q{level * 100:.0f}"]
            assert values.min() <= estimate <= values.max()
            assert (values < estimate).sum() <= (level + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (level - 0.01) * len(values) - 1


def test_estimated_degrees_are_within_tolerance_and_exact_at_low_cardinality(
    spark, tmp_path
):
    degrees = {"": 1, "pair": 2, "family": 9, "office": 700, "wallet": 60_000}
    rows = [
        {"id_user": n, "card_mask_hash": c, "card_holder": "pair"}
        for c in degrees
        for n in range(degrees[c])
    ]
    estimates = screening.approx_sharing_degrees(
        spark, write_tables(tmp_path, attempts=[*rows, *rows, {"id_user": 1}])
    )
    expected = {
        ("card", card): (2 * degree, degree) for card, degree in degrees.items()
    }
    expected["holder", "pair"] = (2 * len(rows), 60_000)
    actual = {row[:2]: row[2:] for row in estimates.collect()}
    assert actual == {
        key: (n, pytest.approx(d, rel=0.03)) for key, (n, d) in expected.items()
    }
