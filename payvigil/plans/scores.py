"""Queries on logged risk scores: evaluation, blending and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.evaluation import curves, decisions, reports, thresholds
from payvigil.evaluation.estimates import estimate_ranking_metrics
from payvigil.features.attempts import History
from payvigil.features.catalog import with_features
from payvigil.jobs.outputs import publish_blend, publish_table, publish_predictions
from payvigil.models import blending, stacking
from payvigil.operators.folds import assign_folds
from payvigil.operators.ranks import (
    compute_percentile_boundaries,
    with_estimated_percentiles,
    with_rank_percentiles,
)
from payvigil.sources.scratch import materialize, scratch_folder
from payvigil.sources.tables import read_table

CURRENT_MODELS = ("p1", "p2", "p3")
MAIN_MODEL, PREVIOUS_MODEL = "p1", "p_old"
ALL_MODELS = (*CURRENT_MODELS, PREVIOUS_MODEL)


def _read_scored_users(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join users to their logged scores, exposing the main model's score as `score`."""
    users_df = read_table(spark, data_dir, "users").select(
        "id_user", "split", "is_fraud"
    )
    return users_df.join(
        read_table(spark, data_dir, "risk_scores"), "id_user", how
    ).withColumn("score", F.col(MAIN_MODEL))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scored_users(spark, data_dir).filter("is_fraud IS NOT NULL")


def _read_scores_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        assign_folds(
            _read_scored_users(spark, data_dir).select(
                "id_user", "is_fraud", *CURRENT_MODELS
            )
        )
    )


def _tuned_threshold(
    spark: SparkSession, data_dir: str, model: str = MAIN_MODEL
) -> float:
    return (
        thresholds.find_best_threshold(
            _read_labelled_scores(spark, data_dir).withColumn("score", F.col(model))
        )
        .first()
        .threshold
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main model's tuned threshold, confusion counts, F1, precision, recall, PR-AUC and Brier score."""
    return reports.evaluate(_read_labelled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix and per-class precision, recall and F1 at the tuned threshold."""
    return reports.classification_report(_read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision-recall trade-off at thresholds from 0.10 to 0.90."""
    return thresholds.threshold_sweep(_read_labelled_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score, with each step's contribution to average precision."""
    return curves.precision_recall_curve(_read_labelled_scores(spark, data_dir))


def top_percent_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud capture rate in the top 1, 3, 5 and 10 percent of users by score."""
    return curves.top_percent_capture(_read_labelled_scores(spark, data_dir))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    auc_df = curves.roc_auc(
        curves.unpivot_model_scores(_read_labelled_scores(spark, data_dir), ALL_MODELS),
        ["model"],
    )
    return curves.fill_missing_models(
        auc_df, ALL_MODELS, counts=["n_frauds", "n_legit"]
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and PR-AUC in a single pass, within stated tolerances."""
    return estimate_ranking_metrics(_read_labelled_scores(spark, data_dir), ALL_MODELS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's best threshold and F1, overall and per fold."""
    return reports.build_leaderboard(
        assign_folds(_read_scored_users(spark, data_dir)).filter("fold IS NOT NULL"),
        ALL_MODELS,
    )


def compare_score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous and main models on five metrics and report whether to promote the main model."""
    versions = {PREVIOUS_MODEL: "champion", MAIN_MODEL: "challenger"}
    labelled_df = _read_labelled_scores(spark, data_dir).withColumnsRenamed(versions)
    return reports.compare_versions(
        curves.unpivot_model_scores(labelled_df, list(versions.values()))
    )


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who would be newly flagged or cleared if the main model replaced the previous one."""
    tuned_thresholds = [
        _tuned_threshold(spark, data_dir, model)
        for model in (MAIN_MODEL, PREVIOUS_MODEL)
    ]
    scored_df = _read_scored_users(spark, data_dir).withColumnRenamed(
        PREVIOUS_MODEL, "previous_score"
    )
    return decisions.find_changed_predictions(scored_df, *tuned_thresholds)


def held_out_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's F1 on each held-out fold at the threshold tuned on the other four."""
    return reports.cross_validate_thresholds(
        assign_folds(_read_scored_users(spark, data_dir)).filter("fold IS NOT NULL")
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's probability calibration by comparing mean score with fraud rate in ten bins."""
    return reports.calibration_report(
        curves.unpivot_model_scores(_read_labelled_scores(spark, data_dir), ALL_MODELS),
        ["model"],
    )


def missed_fraud_by_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the main model's false negatives by the number of cards per user."""
    labelled_df = _read_labelled_scores(spark, data_dir)
    card_counts_df = with_features(
        labelled_df,
        History(labelled_df, read_table(spark, data_dir, "attempts")),
        ["u_cards"],
    )
    return reports.errors_by_segment(
        card_counts_df, _tuned_threshold(spark, data_dir), "u_cards"
    )


def two_stage_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate block and review thresholds by effective F1 and select the best pair with a review rate under 10%."""
    return decisions.two_stage_policy(_read_labelled_scores(spark, data_dir))


def route_users_to_bands(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: decisions.Cutoffs = decisions.Cutoffs(),
) -> DataFrame:
    """Write scored, unlabelled users partitioned by band (block, review or pass), sorted by review queue position."""
    bands_df = decisions.assign_decision_bands(
        _read_scored_users(spark, data_dir).filter("is_fraud IS NULL"), cutoffs
    )
    output = output or scratch_folder(spark, "bands")
    return publish_table(
        bands_df, output, "bands", partition_by=["band"], sort_by=["queue_place"]
    )


def write_verdict_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the threshold on labelled users and write predictions for all unlabelled users as CSV."""
    unlabelled_df = _read_scored_users(spark, data_dir, how="left").filter(
        "is_fraud IS NULL"
    )
    return publish_predictions(
        unlabelled_df,
        _tuned_threshold(spark, data_dir),
        output or scratch_folder(spark, "verdicts"),
    )


def score_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentile ranks for each current model, separately for the train and test splits."""
    rank_columns = {f"{model}_rank": model for model in CURRENT_MODELS}
    scored_df = _read_scored_users(spark, data_dir).select(
        "id_user", "split", *CURRENT_MODELS
    )
    return with_rank_percentiles(scored_df, rank_columns, by=["split"]).select(
        "id_user", "split", *rank_columns
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's percentile per current model to within half a point, without shuffling the rows."""
    scores_df = read_table(spark, data_dir, "risk_scores")
    rank_columns = {f"{model}_pctile": model for model in CURRENT_MODELS}
    return with_estimated_percentiles(
        scores_df,
        rank_columns,
        compute_percentile_boundaries(scores_df, CURRENT_MODELS),
    ).select("id_user", *rank_columns)


def weighted_blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold and F1 for 80 weighted averages of the current models' scores."""
    return blending.search_weights(
        _read_labelled_scores(spark, data_dir), CURRENT_MODELS
    )


def rank_blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold and F1 for 80 weighted averages of the current models' percentile ranks."""
    return blending.search_rank_weights(
        _read_labelled_scores(spark, data_dir), CURRENT_MODELS
    )


def logistic_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from a logistic regression stacked on the current models' scores."""
    scored_df = _read_scores_with_folds(spark, data_dir)
    meta_model = stacking.fit_linear_stack(
        scored_df.filter("is_fraud IS NOT NULL"), CURRENT_MODELS
    )
    return scored_df.select("id_user", "fold", meta_model.probability().alias("score"))


def polynomial_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from a logistic regression on the scores, their squares and pairwise products."""
    scored_df = _read_scores_with_folds(spark, data_dir)
    meta_model = stacking.fit_quadratic_stack(
        scored_df.filter("is_fraud IS NOT NULL"), CURRENT_MODELS
    )
    return scored_df.select("id_user", "fold", meta_model.probability().alias("score"))


def select_best_blend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the four blends, publish the best with its score for every scored user, and report all four."""
    scored_df = _read_scores_with_folds(spark, data_dir)
    blends = blending.tune_blends(scored_df, CURRENT_MODELS)
    publish_blend(scored_df, blends, output or scratch_folder(spark, "blend"))
    return blending.blend_report(spark, blends)
