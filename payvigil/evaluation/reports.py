"""Summary reports on scores: headline metrics, per-class results, leaderboards and version comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.evaluation.curves import (
    average_precision_increment,
    build_score_curve,
    unpivot_model_scores,
)
from payvigil.evaluation.thresholds import (
    find_best_threshold,
    highest_step_below,
    tune_threshold_on_curve,
)
from payvigil.functions.logic import flag, share
from payvigil.operators.folds import N_FOLDS
from payvigil.operators.frames import explode_rows
from payvigil.sources.scratch import materialize

ALL_FOLDS = -1

# Metrics used to compare model versions: 1 if higher is better, -1 if lower is better.
COMPARED_METRICS = {"f1": 1, "precision": 1, "recall": 1, "pr_auc": 1, "brier": -1}
WINS_TO_PROMOTE = 3
TIE_TOLERANCE = 1e-12


def evaluate(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the tuned threshold, its confusion counts, precision, recall and F1, step-wise PR-AUC and Brier score."""
    curve_df = build_score_curve(scores, group_cols).withColumns(
        {
            "step": highest_step_below("score"),
            "lower_step": highest_step_below("lower_score"),
        }
    )
    squared_error = F.expr(
        "frauds * pow(1 - score, 2) + (users - frauds) * pow(score, 2)"
    )
    extra_aggs = [
        F.coalesce(F.sum(average_precision_increment()), F.lit(0.0)).alias("pr_auc"),
        share(F.sum(squared_error), F.sum("users")).alias("brier"),
    ]
    summary_cols = ["n_users", "n_frauds", "threshold", "tp", "fp", "fn", "tn"]
    return tune_threshold_on_curve(curve_df, group_cols, extra_aggs).select(
        *group_cols, *summary_cols, "precision", "recall", "f1", "pr_auc", "brier"
    )


def classification_report(scores: DataFrame) -> DataFrame:
    """Return the confusion matrix at the tuned threshold, with per-class and averaged precision, recall and F1."""
    tp, fp, fn, tn, total = map(F.col, ["tp", "fp", "fn", "tn", "n_users"])

    def build_counts(
        predicted_legit: Column, predicted_fraud: Column
    ) -> dict[str, Column]:
        return {
            "support": predicted_legit + predicted_fraud,
            "predicted_legit": predicted_legit,
            "predicted_fraud": predicted_fraud,
        }

    def build_metrics(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> dict[str, Column]:
        return {
            "precision": share(true_positives, true_positives + false_positives),
            "recall": share(true_positives, true_positives + false_negatives),
            "f1": share(
                2 * true_positives,
                2 * true_positives + false_positives + false_negatives,
            ),
        }

    legit_metrics = build_metrics(tn, fn, fp)
    fraud_metrics = build_metrics(tp, fp, fn)
    macro_avg = {
        name: (legit_metrics[name] + fraud_metrics[name]) / 2 for name in legit_metrics
    }
    weighted_avg = {
        name: share(
            legit_metrics[name] * (tn + fp) + fraud_metrics[name] * (tp + fn), total
        )
        for name in legit_metrics
    }
    rows = [
        {"row_name": "Legit", **build_counts(tn, fp), **legit_metrics},
        {"row_name": "Fraud", **build_counts(fn, tp), **fraud_metrics},
        {"row_name": "macro avg", **build_counts(tn + fn, fp + tp), **macro_avg},
        {"row_name": "weighted avg", **build_counts(tn + fn, fp + tp), **weighted_avg},
    ]
    return find_best_threshold(scores).select(
        explode_rows(rows), share(tp + tn, total).alias("accuracy")
    )


def build_leaderboard(wide_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's best threshold and F1 per fold, and across all folds as fold -1."""
    scores = unpivot_model_scores(wide_df, models, ["fold"]).withColumn(
        "fold", F.explode(F.array("fold", F.lit(ALL_FOLDS)))
    )
    return find_best_threshold(scores, ["model", "fold"]).select(
        "model", "fold", "n_users", "n_frauds", "threshold", "f1"
    )


def compare_versions(scores: DataFrame) -> DataFrame:
    """Compare the `model` values 'champion' and 'challenger', each at its own threshold, with one row per metric.

    The challenger is promoted if it improves F1 or at least three of the five metrics.
    """

    def aggregate_metric(metric: str, version: str) -> Column:
        return F.expr(
            f"coalesce(max({metric}) FILTER (WHERE model = '{version}'), 0) AS {version}_{metric}"
        )

    def compute_delta(metric: str) -> Column:
        delta_sql = f"(challenger_{metric} - champion_{metric})"
        return F.expr(f"if(abs({delta_sql}) > {TIE_TOLERANCE}D, {delta_sql}, 0)")

    gains = {
        metric: compute_delta(metric) * sign
        for metric, sign in COMPARED_METRICS.items()
    }
    is_promoted = (gains["f1"] > 0) | (
        sum(flag(gain > 0) for gain in gains.values()) >= WINS_TO_PROMOTE
    )
    rows = [
        {
            "metric": metric,
            "champion": F.col(f"champion_{metric}"),
            "challenger": F.col(f"challenger_{metric}"),
            "delta": compute_delta(metric),
            "better": F.when(gain > 0, "challenger")
            .when(gain < 0, "champion")
            .otherwise("tie"),
        }
        for metric, gain in gains.items()
    ]
    return (
        evaluate(scores, ["model"])
        .agg(
            *(
                aggregate_metric(metric, version)
                for metric in COMPARED_METRICS
                for version in ("champion", "challenger")
            )
        )
        .select(explode_rows(rows), is_promoted.alias("promoted"))
    )


def _confusion_count_columns(threshold: Column | float) -> list[Column]:
    is_flagged = F.col("score") > threshold
    is_fraud = F.col("is_fraud") == 1
    return [
        F.count("*").alias("n_users"),
        F.count_if(is_flagged & is_fraud).alias("tp"),
        F.count_if(is_flagged & ~is_fraud).alias("fp"),
        F.count_if(~is_flagged & is_fraud).alias("fn"),
    ]


def evaluate_at_threshold(
    scores: DataFrame, threshold: float, group_cols: Sequence[str]
) -> DataFrame:
    """Compute F1, precision and recall at a fixed threshold, along with PR-AUC and the Brier score."""
    confusion_df = scores.groupBy(*group_cols).agg(*_confusion_count_columns(threshold))
    return confusion_df.join(
        evaluate(scores, group_cols).select(*group_cols, "n_frauds", "pr_auc", "brier"),
        list(group_cols),
    ).selectExpr(
        *group_cols,
        "n_users",
        "n_frauds",
        "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1",
        "tp / greatest(tp + fp, 1) AS precision",
        "tp / greatest(tp + fn, 1) AS recall",
        "pr_auc",
        "brier",
    )


def errors_by_segment(
    scores: DataFrame, threshold: float, segment_col: str
) -> DataFrame:
    """Count true positives, false positives and false negatives by `segment_col`, which must have low cardinality."""
    return (
        scores.groupBy(segment_col)
        .agg(*_confusion_count_columns(threshold))
        .withColumn("recall", share("tp", F.col("tp") + F.col("fn")))
        .withColumn(
            "share_of_missed", share("fn", F.sum("fn").over(Window.partitionBy()))
        )
    )


def cross_validate_thresholds(scores: DataFrame) -> DataFrame:
    """For each `fold`, tune a threshold on the other folds and report both the tuning and held-out F1.

    F1 measured on the rows used to tune the threshold is optimistically biased; this quantifies the bias.
    """
    scores = materialize(scores.select("is_fraud", "fold", "score"))
    tuning_df = scores.withColumn(
        "held_out", F.expr(f"explode(sequence(0, {N_FOLDS - 1}))")
    ).filter("fold != held_out")
    thresholds_df = find_best_threshold(tuning_df, ["held_out"]).selectExpr(
        "held_out AS fold", "threshold", "f1 AS tuning_f1"
    )
    return (
        scores.join(F.broadcast(thresholds_df), "fold")
        .groupBy("fold", "threshold", "tuning_f1")
        .agg(*_confusion_count_columns(F.col("threshold")))
        .withColumn("held_out_f1", F.expr("2 * tp / greatest(2 * tp + fp + fn, 1)"))
    )


def calibration_report(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score in ten equal-width score bins.

    Like the decision bands, bins include their upper bound and exclude their lower bound; the first also includes 0.
    """
    bin_index = sum(flag(F.col("score") > edge / 10) for edge in range(1, 10))
    return scores.groupBy(
        *group_cols, (bin_index * 10).cast("int").alias("from_pct")
    ).agg(
        F.count("*").alias("n_users"),
        F.avg("score").alias("mean_score"),
        F.avg("is_fraud").alias("fraud_rate"),
        F.avg(F.pow(F.col("score") - F.col("is_fraud"), 2)).alias("brier"),
    )
