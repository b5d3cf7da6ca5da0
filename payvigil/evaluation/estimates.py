"""Single-pass approximate ranking metrics for frequent evaluation of large datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.evaluation.curves import (
    area_under_roc,
    average_precision_increment,
    add_cumulative_counts,
    unpivot_model_scores,
)
from payvigil.functions.constants import literal_dataframe
from payvigil.functions.logic import share

ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.01

# Bins have equal width in log-odds, so they are narrowest near 0 and 1, where probabilities are concentrated.
_BINS_PER_UNIT = 512
_MAX_LOG_ODDS = 20
_MAX_BINS = 2 * _MAX_LOG_ODDS * _BINS_PER_UNIT + 1


def _compute_binned_auc(
    scores: DataFrame, bin_expr: Column, max_steps: int | None
) -> dict[str, dict]:
    """Compute ROC AUC, PR-AUC and their error bounds per model, treating scores in the same bin as tied."""
    counts_df = scores.groupBy("model", bin_expr.alias("bin")).agg(
        F.count("*").alias("users"),
        F.sum("is_fraud").alias("frauds"),
        F.expr("min(score) < max(score) AS mixed"),
    )
    mixed_bin_fraud_fraction = F.when(
        F.col("mixed"), share("frauds", "n_frauds")
    ).otherwise(0)
    bin_legit_fraction = share(F.expr("users - frauds"), F.expr("n_users - n_frauds"))
    max_precision = share("tp", F.expr("n_flagged - (users - frauds)"))
    min_precision = F.expr("(tp - frauds + 1) / (n_flagged - frauds + 1)")
    grouped_curves = add_cumulative_counts(
        counts_df.withColumnRenamed("bin", "score"), ["model"], max_steps
    ).groupBy("model")
    rows = grouped_curves.agg(
        F.sum("users").alias("n_users"),
        F.sum("frauds").alias("n_frauds"),
        area_under_roc().alias("roc_auc"),
        F.when(
            area_under_roc().isNotNull(),
            F.least(F.sum(average_precision_increment()), F.lit(1.0)),
        ).alias("pr_auc"),
        F.sum(mixed_bin_fraud_fraction * bin_legit_fraction / 2).alias("roc_error"),
        F.sum(mixed_bin_fraud_fraction * (max_precision - min_precision)).alias(
            "pr_error"
        ),
    ).collect()
    return {row.model: row.asDict() for row in rows}


def estimate_ranking_metrics(wide_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Estimate each model's ROC AUC and PR-AUC within the tolerances above; both are null if a class is empty.

    Only a fixed number of bins is shuffled. The bins also provide error bounds; if a model's scores are too tightly
    clustered to meet the tolerances, its metrics are computed exactly instead.
    """
    log_odds_sql = "ln(greatest(score, 1e-300)) - ln(greatest(1 - score, 1e-300))"
    bin_expr = F.expr(
        f"floor({_BINS_PER_UNIT} * least(greatest({log_odds_sql}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS}))"
    )
    metrics_by_model = _compute_binned_auc(
        unpivot_model_scores(wide_df, models), bin_expr, _MAX_BINS
    )
    models_over_tolerance = [
        model
        for model, row in metrics_by_model.items()
        if row["roc_error"] > ROC_AUC_TOLERANCE or row["pr_error"] > PR_AUC_TOLERANCE
    ]
    if models_over_tolerance:
        metrics_by_model |= _compute_binned_auc(
            unpivot_model_scores(wide_df, models_over_tolerance), F.col("score"), None
        )
    return literal_dataframe(
        wide_df.sparkSession,
        [
            metrics_by_model.get(model, {"model": model, "n_users": 0, "n_frauds": 0})
            for model in models
        ],
        "model: string, n_users: bigint, n_frauds: bigint, roc_auc: double, pr_auc: double",
    )
