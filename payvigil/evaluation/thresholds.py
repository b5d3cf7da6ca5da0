"""Decision thresholds. A user is flagged when their score is strictly above the threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.evaluation.curves import build_score_curve

# Candidate thresholds are i / 200 for i from 10 to 189: 0.050, 0.055, ... 0.945.
GRID_STEPS = 200
LOWEST_STEP, HIGHEST_STEP = 10, 189
FALLBACK_STEP = 100

SWEEP_PERCENTS = tuple(range(10, 95, 5))


def highest_step_below(score_col: str, margin: float = 0.0) -> Column:
    """Return the highest grid step whose threshold the score exceeds, or `LOWEST_STEP - 1` if there is none.

    The score is compared directly with the nearest grid point, because rounding a quotient could be off by one step.
    """
    nearest_step_sql = f"rint({score_col} * {GRID_STEPS})"
    step_sql = f"if({score_col} - {nearest_step_sql} / {GRID_STEPS} > {margin}D, {nearest_step_sql}, {nearest_step_sql} - 1)"
    return F.expr(
        f"int(least(greatest({step_sql}, {LOWEST_STEP - 1}), {HIGHEST_STEP}))"
    )


def tune_threshold_on_curve(
    curve_df: DataFrame, group_cols: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the lowest threshold that maximizes F1, its confusion counts, and any `extra_aggs`.

    Each curve row has `step` and `lower_step`, the highest grid steps that flag its score and the next lower score.
    Thresholds between them flag the same users, so only the lowest is a candidate.
    """
    candidate_sql = "struct(2 * tp / (n_flagged + n_frauds) AS f1, -(lower_step + 1) AS lowness, tp, n_flagged)"
    return (
        curve_df.groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(users), 0) AS n_users"),
            F.expr("coalesce(sum(frauds), 0) AS n_frauds"),
            F.expr(
                f"max({candidate_sql}) FILTER (WHERE tp > 0 AND lower_step < step) AS best"
            ),
            F.expr(
                f"sum(users) FILTER (WHERE step >= {FALLBACK_STEP}) AS flagged_by_fallback"
            ),
            *extra_aggs,
        )
        .selectExpr(
            "* EXCEPT (best, flagged_by_fallback)",
            f"coalesce(-best.lowness, {FALLBACK_STEP}) / {GRID_STEPS} AS threshold",
            "coalesce(best.tp, 0) AS tp",
            "coalesce(best.n_flagged - best.tp, flagged_by_fallback, 0) AS fp",
        )
        .selectExpr(
            "*",
            "n_frauds - tp AS fn",
            "n_users - n_frauds - fp AS tn",
            "tp / greatest(tp + fp, 1) AS precision",
            "tp / greatest(n_frauds, 1) AS recall",
            "2 * tp / greatest(tp + fp + n_frauds, 1) AS f1",
        )
    )


def find_best_threshold(
    scores: DataFrame, group_cols: Sequence[str] = (), margin: float = 0.0
) -> DataFrame:
    """Run `tune_threshold_on_curve` in a single pass, shuffling only the counts per group and grid step.

    A score must exceed a threshold by more than `margin`, so a positive margin keeps rounding error from flagging users.
    """
    binned_curve_df = build_score_curve(
        scores.withColumn("score", highest_step_below("score", margin)),
        group_cols,
        max_steps=GRID_STEPS,
    )
    curve_df = binned_curve_df.selectExpr(
        "*", "score AS step", f"coalesce(lower_score, {LOWEST_STEP - 1}) AS lower_step"
    )
    return tune_threshold_on_curve(curve_df, group_cols)


def count_above_thresholds(scores: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return one row with `n_users`, `n_frauds`, and `frauds_above` and `legit_above` maps keyed by percent cut-off."""

    def build_count_map_sql(label: int) -> str:
        entries = (
            f"{percent}, count_if(is_fraud = {label} AND score > {percent} / 100)"
            for percent in percents
        )
        return f"map({', '.join(entries)})"

    return scores.selectExpr(
        "count(*) AS n_users",
        "count_if(is_fraud = 1) AS n_frauds",
        f"{build_count_map_sql(1)} AS frauds_above",
        f"{build_count_map_sql(0)} AS legit_above",
    )


def threshold_sweep(
    scores: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold, including thresholds that flag no users."""
    return (
        count_above_thresholds(scores, percents)
        .selectExpr("*", "explode(frauds_above) AS (threshold_pct, tp)")
        .withColumn("fp", F.expr("legit_above[threshold_pct]"))
        .selectExpr(
            "threshold_pct",
            "tp + fp AS n_flagged",
            "tp",
            "fp",
            "n_frauds - tp AS fn",
            "tp / greatest(tp + fp, 1) AS precision",
            "tp / greatest(n_frauds, 1) AS recall",
        )
        .withColumn(
            "f1", F.expr("2 * precision * recall / greatest(precision + recall, 1e-8)")
        )
    )
