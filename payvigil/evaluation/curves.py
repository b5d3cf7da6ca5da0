"""Exact ranking metrics computed from cumulative counts over distinct scores.

Throughout this package, `scores` has one row per labelled user with `is_fraud` and `score`. `group_cols` identifies
separate sets of scores, such as models or folds, which are evaluated in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.functions.constants import literal_dataframe
from payvigil.functions.logic import share
from payvigil.operators.frames import explode_rows
from payvigil.operators.ordered import (
    OrderedGroups,
    count_before,
    group_sum,
    max_before,
    sum_before,
)
from payvigil.operators.skew import task_row_limit
from payvigil.sources.scratch import materialize
from payvigil.sources.sizes import row_count

TOP_PERCENTS = (1, 3, 5, 10)


def unpivot_model_scores(
    wide_df: DataFrame, models: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot one score column per model into rows of `is_fraud`, `model` and `score`, retaining `extra_cols`."""
    return wide_df.select(
        "is_fraud",
        *extra_cols,
        explode_rows([{"model": name, "score": F.col(name)} for name in models]),
    )


def fill_missing_models(
    report_df: DataFrame, models: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a report row for each model without scores, filling its `counts` columns with 0."""
    models_df = literal_dataframe(
        report_df.sparkSession, [{"model": name} for name in models], "model: string"
    )
    return models_df.join(report_df, "model", "left").fillna(0, list(counts))


def add_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], max_steps: int | None = None
) -> DataFrame:
    """Given `users` and `frauds` per distinct `score`, add cumulative counts at or above each score.

    Adds `n_flagged` and `tp`, the totals `n_users` and `n_frauds`, the next `lower_score`, and the descending rank
    `step_no`. `max_steps`, a known upper bound on distinct scores per group, lets small inputs skip skew detection.
    """
    may_be_skewed = max_steps is None or max_steps > task_row_limit(
        counts_df.sparkSession
    )
    ordered_groups = OrderedGroups(
        materialize(counts_df) if may_be_skewed else counts_df,
        group_cols,
        ["score"],
        may_be_hot=may_be_skewed,
    )
    users, frauds = F.col("users"), F.col("frauds")
    return ordered_groups.accumulate(
        {
            "n_users": group_sum(users),
            "n_frauds": group_sum(frauds),
            "n_steps": group_sum(F.lit(1)),
            "users_below": sum_before(users),
            "frauds_below": sum_before(frauds),
            "steps_below": count_before(),
            "lower_score": max_before(F.col("score")),
        }
    ).selectExpr(
        "*",
        "n_users - users_below AS n_flagged",
        "n_frauds - frauds_below AS tp",
        "n_steps - steps_below AS step_no",
    )


def build_score_curve(
    scores: DataFrame, group_cols: Sequence[str] = (), max_steps: int | None = None
) -> DataFrame:
    """Aggregate by distinct score and apply `add_cumulative_counts`, so tied users are counted together."""
    counts_df = scores.groupBy(*group_cols, "score").agg(
        F.count("*").alias("users"), F.sum("is_fraud").alias("frauds")
    )
    return add_cumulative_counts(counts_df, group_cols, max_steps)


def average_precision_increment() -> Column:
    """Return a curve step's contribution to average precision: its recall increment times its precision."""
    return share("frauds", "n_frauds") * F.expr("tp / n_flagged")


def area_under_roc() -> Column:
    """Aggregate a curve to ROC AUC: the fraction of fraud-legit pairs where fraud scores higher. Ties count half."""
    concordant_pairs_sql = (
        "sum(frauds * (users_below - frauds_below + (users - frauds) / 2))"
    )
    return F.expr(
        f"try_divide({concordant_pairs_sql}, double(sum(frauds)) * sum(users - frauds))"
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Return one row per distinct score, ranked highest first; `ap_gain` sums to step-wise average precision."""
    return build_score_curve(scores).select(
        "step_no",
        "score",
        "n_flagged",
        "tp",
        share("tp", "n_flagged").alias("precision"),
        share("tp", "n_frauds").alias("recall"),
        average_precision_increment().alias("ap_gain"),
    )


def roc_auc(
    scores: DataFrame, group_cols: Sequence[str] = (), max_steps: int | None = None
) -> DataFrame:
    """Compute class counts and the exact ROC AUC, which is null if either class is empty."""
    return (
        build_score_curve(scores, group_cols, max_steps)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(frauds) AS n_frauds"),
            F.expr("sum(users - frauds) AS n_legit"),
            area_under_roc().alias("roc_auc"),
        )
    )


def top_percent_capture(
    scores: DataFrame, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute precision and recall for the top `percents` of users by score. Break ties by ascending `id_user`."""
    users_df = materialize(
        scores.select("id_user", "is_fraud", (-F.col("score")).alias("safety"))
    )
    k_by_percent = {
        percent: row_count(users_df) * percent // 100 for percent in percents
    }
    ranked_frauds_df = (
        OrderedGroups(users_df, [], ["safety", "id_user"])
        .accumulate({"place": count_before()})
        .filter("is_fraud = 1")
    )
    counts = ranked_frauds_df.agg(
        F.count("*").alias("total"),
        *(
            F.count_if(F.col("place") < k).alias(f"top_{pct}")
            for pct, k in k_by_percent.items()
        ),
    )
    report_rows = [
        {
            "pct": pct,
            "k": F.lit(k).cast("long"),
            "frauds_caught": F.col(f"top_{pct}"),
            "total_frauds": F.col("total"),
        }
        for pct, k in k_by_percent.items()
    ]
    return counts.select(explode_rows(report_rows)).withColumns(
        {
            "precision": F.try_divide("frauds_caught", "k"),
            "recall": F.try_divide("frauds_caught", "total_frauds"),
        }
    )
