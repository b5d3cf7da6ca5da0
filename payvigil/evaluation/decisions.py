"""Convert scores into binary predictions or block, review and pass decisions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.evaluation.thresholds import count_above_thresholds
from payvigil.functions.constants import literal_array
from payvigil.functions.logic import flag
from payvigil.operators.frames import union_all
from payvigil.operators.ordered import number_rows
from payvigil.sources.scratch import materialize

# Candidate cut-offs in percent: 90 to 98 for block; 30, 35, ... for pass, always more than five points below block.
POLICY_GRID = [
    {"high_pct": high, "low_pct": low}
    for high in range(90, 99)
    for low in range(30, high - 5, 5)
]


@dataclass(frozen=True)
class Cutoffs:
    """Scores up to `low` pass, scores above `high` are blocked, and those between go to manual review."""

    low: float = 0.30
    high: float = 0.90

    def __post_init__(self):
        if self.low > self.high:
            raise ValueError(
                f"The pass cut-off {self.low} is above the block cut-off {self.high}."
            )

    def band(self, score: Column) -> Column:
        return (
            F.when(score > self.high, "block")
            .when(score > self.low, "review")
            .otherwise("pass")
        )


def predict_labels(scores: DataFrame, threshold: float) -> DataFrame:
    """Return `id_user` and the predicted `is_fraud` label. Users with a null score are not flagged."""
    return scores.select("id_user", flag(F.col("score") > threshold).alias("is_fraud"))


def find_changed_predictions(
    scores: DataFrame, threshold: float, previous_threshold: float
) -> DataFrame:
    """Return users whose prediction differs between `score` and `previous_score` at their respective thresholds."""
    is_flagged = F.col("score") > threshold
    was_flagged = F.col("previous_score") > previous_threshold
    change = F.when(is_flagged, "flagged").otherwise("cleared").alias("change")
    return scores.filter(is_flagged != was_flagged).select(
        "id_user", "is_fraud", "previous_score", "score", change
    )


def assign_decision_bands(scores: DataFrame, cutoffs: Cutoffs = Cutoffs()) -> DataFrame:
    """Assign each user a decision band and rank the review band by descending score in `queue_place`."""
    banded_df = materialize(
        scores.select("id_user", "score", cutoffs.band(F.col("score")).alias("band"))
    )
    needs_review = F.col("band") == "review"
    review_queue_df = number_rows(
        banded_df.filter(needs_review),
        [-F.col("score"), F.col("id_user")],
        "queue_place",
    )
    return union_all(review_queue_df, banded_df.filter(~needs_review))


def two_stage_policy(
    scores: DataFrame, budget_pct: int = 10, review_accuracy_pct: int = 70
) -> DataFrame:
    """Compute effective F1 for each cut-off pair and mark the best one with a review rate below `budget_pct`.

    Manual review is assumed to be correct in `review_accuracy_pct` of cases for both classes.
    Effective counts are stored as integers scaled by 100 so that tied F1 values compare exactly equal.
    """
    correct_pct = review_accuracy_pct
    error_pct = 100 - review_accuracy_pct
    outcome_cols = [
        "blocked_fraud",
        "blocked_legit",
        "reviewed_fraud",
        "reviewed_legit",
        "passed_fraud",
    ]
    rank_window = Window.orderBy(
        F.desc("within_budget"), F.desc("f1"), "high_pct", "low_pct"
    )
    return (
        count_above_thresholds(
            scores,
            sorted({percent for pair in POLICY_GRID for percent in pair.values()}),
        )
        .select(
            "*",
            F.inline(literal_array(POLICY_GRID, "struct<high_pct: int, low_pct: int>")),
        )
        .selectExpr(
            "*",
            "frauds_above[high_pct] AS blocked_fraud",
            "legit_above[high_pct] AS blocked_legit",
            "frauds_above[low_pct] - frauds_above[high_pct] AS reviewed_fraud",
            "legit_above[low_pct] - legit_above[high_pct] AS reviewed_legit",
            "n_frauds - frauds_above[low_pct] AS passed_fraud",
        )
        .withColumn(
            "caught", F.expr(f"100 * blocked_fraud + {correct_pct} * reviewed_fraud")
        )
        .withColumn(
            "stopped",
            F.expr(
                f"greatest(caught + 100 * blocked_legit + {error_pct} * reviewed_legit, 100)"
            ),
        )
        .withColumn("to_catch", F.expr("100 * greatest(n_frauds, 1)"))
        .selectExpr(
            "high_pct",
            "low_pct",
            *outcome_cols,
            "caught / stopped AS precision",
            "caught / to_catch AS recall",
            "2 * caught / (stopped + to_catch) AS f1",
            f"100 * (reviewed_fraud + reviewed_legit) < {budget_pct} * n_users AS within_budget",
        )
        .withColumn(
            "chosen",
            (F.row_number().over(rank_window) == 1)
            & F.col("within_budget")
            & (F.col("f1") > 0),
        )
    )


def propose_cutoffs(scores: DataFrame, threshold: float) -> Cutoffs:
    """Return the cut-offs chosen by `two_stage_policy`.

    If no pair qualifies within the review budget, block above `threshold` with no review band.
    """
    best_policy = two_stage_policy(scores).filter("chosen").first()
    return (
        Cutoffs(best_policy.low_pct / 100, best_policy.high_pct / 100)
        if best_policy
        else Cutoffs(threshold, threshold)
    )
