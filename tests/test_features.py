"""Test hand-computed feature values and feature matrix properties. Names and email addresses are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from payvigil.features.catalog import CATALOG, finalize_features, compute_user_features
from payvigil.features.matrix import (
    CHALLENGER_ONLY_FEATURE_GROUPS,
    CHALLENGER_ONLY_FEATURES,
    feature_matrix,
)
from payvigil.operators.categories import encode_with_rates, out_of_fold_rates
from payvigil.operators.folds import assign_folds
from payvigil.operators.skew import MIN_HOT_ROWS_SETTING, ROWS_PER_TASK_SETTING
from payvigil.plans import population, sql
from payvigil.sources.scratch import materialize
from payvigil.sources.tables import read_table
from tests.support import assert_same_rows, at, index_by_key, make_df, settings

TRANSACTION_HISTORY = [
    (0, "fail", "card_init", "A", 1.0, "antifraud"),
    (10, "fail", "card_init", "B", 2.0, "fraud"),
    (1810, "success", "card_init", "B", 4.0, None),
    (3611, "fail", "card_recurring", "B", 10.0, "do not honor"),
]
TRANSACTION_HISTORY_COLUMNS = (
    "seconds",
    "status",
    "transaction_type",
    "card_mask_hash",
    "amount",
    "error_group",
)
SHARED_CARD_ATTEMPTS = [{"card_mask_hash": "shared"}, {"card_mask_hash": "shared"}, {}]
CARD_HOLDER_ATTEMPTS = [{"card_holder": "OLENA KOVAL"}]

# Each case is a tuple of (user columns, attempts, expected features).
FEATURE_CASES = {
    "a short story": (
        {},
        [
            dict(zip(TRANSACTION_HISTORY_COLUMNS, attempt))
            for attempt in TRANSACTION_HISTORY
        ],
        {
            **{
                "amt_mean": 4.25,
                "amt_median": 3,
                "amt_iqr": 3.75,
                "amt_std": 4.031129,
                "amt_skew": 1.469335,
            },
            **{"small_amt_ratio": 0.75, "tiny_amt_ratio": 0},
            **{
                "cards_all_failed": 1,
                "cards_any_success": 1,
                "cards_used_once": 1,
                "mean_fail_rate_per_card": 5 / 6,
            },
            **{"ew1_count": 3, "ew1_fails": 2, "ew1_cards": 2, "ew6_count": 4},
            **{"tdiff_min": 10, "tdiff_median": 1800, "tdiff_q10": 368},
            **{"rapid_fail_10s": 0, "rapid_fail_30s": 1, "rapid_init_60s": 1},
            **{
                "max_consec_fails": 2,
                "num_fail_streaks": 2,
                "avg_fail_streak": 1.5,
                "fails_before_first_succ": 2,
            },
            **{"fail_switch_cnt": 1, "fail_same_card_cnt": 1, "succ_switch_cnt": 0},
            **{
                "init_to_init_cnt": 2,
                "init_after_fail_cnt": 2,
                "antifraud_then_switch": 1,
                "fraud_then_switch": 0,
            },
            **{"num_sessions": 2, "max_session_tx": 3, "max_session_fail_rate": 1},
            **{"fh_fail_rate": 1, "sh_fail_rate": 0.5, "fail_rate_shift": 0.5},
            **{"mean_acceleration": -895.5, "max_acceleration": -1},
        },
    ),
    "missing countries all mismatch": ({}, [{}], {"mm_total_cnt": 3}),
    "a missing card is a change but not a card": (
        {},
        [{"status": "fail"}, {"status": "fail"}],
        {"fail_switch_cnt": 1, "u_cards": 0, "cards_all_failed": 0},
    ),
    "equal times keep their file order": (
        {},
        [
            {"status": "fail", "card_mask_hash": "C"},
            {"status": "success", "card_mask_hash": "C"},
        ],
        {"fail_same_card_cnt": 1, "fails_before_first_succ": 0},
    ),
    "each missing time is a session": (
        {},
        [{"seconds": None}] * 2 + [{}],
        {"num_sessions": 3, "active_days": 1},
    ),
    "no attempts": (
        {},
        [],
        {"has_tx": 0, "tx_per_hour": 100, "tx_per_day": 1, "txte_currency_mean": 0},
    ),
    "a lone fail has no shift": (
        {},
        [{"status": "fail"}],
        {
            "fh_fail_rate": 1,
            "sh_fail_rate": 0,
            "fail_rate_shift": 0,
            "fails_before_first_succ": 0,
        },
    ),
    "before registration": (
        {},
        [{"seconds": -7200}],
        {"first_tx_h": -2, "ew1_count": 1},
    ),
    "a window ends to the microsecond": (
        {},
        [{"seconds": 3600}, {"seconds": 3600.000001}],
        {"ew1_count": 1},
    ),
    "the name holds the address": (
        {"email": "olena_77@x.example"},
        CARD_HOLDER_ATTEMPTS,
        {"email_holder_match": 1},
    ),
    "the address holds a name": (
        {"email": "dr.koval@x.example"},
        CARD_HOLDER_ATTEMPTS,
        {"email_holder_match": 1},
    ),
    "too few letters to match": (
        {"email": "ol9@x.example"},
        CARD_HOLDER_ATTEMPTS,
        {"email_holder_match": 0},
    ),
    "a fraud on a shared card": (
        {"is_fraud": 1},
        SHARED_CARD_ATTEMPTS,
        {"max_card_n_users": 4, "mean_card_toxicity": 0.5},
    ),
    "its second fraud": (
        {"is_fraud": 1},
        SHARED_CARD_ATTEMPTS,
        {"mean_card_toxicity": 0.5},
    ),
    "its legit user": (
        {"is_fraud": 0},
        SHARED_CARD_ATTEMPTS,
        {"mean_card_toxicity": 1},
    ),
    "its unlabelled user": (
        {},
        SHARED_CARD_ATTEMPTS,
        {"max_card_toxicity": 2 / 3, "mean_card_toxicity": 1 / 3},
    ),
}


@pytest.fixture(scope="module")
def case_rows(spark) -> dict[str, dict]:
    users, attempts = [], []
    for id_user, (user, history, _) in enumerate(FEATURE_CASES.values()):
        users.append(
            {"id_user": id_user, "timestamp_reg": at(0), "split": "train", **user}
        )
        for attempt in history:
            timestamp = at(attempt.get("seconds", 0))
            attempts.append(
                {
                    "tx_id": len(attempts),
                    "id_user": id_user,
                    "timestamp_tr": timestamp,
                    **attempt,
                }
            )
    matrix = index_by_key(
        feature_matrix(
            make_df(spark, "users", users), make_df(spark, "attempts", attempts[::-1])
        )
    )
    return {name: matrix[id_user] for id_user, name in enumerate(FEATURE_CASES)}


@pytest.mark.parametrize("case", FEATURE_CASES)
def test_hand_computed_case(case_rows, case):
    expected = FEATURE_CASES[case][2]
    assert {name: case_rows[case][name] for name in expected} == pytest.approx(expected)


def test_large_input_is_aggregated_with_more_partitions_and_short_stages(
    spark, monkeypatch
):
    users = make_df(spark, "users", [{"id_user": id_user} for id_user in range(10)])
    rows = [
        {
            "tx_id": n,
            "id_user": n % 9,
            "timestamp_tr": at(n * n),
            "card_mask_hash": f"{n % 4}",
        }
        for n in range(60)
    ]
    attempts = make_df(spark, "attempts", rows)
    plans = []
    single_stage_result = feature_matrix(users, attempts).toArrow()

    def materialize_spy(df):
        if "tx_count" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr("payvigil.features.matrix.materialize", materialize_spy)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    with settings(spark, {ROWS_PER_TASK_SETTING: "10"}):
        assert_same_rows(feature_matrix(users, attempts), single_stage_result)
    (plan,) = plans
    assert set(
        re.findall(r"Exchange hashpartitioning\(id_user#\w+, (\d+)\)", plan)
    ) == {"6"}
    assert len(re.findall(r"- Aggregate \[", plan)) == 1


def test_large_feature_matrix_is_materialized_as_orc(spark):
    users = make_df(spark, "users", [{"id_user": id_user} for id_user in range(20)])
    attempts = make_df(
        spark,
        "attempts",
        [{"tx_id": n, "id_user": n, "amount": n / 7} for n in range(10)],
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "8"}):
        matrix = feature_matrix(users, attempts)
    assert {path.rpartition(".")[2] for path in matrix.inputFiles()} == {"orc"}
    assert dict(matrix.select("id_user", "amt_sum").collect()) == {
        n: n / 7 if n < 10 else 0 for n in range(20)
    }


def test_matrix_includes_challenger_only_features(case_rows):
    assert [len(group) for group in CHALLENGER_ONLY_FEATURE_GROUPS.values()] == [
        6,
        6,
        4,
        2,
        8,
        5,
        2,
        1,
    ]
    assert len(set(CHALLENGER_ONLY_FEATURES) & case_rows["no attempts"].keys()) == 34


def test_dominant_holder_breaks_ties_alphabetically(spark):
    attempts = [
        {"tx_id": n, "id_user": 1, "card_holder": name}
        for n, name in enumerate(["B", "A", None, None])
    ]
    users = make_df(spark, "users", [{"id_user": 1}])
    features = compute_user_features(
        users, make_df(spark, "attempts", attempts), ["dominant_holder"]
    )
    assert features.first().dominant_holder == "A"


def test_large_count_product_fits_double_but_overflows_long(spark):
    counts = spark.range(1).selectExpr(
        "300000000000 AS tx_fail", "50000000000 AS u_cards"
    )
    features = {name: CATALOG[name] for name in ("tx_fail", "u_cards", "fail_x_cards")}
    assert (
        finalize_features(counts, features, as_doubles=True).first().fail_x_cards
        == 1.5e22
    )
    with pytest.raises(ArithmeticException):
        finalize_features(counts, features).collect()


def test_target_encoding_uses_out_of_fold_rates(spark):
    df = spark.sql(
        "VALUES (0, 'a', 0, 1), (1, 'a', 1, 0), (2, 'b', 0, 0), (3, NULL, 1, 0), "
        "(4, 'a', NULL, NULL), (5, 'c', NULL, NULL)"
    ).toDF("id_user", "key", "fold", "is_fraud")
    fields = {"rate": F.col("key")}
    encoded = encode_with_rates(
        df, fields, out_of_fold_rates(df, fields, {"rate": 2}, 0.25), 0.25, ["id_user"]
    )
    assert [row.rate for row in sorted(encoded.collect())] == pytest.approx(
        [1 / 6, 0.5, 0.25, 0.25, 0.375, 0.25]
    )


def test_stratified_folds_are_balanced_and_shuffled(spark, sample_dir):
    folds = sorted(population.stratified_folds(spark, sample_dir).collect())
    labelled = (
        read_table(spark, sample_dir, "users")
        .filter("is_fraud IS NOT NULL")
        .select("id_user", "is_fraud")
    )
    assert [row[:2] for row in folds] == sorted(labelled.collect())
    for label in (0, 1):
        fold_ids = [row.fold for row in folds if row.is_fraud == label]
        fold_sizes = [fold_ids.count(fold) for fold in range(5)]
        assert (
            sum(fold_sizes) == len(fold_ids) and max(fold_sizes) - min(fold_sizes) <= 1
        )
        assert (
            0.1
            < sum(a == b for a, b in zip(fold_ids, fold_ids[1:])) / len(fold_ids)
            < 0.3
        )


def test_folds_depend_on_seed_but_not_partitioning(spark, awkward_dir, request):
    users = read_table(spark, awkward_dir, "users").select("id_user", "is_fraud")
    folds = index_by_key(assign_folds(users, seed=42))
    assert index_by_key(assign_folds(users, seed=43)) != folds
    request.getfixturevalue("as_if_huge")
    assert index_by_key(assign_folds(users.repartition(5, "id_user"), seed=42)) == folds
