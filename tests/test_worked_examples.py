"""Tests for registered queries against hand-computed results on two small synthetic datasets."""

from __future__ import annotations

import pytest

from payvigil.features.profile import EMAIL_PROVIDERS
from payvigil.plans import behaviour, loading, population, scores, screening
from payvigil.sources.stored import StoredTable
from tests.support import at, write_tables

SECONDS_PER_DAY = 86_400

USER_COLUMNS = (
    "id_user",
    "split",
    "is_fraud",
    "timestamp_reg",
    "email",
    "gender",
    "reg_country",
    "traffic_type",
)
USERS = [
    (1, "train", 1, at(0), "ann_7٣@oxbowbox.example", "male", "X", "cpa"),
    (
        2,
        "train",
        0,
        at(34 * SECONDS_PER_DAY + 6 * 3600),
        "b@oxbowbox.example@z",
        "Male",
        "X",
        "ppc ",
    ),
    (3, "train", None, None, None, None, None, None),
    (4, "test", None, at(-1), "dee@yahoo.com", "female", "X", "organic"),
]
ATTEMPT_COLUMNS = (
    "id_user",
    "timestamp_tr",
    "status",
    "transaction_type",
    "error_group",
    "card_mask_hash",
    "card_holder",
    "card_country",
)
ATTEMPTS = [
    (1, at(10), "fail", "card_init", "fraud", "A", "ANN", "X"),
    (1, at(20), "fail", "card_init", "antifraud", "B", "ANN", "X"),
    (1, at(30), "success", "card_recurring", " ", "B", "", "X"),
    (1, at(40), "pending", "google-pay", "", None, None, "X"),
    (2, at(5), "fail", "card_init", "antifraud", "A", "ANN", "Y"),
    (2, at(5), "fail", "card_init", "antifraud", "A", "ANN", "Y"),
    (4, at(1), "fail", None, None, "C", "ANN", None),
    (4, None, None, "card_init", None, None, None, "X"),
    (9, at(99), "success", None, None, "A", "ZED", None),
]

# Each case is (query, columns to check, expected rows in sorted order).
EXPECTED_SHOP_RESULTS = [
    (
        loading.validate_inputs,
        "check_name violations",
        [
            ("before_registration", 2),
            ("label_split_conflict", 1),
            ("missing_amount", 9),
            ("missing_card", 2),
            ("missing_reg_time", 1),
            ("missing_time", 1),
            ("repeated_attempt", 1),
            ("unknown_status", 2),
            ("unknown_user", 1),
            ("user_without_attempts", 1),
        ],
    ),
    (
        population.email_profile,
        "id_user email_len email_ndigits email_has_uscore email_digit_ratio prov_enc",
        [
            (1, 6, 2, 1, 1 / 3, 2),
            (2, 1, 0, 0, 0, 2),
            (3, 0, 0, 0, 0, 6),
            (4, 3, 0, 0, 0, 6),
        ],
    ),
    (
        population.registration_profile,
        "id_user reg_hour reg_dow reg_month reg_night gender_enc traffic_enc",
        [
            (1, 0, 0, 1, 1, 1, 2),
            (2, 6, 6, 2, 0, 0, 4),
            (3, 0, 0, 0, 0, 0, 4),
            (4, 23, 6, 12, 0, 0, 0),
        ],
    ),
    (
        population.frequency_encoding,
        "id_user country_freq domain_freq",
        [(1, 2, 2), (2, 2, 2), (3, 0, 1), (4, 1, 1)],
    ),
    (
        behaviour.type_counts,
        "id_user tt_google_pay init_fail recur_succ init_rate init_fail_per_card init_fail_x_holders",
        [
            (1, 1, 2, 1, 0.5, 1, 4),
            (2, 0, 2, 0, 1, 2, 2),
            (3, 0, 0, 0, 0, 0, 0),
            (4, 0, 0, 0, 0.5, 0, 0),
        ],
    ),
    (
        behaviour.error_profile,
        "id_user err_count err_unique antifraud_err_cards err_rate err_diversity err_x_cards",
        [
            (1, 3, 3, 1, 0.75, 1, 6),
            (2, 2, 1, 1, 1, 0.5, 2),
            (3, 0, 0, 0, 0, 0, 0),
            (4, 0, 0, 0, 0, 0, 0),
        ],
    ),
    (
        behaviour.low_activity_flags,
        "id_user single_card_country_mm single_card_antifraud single_card_fraud_err init_only_user low_tx_fail_init",
        [
            (1, 0, 0, 0, 0, 1),
            (2, 1, 1, 0, 1, 1),
            (3, 0, 0, 0, 0, 0),
            (4, 0, 0, 0, 0, 0),
        ],
    ),
    (
        behaviour.holder_card_dynamics,
        "id_user mean_cards_per_holder mean_holder_fail_rate holders_multi_cards cards_multi_holders_pct",
        [(1, 1.5, 0.5, 1, 0.5), (2, 1, 1, 0, 0), (3, 0, 0, 0, 0), (4, 1, 1, 0, 0)],
    ),
    (
        behaviour.holder_toxicity,
        "id_user max_holder_toxicity mean_holder_toxicity has_toxic_holder",
        [(1, 0, 0, 0), (2, 1, 1, 1), (3, 0, 0, 0), (4, 0.5, 0.25, 1)],
    ),
    (
        screening.card_tester_screen,
        "id_user u_cards fail_rate max_consec_fails fail_switch_cnt screen_rank",
        [(1, 2, 0.5, 2, 1, 1), (4, 1, 0.5, 1, 1, 2)],
    ),
    (
        screening.shared_card_watchlist,
        "card_mask_hash n_users labelled_users fraud_rate n_holders n_attempts n_fails",
        [("A", 3, 2, 0.5, 2, 4, 3)],
    ),
]

# Twenty labelled users (0 and 2 are fraudulent) and four unlabelled users. The optimal threshold for p1 is 0.1, which
# flags labelled users 0, 1 and 2; for p_old it is 0.2, which flags users 0 and 20.
LABELS = [1, 0, 1] + [0] * 17 + [None] * 4
CURRENT_SCORES = [0.9, 0.9, 0.3] + [0.1] * 17 + [0.95, 0.9, 0.9, 0.3]
PREVIOUS_SCORES = [0.8] + [0.2] * 19 + [0.8, 0.2, 0.2, 0.2]

EXPECTED_SCORE_RESULTS = [
    (
        scores.top_percent_capture,
        "pct k frauds_caught precision recall",
        [
            (1, 0, 0, None, 0),
            (3, 0, 0, None, 0),
            (5, 1, 1, 1, 0.5),
            (10, 2, 1, 0.5, 0.5),
        ],
    ),
    (
        scores.route_users_to_bands,
        "id_user band queue_place",
        [(20, "block", None), (21, "review", 1), (22, "review", 2), (23, "pass", None)],
    ),
    (
        scores.verdict_changes,
        "id_user change",
        [(id_user, "flagged") for id_user in (1, 2, 21, 22, 23)],
    ),
    (
        scores.held_out_thresholds,
        "fold threshold tuning_f1 held_out_f1",
        [
            (0, 0.1, 1, 2 / 3),
            (1, 0.1, 2 / 3, 1),
            (2, 0.1, 0.8, 0),
            (3, 0.1, 0.8, 0),
            (4, 0.1, 0.8, 0),
        ],
    ),
    (
        scores.score_calibration,
        "model from_pct n_users fraud_rate",
        [
            *[
                ("p1", 0, 17, 0),
                ("p1", 20, 1, 1),
                ("p1", 80, 2, 0.5),
                ("p2", 0, 20, 0.1),
                ("p3", 90, 20, 0.1),
            ],
            *[("p_old", 10, 19, 1 / 19), ("p_old", 70, 1, 1)],
        ],
    ),
    (
        scores.approx_ranking_metrics,
        "model roc_auc pr_auc",
        [
            ("p1", 34.5 / 36, 1 / 4 + 1 / 3),
            ("p2", 0.5, 0.1),
            ("p3", 0.5, 0.1),
            ("p_old", 0.75, 0.55),
        ],
    ),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    users = [dict(zip(USER_COLUMNS, row)) for row in USERS]
    attempts = [
        dict(zip(ATTEMPT_COLUMNS, row), tx_id=tx_id)
        for tx_id, row in enumerate(ATTEMPTS)
    ]
    return write_tables(tmp_path_factory.mktemp("shop"), users=users, attempts=attempts)


@pytest.fixture(scope="module")
def scored_shop(tmp_path_factory) -> str:
    rows = [
        {
            "id_user": id_user,
            "is_fraud": label,
            "p1": current_score,
            "p2": 0.0,
            "p3": 1.0,
            "p_old": previous_score,
        }
        for id_user, (label, current_score, previous_score) in enumerate(
            zip(LABELS, CURRENT_SCORES, PREVIOUS_SCORES, strict=True)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("scored"), users=rows, risk_scores=rows)


@pytest.mark.parametrize(
    ("data", "query", "columns", "expected"),
    [
        pytest.param(fixture_name, *case, id=case[0].__name__)
        for fixture_name, cases in {
            "shop": EXPECTED_SHOP_RESULTS,
            "scored_shop": EXPECTED_SCORE_RESULTS,
        }.items()
        for case in cases
    ],
)
def test_query_matches_hand_computed_results(
    spark, request, data, query, columns, expected
):
    rows = query(spark, request.getfixturevalue(data)).select(columns.split()).collect()
    assert sorted(map(tuple, rows)) == [pytest.approx(row) for row in expected]


def test_email_profile_encodes_common_providers(spark, shop):
    profiles_df = population.email_profile(spark, shop, EMAIL_PROVIDERS)
    assert [row.prov_enc for row in sorted(profiles_df.collect())] == [6, 6, 6, 1]


def test_category_risk_table_stores_smoothed_rates_and_prior(spark, shop, tmp_path):
    population.category_risk_table(spark, shop, str(tmp_path))
    stored_df = (
        StoredTable(spark, tmp_path / "category_risks")
        .read()
        .filter("field = 'card_country'")
    )
    rates = stored_df.select("category", "smoothed_rate", "prior").collect()
    assert sorted(rates) == [("X", 29 / 54, 0.5), ("Y", 25 / 52, 0.5)]
