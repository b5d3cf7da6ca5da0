"""Features over each user's sequence of attempts: time gaps, retries, failure streaks, card switches and sessions."""

from __future__ import annotations

from payvigil.features.definitions import product, ratio
from payvigil.features.grains import (
    ATTEMPT_GRAIN,
    CARD_GRAIN,
    FAIL_STREAK_GRAIN,
    GAP_GRAIN,
    SESSION_GRAIN,
)

# Rapid retry thresholds (exclusive), in seconds since the previous attempt of the same kind.
RAPID_FAIL_SECONDS = (10, 30, 60, 300)
RAPID_INIT_SECONDS = (60, 300)

GAP_STATS = {
    "tdiff_min": GAP_GRAIN.agg("min(tdiff)"),
    "tdiff_mean": GAP_GRAIN.agg("max(mean)"),
    "tdiff_std": GAP_GRAIN.agg(
        "sqrt(try_divide(sum(uses * pow(tdiff - mean, 2)), sum(uses) - 1))"
    ),
    "tdiff_median": GAP_GRAIN.agg(GAP_GRAIN.quantile(0.5)),
    "tdiff_q10": GAP_GRAIN.agg(GAP_GRAIN.quantile(0.1)),
}

VELOCITY_ACCELERATION = {
    "mean_acceleration": ATTEMPT_GRAIN.agg("avg(acceleration)"),
    "max_acceleration": ATTEMPT_GRAIN.agg("max(acceleration)"),
}

RAPID_RETRIES = {
    **{
        f"rapid_fail_{limit}s": ATTEMPT_GRAIN.count(f"fail_gap < {limit}")
        for limit in RAPID_FAIL_SECONDS
    },
    **{
        f"rapid_init_{limit}s": ATTEMPT_GRAIN.count(f"init_gap < {limit}")
        for limit in RAPID_INIT_SECONDS
    },
    "rapid_fail_per_tx": ratio("rapid_fail_60s", "tx_count"),
}

STREAK_STATS = {
    "max_consec_fails": FAIL_STREAK_GRAIN.agg("max(uses)"),
    "num_fail_streaks": FAIL_STREAK_GRAIN.count(),
    "avg_fail_streak": FAIL_STREAK_GRAIN.agg("avg(uses)"),
    "fails_before_first_succ": FAIL_STREAK_GRAIN.agg("sum(before_success)"),
    "consec_fails_per_card": ratio("max_consec_fails", "u_cards"),
    "consec_fails_x_cards": product("max_consec_fails", "u_cards"),
}

CARD_SWITCHING = {
    "fail_switch_cnt": ATTEMPT_GRAIN.count("prev_status = 'fail' AND card_changed = 1"),
    "succ_switch_cnt": ATTEMPT_GRAIN.count(
        "prev_status = 'success' AND card_changed = 1"
    ),
    "fail_same_card_cnt": ATTEMPT_GRAIN.count(
        "prev_status = 'fail' AND card_changed = 0"
    ),
    "antifraud_then_switch": ATTEMPT_GRAIN.count(
        "prev_error = 'antifraud' AND card_changed = 1"
    ),
    "fraud_then_switch": ATTEMPT_GRAIN.count(
        "prev_error = 'fraud' AND card_changed = 1"
    ),
    "fail_switch_rate": ratio("fail_switch_cnt", "tx_count"),
    "fail_same_card_rate": ratio("fail_same_card_cnt", "tx_count"),
    "switch_vs_retry_ratio": ratio("fail_switch_cnt", "fail_same_card_cnt"),
    "fail_switch_x_cards": product("fail_switch_cnt", "u_cards"),
    "antifraud_x_switch": product("err_antifraud", "fail_switch_cnt"),
}

TYPE_TRANSITIONS = {
    "init_to_init_cnt": ATTEMPT_GRAIN.count(
        "transaction_type = 'card_init' AND prev_type = 'card_init'"
    ),
    "init_after_fail_cnt": ATTEMPT_GRAIN.count(
        "transaction_type = 'card_init' AND prev_status = 'fail'"
    ),
    "init_to_init_rate": ratio("init_to_init_cnt", "tx_count"),
    "init_after_fail_rate": ratio("init_after_fail_cnt", "tx_count"),
}

SESSION_STATS = {
    "num_sessions": SESSION_GRAIN.count(),
    "max_session_tx": SESSION_GRAIN.agg("max(uses)"),
    "max_session_cards": SESSION_GRAIN.agg("max(cards)"),
    "max_session_fails": SESSION_GRAIN.agg("max(fails)"),
    "max_session_fail_rate": SESSION_GRAIN.agg("max(fails / uses)"),
    "sessions_multi_cards": SESSION_GRAIN.count("cards > 1"),
    "sessions_multi_cards_pct": ratio("sessions_multi_cards", "num_sessions"),
    "session_cards_x_fails": product("max_session_cards", "max_session_fails"),
}

_FIRST_HALF_FAIL_RATE = "avg(is_fail) FILTER (WHERE in_first_half)"
_SECOND_HALF_FAIL_RATE = "avg(is_fail) FILTER (WHERE NOT in_first_half)"

BEHAVIOUR_SHIFT = {
    "fh_fail_rate": ATTEMPT_GRAIN.agg(_FIRST_HALF_FAIL_RATE),
    "sh_fail_rate": ATTEMPT_GRAIN.agg(_SECOND_HALF_FAIL_RATE),
    # Subtract before filling nulls, so that a user with a single attempt (no second half) gets no shift.
    "fail_rate_shift": ATTEMPT_GRAIN.agg(
        f"{_FIRST_HALF_FAIL_RATE} - {_SECOND_HALF_FAIL_RATE}"
    ),
    "fh_cards": CARD_GRAIN.count("used_early"),
    "sh_cards": CARD_GRAIN.count("used_late"),
    "fail_shift_x_cards": product("fail_rate_shift", "u_cards"),
}
