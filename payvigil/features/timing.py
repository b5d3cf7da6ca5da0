"""Payment timing and velocity features."""

from __future__ import annotations

from payvigil.features.definitions import product, ratio
from payvigil.features.grains import (
    ATTEMPT_GRAIN,
    CARD_GRAIN,
    HOUR_GRAIN,
    DAY_GRAIN,
    HOLDER_GRAIN,
    SPAN_IN_HOURS,
)
from payvigil.functions.clock import MICROS_PER_HOUR

# Upper bounds of the cumulative early windows, in hours since registration.
EARLY_WINDOW_HOURS = (1, 6, 24, 72, 168)
FIRST_DAY_HOURS = 24

ACCOUNT_AGE_STATS = {
    "first_tx_h": ATTEMPT_GRAIN.agg("min(h_since_reg)"),
    "last_tx_h": ATTEMPT_GRAIN.agg("max(h_since_reg)"),
    "h_reg_mean": ATTEMPT_GRAIN.agg("avg(h_since_reg)"),
    "h_reg_std": ATTEMPT_GRAIN.agg("stddev_samp(h_since_reg)"),
    "tx_span_h": ATTEMPT_GRAIN.agg(SPAN_IN_HOURS),
    "tx_per_hour": ratio("greatest(tx_count, 1)", "tx_span_h", floor=0.01),
}

TIME_OF_DAY_STATS = {
    "hour_mean": ATTEMPT_GRAIN.agg("avg(tx_hour)"),
    "hour_std": ATTEMPT_GRAIN.agg("stddev_samp(tx_hour)"),
    "night_cnt": ATTEMPT_GRAIN.agg("sum(is_night)"),
    "night_rate": ratio("night_cnt", "tx_count"),
}

DAILY_VELOCITY = {
    "active_days": DAY_GRAIN.count(),
    "max_daily_tx": DAY_GRAIN.agg("max(uses)"),
    "max_daily_cards": DAY_GRAIN.agg("max(cards)"),
    "max_daily_fails": DAY_GRAIN.agg("max(fails)"),
    "mean_daily_tx": DAY_GRAIN.agg("avg(uses)"),
    "mean_daily_cards": DAY_GRAIN.agg("avg(cards)"),
    "tx_per_day": ratio("greatest(tx_count, 1)", "active_days"),
    "cards_per_day": ratio("u_cards", "active_days"),
}

HOURLY_VELOCITY = {
    "max_hourly_tx": HOUR_GRAIN.agg("max(uses)"),
    "max_hourly_cards": HOUR_GRAIN.agg("max(cards)"),
    "max_hourly_fails": HOUR_GRAIN.agg("max(fails)"),
}


def _build_early_window_counts(hours: int) -> dict:
    """Build a window's count features. Cards and holders are counted by first use, so all windows share one rollup."""
    failed_in_window = f"h_since_reg <= {hours} AND status = 'fail'"
    first_used_in_window = (
        f"first_micros - unix_micros(timestamp_reg) <= {hours * MICROS_PER_HOUR}"
    )
    counts = {
        "count": ATTEMPT_GRAIN.count(f"h_since_reg <= {hours}"),
        "fails": ATTEMPT_GRAIN.count(failed_in_window),
        "cards": CARD_GRAIN.count(first_used_in_window),
        "holders": HOLDER_GRAIN.count(first_used_in_window),
    }
    if hours <= FIRST_DAY_HOURS:
        counts["init_fail"] = ATTEMPT_GRAIN.count(
            f"{failed_in_window} AND transaction_type = 'card_init'"
        )
    return {f"ew{hours}_{name}": feature for name, feature in counts.items()}


_EARLY_WINDOW_COUNTS = {
    name: feature
    for hours in EARLY_WINDOW_HOURS
    for name, feature in _build_early_window_counts(hours).items()
}
_EARLY_WINDOW_RATES = {
    "fail_rate": "fails",
    "cards_rate": "cards",
    "init_fail_rate": "init_fail",
}

EARLY_WINDOWS = {
    **_EARLY_WINDOW_COUNTS,
    "ew24_fails_x_cards": product("ew24_fails", "u_cards"),
    **{
        f"ew{hours}_{rate_name}": ratio(f"ew{hours}_{count_name}", f"ew{hours}_count")
        for hours in EARLY_WINDOW_HOURS
        for rate_name, count_name in _EARLY_WINDOW_RATES.items()
        if f"ew{hours}_{count_name}" in _EARLY_WINDOW_COUNTS
    },
}
