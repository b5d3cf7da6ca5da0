"""Per-user features for payment amounts, methods and outcomes."""

from __future__ import annotations

from payvigil.features.definitions import derived_from_sql, indicator, product, ratio
from payvigil.features.grains import (
    AMOUNT_GRAIN,
    ATTEMPT_GRAIN,
    CARD_COUNTRY_GRAIN,
    CARD_GRAIN,
    HOLDER_GRAIN,
    DISTINCT_VALUE_GRAIN,
)

# Values of transaction_type, error_group and card_type that each get a count feature.
PAYMENT_TYPES = ("card_init", "card_recurring", "google-pay", "apple-pay", "resign")
ERROR_GROUPS = (
    "fraud",
    "antifraud",
    "3ds error",
    "insufficient funds error",
    "do not honor",
    "card problem",
    "cvv error",
    "issuer decline",
    "invalid data",
    "expired error",
)
FUNDING_TYPES = ("DEBIT", "CREDIT", "PREPAID")

MISMATCH_COLUMNS = ("mm_card_pay", "mm_card_reg", "mm_pay_reg", "mm_total")

SMALL_AMOUNT = 5
TINY_AMOUNT = 1
LOW_ACTIVITY_THRESHOLD = 5


def _build_count_features(prefix: str, column: str, values: tuple[str, ...]) -> dict:
    suffixes = (value.lower().replace("-", "_").replace(" ", "_") for value in values)
    return {
        f"{prefix}_{suffix}": ATTEMPT_GRAIN.count(f"{column} = '{value}'")
        for suffix, value in zip(suffixes, values)
    }


STATUS_COUNTS = {
    "tx_count": ATTEMPT_GRAIN.count(),
    "tx_success": ATTEMPT_GRAIN.count("status = 'success'"),
    "tx_fail": ATTEMPT_GRAIN.count("status = 'fail'"),
    "fail_rate": ratio("tx_fail", "tx_count"),
    "success_rate": ratio("tx_success", "tx_count"),
    "fail_to_succ": ratio("tx_fail", "tx_success"),
    "cards_per_tx": ratio("u_cards", "tx_count"),
    "fail_per_card": ratio("tx_fail", "u_cards"),
    "fail_x_cards": product("tx_fail", "u_cards"),
    "has_tx": indicator("tx_count > 0"),
    "has_success": indicator("tx_success > 0"),
}

TYPE_COUNTS = {
    **_build_count_features("tt", "transaction_type", PAYMENT_TYPES),
    "init_fail": ATTEMPT_GRAIN.count(
        "transaction_type = 'card_init' AND status = 'fail'"
    ),
    "init_succ": ATTEMPT_GRAIN.count(
        "transaction_type = 'card_init' AND status = 'success'"
    ),
    "recur_fail": ATTEMPT_GRAIN.count(
        "transaction_type = 'card_recurring' AND status = 'fail'"
    ),
    "recur_succ": ATTEMPT_GRAIN.count(
        "transaction_type = 'card_recurring' AND status = 'success'"
    ),
    "init_rate": ratio("tt_card_init", "tx_count"),
    "recur_rate": ratio("tt_card_recurring", "tx_count"),
    "init_fail_rate": ratio("init_fail", "tt_card_init"),
    "init_succ_rate": ratio("init_succ", "tt_card_init"),
    "init_fail_per_card": ratio("init_fail", "u_cards"),
    "init_fail_x_holders": product("init_fail", "u_holders"),
    "has_recurring": indicator("tt_card_recurring > 0"),
}

AMOUNT_STATS = {
    "amt_mean": ATTEMPT_GRAIN.agg("avg(amount)"),
    "amt_max": ATTEMPT_GRAIN.agg("max(amount)"),
    "amt_min": ATTEMPT_GRAIN.agg("min(amount)"),
    "amt_sum": ATTEMPT_GRAIN.agg("sum(amount)"),
    "amt_range": derived_from_sql("amt_max - amt_min"),
    "amt_std": ATTEMPT_GRAIN.agg("stddev_samp(amount)"),
    "amt_median": AMOUNT_GRAIN.agg(AMOUNT_GRAIN.quantile(0.5)),
    "amt_iqr": AMOUNT_GRAIN.agg(
        f"{AMOUNT_GRAIN.quantile(0.75)} - {AMOUNT_GRAIN.quantile(0.25)}"
    ),
    # Spark computes population skewness; the factor corrects for small-sample bias.
    "amt_skew": ATTEMPT_GRAIN.agg(
        "CASE WHEN count(amount) > 2 AND min(amount) < max(amount) "
        "THEN skewness(amount) * sqrt(count(amount) * (count(amount) - 1D)) / (count(amount) - 2) END"
    ),
    "unique_amounts": AMOUNT_GRAIN.count(),
    "succ_amt_sum": ATTEMPT_GRAIN.agg("sum(amount) FILTER (WHERE status = 'success')"),
    "succ_amt_mean": ATTEMPT_GRAIN.agg("avg(amount) FILTER (WHERE status = 'success')"),
    "fail_amt_sum": ATTEMPT_GRAIN.agg("sum(amount) FILTER (WHERE status = 'fail')"),
    "fail_amt_mean": ATTEMPT_GRAIN.agg("avg(amount) FILTER (WHERE status = 'fail')"),
    "amt_cv": ratio("amt_std", "amt_mean", floor=0.01),
    "amt_per_card": ratio("amt_sum", "u_cards"),
}

AMOUNT_PATTERNS = {
    "max_same_amt": AMOUNT_GRAIN.agg("max(uses)"),
    "max_same_amt_fails": AMOUNT_GRAIN.agg("max(fails)"),
    "small_amt_ratio": ATTEMPT_GRAIN.agg(
        f"count_if(amount < {SMALL_AMOUNT}) / count(*)"
    ),
    "tiny_amt_ratio": ATTEMPT_GRAIN.agg(f"count_if(amount < {TINY_AMOUNT}) / count(*)"),
}

ERROR_PROFILE = {
    "err_count": ATTEMPT_GRAIN.count("error_group != ''"),
    "err_unique": DISTINCT_VALUE_GRAIN.distinct("error"),
    **_build_count_features("err", "error_group", ERROR_GROUPS),
    "fraud_err_cards": CARD_GRAIN.count("hit_fraud"),
    "antifraud_err_cards": CARD_GRAIN.count("hit_antifraud"),
    "err_rate": ratio("err_count", "tx_count"),
    "fraud_err_rate": ratio("err_fraud", "tx_count"),
    "antifraud_err_rate": ratio("err_antifraud", "tx_count"),
    "err_diversity": ratio("err_unique", "err_count"),
    "err_per_card": ratio("err_count", "u_cards"),
    "err_x_cards": product("err_count", "u_cards"),
    "antifraud_x_cards": product("err_antifraud", "u_cards"),
    "has_fraud_err": indicator("err_fraud > 0"),
    "has_antifraud_err": indicator("err_antifraud > 0"),
}

DIVERSITY_COUNTS = {
    "u_cards": CARD_GRAIN.count(),
    "u_brands": DISTINCT_VALUE_GRAIN.distinct("card_brand"),
    "u_card_ctry": DISTINCT_VALUE_GRAIN.distinct("card_country"),
    "u_curr": DISTINCT_VALUE_GRAIN.distinct("currency"),
    "u_pay_ctry": DISTINCT_VALUE_GRAIN.distinct("payment_country"),
    "u_holders": HOLDER_GRAIN.count(),
    "u_tx_types": DISTINCT_VALUE_GRAIN.distinct("transaction_type"),
    **_build_count_features("ct", "card_type", FUNDING_TYPES),
    "pct_credit": ratio("ct_credit", "tx_count"),
    "pct_prepaid": ratio("ct_prepaid", "tx_count"),
    "holders_per_card": ratio("u_holders", "u_cards"),
}

COUNTRY_MISMATCH_STATS = {
    **{f"{name}_cnt": ATTEMPT_GRAIN.agg(f"sum({name})") for name in MISMATCH_COLUMNS},
    **{f"{name}_rate": ratio(f"{name}_cnt", "tx_count") for name in MISMATCH_COLUMNS},
    "fail_x_mm": product("tx_fail", "mm_total_cnt"),
}

SUCCESS_PROFILE = {
    "succ_on_init": derived_from_sql("init_succ"),
    "succ_cards": CARD_GRAIN.count("succeeded"),
    "succ_on_init_rate": ratio("init_succ", "tx_success"),
    "succ_cards_pct": ratio("succ_cards", "u_cards"),
    "succ_mm_rate": ATTEMPT_GRAIN.agg(
        "avg(mm_total) FILTER (WHERE status = 'success')"
    ),
}

FIRST_CARD_COUNTRY = {
    "first_card_country": CARD_COUNTRY_GRAIN.agg(
        "min_by(card_country, first_use)", default="NULL"
    )
}

LOW_ACTIVITY_FLAGS = {
    "single_card_country_mm": indicator(
        "u_cards = 1 AND (first_card_country = reg_country) IS NOT TRUE"
    ),
    "single_card_antifraud": indicator("u_cards = 1 AND err_antifraud > 0"),
    "single_card_fraud_err": indicator("u_cards = 1 AND err_fraud > 0"),
    "init_only_user": indicator("tx_count > 0 AND tt_card_init = tx_count"),
    "low_tx_fail_init": indicator(
        f"tx_count <= {LOW_ACTIVITY_THRESHOLD} AND init_fail > 0"
    ),
}
