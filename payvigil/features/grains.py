"""The grains at which each user's attempts are aggregated."""

from __future__ import annotations

from payvigil.features.definitions import Distribution, Grain, Rollup, DistinctValues
from payvigil.functions.clock import MICROS_PER_HOUR

SPAN_IN_HOURS = f"(max(tx_micros) - min(tx_micros)) / {MICROS_PER_HOUR}"

_CARD_COUNT = {"cards": "count(DISTINCT card_mask_hash)"}
_FIRST_USE = {"first_micros": "min(tx_micros)"}

ATTEMPT_GRAIN = Grain()

DISTINCT_VALUE_GRAIN = DistinctValues(
    {
        "error": "nullif(error_group, '')",
        **{
            name: name
            for name in (
                "card_brand",
                "card_country",
                "currency",
                "payment_country",
                "transaction_type",
            )
        },
    }
)

CARD_GRAIN = Rollup(
    "card_mask_hash",
    {
        "succeeded": "bool_or(status = 'success')",
        "hit_fraud": "bool_or(error_group = 'fraud')",
        "hit_antifraud": "bool_or(error_group = 'antifraud')",
        "holders": "count(DISTINCT card_holder)",
        "lifespan_h": SPAN_IN_HOURS,
        "used_early": "bool_or(in_first_half)",
        "used_late": "bool_or(NOT in_first_half)",
        **_FIRST_USE,
    },
)
HOLDER_GRAIN = Rollup("card_holder", _CARD_COUNT | _FIRST_USE)
CARD_COUNTRY_GRAIN = Rollup(
    "card_country", {"first_use": "min(struct(isnull(tx_micros), tx_micros, tx_id))"}
)

DAY_GRAIN = Rollup("tx_date", _CARD_COUNT)
HOUR_GRAIN = Rollup("clock_hour", _CARD_COUNT)
SESSION_GRAIN = Rollup("session_id", _CARD_COUNT)
FAIL_STREAK_GRAIN = Rollup(
    "streak_id", {"before_success": "count_if(timestamp_tr < first_succ_time)"}
)

AMOUNT_GRAIN = Distribution("amount")
GAP_GRAIN = Distribution("tdiff")
