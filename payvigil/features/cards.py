"""Per-user card and cardholder name features."""

from __future__ import annotations

from payvigil.features.definitions import DerivedFeature, product, ratio
from payvigil.features.grains import ATTEMPT_GRAIN, CARD_GRAIN, HOLDER_GRAIN
from payvigil.functions.logic import flag
from payvigil.functions.text import email_resembles_name

CARD_OUTCOMES = {
    "mean_fail_rate_per_card": CARD_GRAIN.agg("avg(fails / uses)"),
    "max_fail_rate_per_card": CARD_GRAIN.agg("max(fails / uses)"),
    "cards_all_failed": CARD_GRAIN.count("fails = uses"),
    "cards_any_success": CARD_GRAIN.count("fails < uses"),
    "cards_used_once": CARD_GRAIN.count("uses = 1"),
    "cards_all_failed_pct": ratio("cards_all_failed", "u_cards"),
    "cards_once_pct": ratio("cards_used_once", "u_cards"),
    "max_card_uses": CARD_GRAIN.agg("max(uses)"),
    "mean_card_uses": CARD_GRAIN.agg("avg(uses)"),
    "mean_card_lifespan_h": CARD_GRAIN.agg("avg(lifespan_h)"),
}

HOLDER_CARD_DYNAMICS = {
    "max_cards_per_holder": HOLDER_GRAIN.agg("max(cards)"),
    "mean_cards_per_holder": HOLDER_GRAIN.agg("avg(cards)"),
    "max_holder_fail_rate": HOLDER_GRAIN.agg("max(fails / uses)"),
    "mean_holder_fail_rate": HOLDER_GRAIN.agg("avg(fails / uses)"),
    "holders_multi_cards": HOLDER_GRAIN.count("cards > 1"),
    "cards_multi_holders": CARD_GRAIN.count("holders > 1"),
    "cards_multi_holders_pct": ratio("cards_multi_holders", "u_cards"),
    "holders_multi_x_cards": product("holders_multi_cards", "u_cards"),
}

HOLDER_NAME_STATS = {
    "holder_len_mean": ATTEMPT_GRAIN.agg("avg(holder_len)"),
    "holder_len_std": ATTEMPT_GRAIN.agg("stddev_samp(holder_len)"),
    "holder_words_mean": ATTEMPT_GRAIN.agg("avg(holder_words)"),
}

# The most frequent holder name, with ties broken by ascending code point order.
DOMINANT_HOLDER = {
    "dominant_holder": HOLDER_GRAIN.agg(
        "min(struct(-uses, card_holder)).card_holder", default="''"
    )
}

EMAIL_HOLDER_MATCH = {
    "email_holder_match": DerivedFeature(
        lambda: flag(email_resembles_name("email", "dominant_holder")),
        frozenset({"email", "dominant_holder"}),
    ),
}
