"""Network features based on cards and holder names shared between users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.features.attempts import History
from payvigil.features.definitions import Grain, indicator, product
from payvigil.functions.logic import flag, share
from payvigil.operators.frames import to_aliased_columns
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize


@dataclass(eq=False)
class LinkGrain(Grain):
    """One row per user and distinct value of `key`, with the value's `reach` and `toxicity`.

    `reach` is the number of users with that value. `toxicity` is the leave-one-out fraud rate among those that are
    labelled. Both are computed from per-key counts, avoiding a pairwise self-join. A null key has null `reach`; its
    `toxicity` is null for a labelled user, and it counts as one non-fraud link for an unlabelled user.
    """

    key: str

    def count_users(self, links_df: DataFrame) -> DataFrame:
        """Count the total, labelled and fraudulent users per key. `links_df` must already be deduplicated."""
        count_exprs = {
            "users": "count(*)",
            "labelled": "count(is_fraud)",
            "frauds": "count_if(is_fraud = 1)",
        }
        return (
            links_df.filter(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(*to_aliased_columns(count_exprs))
        )

    def _links(self, history: History, columns: frozenset[str]) -> DataFrame:
        if history.population and history.population.links:
            return history.population.links[self]
        usage_df = history.usage(
            [self.key], ["is_fraud"] if "toxicity" in columns else []
        )
        label = (
            F.col("is_fraud")
            if "toxicity" in columns
            else F.lit(None).cast("int").alias("is_fraud")
        )
        return materialize(usage_df.select("id_user", self.key, label))

    def rows(self, history: History, columns: frozenset[str]) -> DataFrame:
        links_df = self._links(history, columns)
        counts_df = (
            history.population.statistics[self]
            if history.population
            else self.count_users(links_df)
        )
        # Most keys have a single user and need no counts. Filter them out to keep this side of the join small.
        shared_counts_df = counts_df.filter(F.col("users") > 1)
        has_key = F.col(self.key).isNotNull()
        label = F.col("is_fraud")
        leave_one_out_rate = share(
            F.col("frauds") - F.coalesce(label, F.lit(0)),
            F.col("labelled") - flag(label.isNotNull()),
        )
        return salted_join(
            links_df, shared_counts_df, [self.key], spread_by=["id_user"]
        ).select(
            "id_user",
            F.when(has_key, F.coalesce("users", F.lit(1))).alias("reach"),
            F.when(has_key | label.isNull(), leave_one_out_rate).alias("toxicity"),
        )


CARD_LINK_GRAIN = LinkGrain("card_mask_hash")
HOLDER_LINK_GRAIN = LinkGrain("card_holder")


def _build_toxicity_features(grain: LinkGrain, entity: str) -> dict:
    return {
        f"max_{entity}_toxicity": grain.agg("max(toxicity)"),
        f"mean_{entity}_toxicity": grain.agg("avg(toxicity)"),
        f"sum_{entity}_toxicity": grain.agg("sum(toxicity)"),
        f"has_toxic_{entity}": indicator(f"max_{entity}_toxicity > 0"),
    }


CARD_SHARING = {
    "max_card_n_users": CARD_LINK_GRAIN.agg("max(reach)"),
    "mean_card_n_users": CARD_LINK_GRAIN.agg("avg(reach)"),
    "cards_shared_2plus": CARD_LINK_GRAIN.count("reach >= 2"),
    "cards_shared_3plus": CARD_LINK_GRAIN.count("reach >= 3"),
    "pct_shared_cards": CARD_LINK_GRAIN.agg("avg(int(reach >= 2))"),
}

HOLDER_SHARING = {
    "max_holder_n_users": HOLDER_LINK_GRAIN.agg("max(reach)"),
    "mean_holder_n_users": HOLDER_LINK_GRAIN.agg("avg(reach)"),
}

CARD_TOXICITY = _build_toxicity_features(CARD_LINK_GRAIN, "card")
HOLDER_TOXICITY = _build_toxicity_features(HOLDER_LINK_GRAIN, "holder")

NETWORK_INTERACTIONS = {
    "card_toxicity_x_cards": product("max_card_toxicity", "u_cards"),
    "card_toxicity_x_fail_rate": product("max_card_toxicity", "fail_rate"),
    "shared_cards_x_fail_switch": product("cards_shared_2plus", "fail_switch_cnt"),
    "antifraud_x_country_mm": product("err_antifraud", "mm_card_reg_cnt"),
}
