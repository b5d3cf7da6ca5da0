"""Frequency and target encodings for categorical columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.features.attempts import LABEL_COLUMNS, History
from payvigil.features.definitions import Grain
from payvigil.functions.text import email_domain
from payvigil.operators.categories import (
    join_category_values,
    encode_with_rates,
    out_of_fold_rates,
    smoothed_rate,
    stack_categories,
)
from payvigil.operators.folds import fraud_prior
from payvigil.sources.scratch import materialize

SMOOTHING = 50

ATTEMPT_FIELDS = ("card_country", "card_brand", "currency", "payment_country")
USER_FIELDS = ("reg_country", "traffic_type")

# Smoothing strength per user-level encoding. The country/traffic source cross is sparse, so it is smoothed more.
USER_ENCODINGS = {
    "reg_country_te": SMOOTHING,
    "traffic_type_te": SMOOTHING,
    "domain_te": SMOOTHING,
    "gender_traffic_te": SMOOTHING,
    "country_traffic_te": 100,
}
FREQUENCIES = ("country_freq", "domain_freq")


def with_frequencies(users: DataFrame) -> DataFrame:
    """Add frequency encodings: the number of users per country (0 if null) and per email domain within each split."""

    def key_by_split(column: Column) -> Column:
        return F.when(column.isNotNull(), F.struct("split", column.alias("text")))

    fields = {
        "country_freq": key_by_split(F.col("reg_country")),
        "domain_freq": key_by_split(
            F.coalesce(email_domain("email"), F.lit("unknown"))
        ),
    }
    counts_df = (
        stack_categories(users, fields)
        .groupBy("field", "category")
        .agg(F.count("*").alias("value"))
    )
    return join_category_values(users, fields, counts_df, spread_by=["id_user"]).fillna(
        0, list(fields)
    )


def with_user_encodings(users: DataFrame) -> DataFrame:
    """Add the out-of-fold target encodings in `USER_ENCODINGS`. `users` must have a `fold` column."""

    def fill_unknown(column: Column | str) -> Column:
        return F.coalesce(column, F.lit("unk"))

    def cross_with_traffic(column: Column) -> Column:
        return F.concat(column, F.lit("_"), fill_unknown("traffic_type"))

    fields = {
        "reg_country_te": F.col("reg_country"),
        "traffic_type_te": F.col("traffic_type"),
        "domain_te": fill_unknown(email_domain("email")),
        "gender_traffic_te": cross_with_traffic(F.col("gender")),
        "country_traffic_te": cross_with_traffic(fill_unknown("reg_country")),
    }
    prior = fraud_prior(users)
    rates_df = out_of_fold_rates(users, fields, USER_ENCODINGS, prior)
    return encode_with_rates(users, fields, rates_df, prior, spread_by=["id_user"])


def _attempt_encoding_columns() -> dict[str, Column]:
    return {f"{name}_risk": F.col(name) for name in ATTEMPT_FIELDS}


def compute_attempt_fraud_rates(usage_df: DataFrame, prior: float) -> DataFrame:
    """Compute out-of-fold fraud rates for `ATTEMPT_FIELDS`. Rates are weighted by attempt, while the prior is per user."""
    fields = _attempt_encoding_columns()
    return out_of_fold_rates(
        usage_df, fields, dict.fromkeys(fields, SMOOTHING), prior, weight="uses"
    )


class EncodedAttempts(Grain):
    """One row per user and combination of `ATTEMPT_FIELDS`, with `uses` and each field's out-of-fold fraud rate."""

    def rows(self, history: History, columns: frozenset[str]) -> DataFrame:
        usage_df = materialize(history.usage(ATTEMPT_FIELDS, LABEL_COLUMNS))
        population = history.population
        prior = population.prior if population else fraud_prior(history.users)
        rates_df = (
            population.statistics[self]
            if population
            else compute_attempt_fraud_rates(usage_df, prior)
        )
        return encode_with_rates(
            usage_df,
            _attempt_encoding_columns(),
            rates_df,
            prior,
            spread_by=["id_user", *ATTEMPT_FIELDS],
        )


ENCODED_ATTEMPT_GRAIN = EncodedAttempts()

ATTEMPT_ENCODINGS = {
    f"txte_{name}_{stat}": ENCODED_ATTEMPT_GRAIN.agg(sql)
    for name in ATTEMPT_FIELDS
    for stat, sql in {
        "mean": f"sum(uses * {name}_risk) / sum(uses)",
        "max": f"max({name}_risk)",
    }.items()
}


def category_risks(users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the prior and per-category raw and smoothed fraud rates over all labelled users, to encode new users."""
    is_labelled = F.col("is_fraud").isNotNull()
    usage_df = History(users, attempts).usage(ATTEMPT_FIELDS, ["is_fraud"])

    def unpivot_labelled(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return stack_categories(
            df.filter(is_labelled),
            {name: F.col(name) for name in columns},
            ["is_fraud", "uses"],
        )

    prior = fraud_prior(users)
    return (
        unpivot_labelled(usage_df, ATTEMPT_FIELDS)
        .unionByName(unpivot_labelled(users.withColumn("uses", F.lit(1)), USER_FIELDS))
        .groupBy("field", "category")
        .agg(
            F.sum("uses").alias("n_rows"),
            F.sum(F.col("uses") * F.col("is_fraud")).alias("n_fraud"),
        )
        .withColumns(
            {
                "fraud_rate": F.col("n_fraud") / F.col("n_rows"),
                "smoothed_rate": smoothed_rate(
                    F.col("n_fraud"), F.col("n_rows"), prior, SMOOTHING
                ),
                "prior": F.lit(prior),
            }
        )
    )
