"""URL filtering with allow and block rules, falling back to logistic regression on hashed character n-grams.

The model is trained with Spark ML on a bounded labelled table. Its weights are then embedded in one expression, so
classifying URLs takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.functions.constants import literal_array
from payvigil.llm.columns import array_sum
from payvigil.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CONFIDENT_MARGIN = 10.0


class Rule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # Match the bucketing of `HashingTF`, which applies `hash` to each term.
        buckets = F.transform(
            _ngram_hashes(host, path),
            lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
        )
        weights = literal_array(self.weights, "double")
        margin = self.intercept + array_sum(
            F.transform(F.array_distinct(buckets), lambda bucket: weights[bucket])
        )
        return 1 / (1 + F.exp(-margin))


def host_and_path(url: Column) -> list[Column]:
    """Extract `host` (ASCII-lowercased) and `path` (no query or fragment). Both are empty if the URL has no `://`."""
    host, path = (
        F.regexp_extract(
            F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH, part
        )
        for part in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    num_features: int = 1 << 15,
    reg_param: float = 0.01,
) -> UrlModel:
    """Train on `url` and the boolean `blocked` label, using up to `max_examples` distinct rows sampled by hash.

    Class weights are balanced, and `reg_param` is the L2 regularization strength. Unlabelled rows are skipped. With
    only one class the model always predicts it, and with no examples it allows everything.
    """
    distinct = (
        labelled.select(*host_and_path(F.col("url")), F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    examples = materialize(
        distinct.orderBy(F.xxhash64("host", "path"), "blocked").limit(max_examples)
    )
    n_blocked, n_allowed = examples.agg(
        F.count_if("blocked"), F.count_if(~F.col("blocked"))
    ).first()
    if not (n_blocked and n_allowed):
        return UrlModel([0.0], _CONFIDENT_MARGIN if n_blocked else -_CONFIDENT_MARGIN)

    rows = examples.select(
        _ngram_hashes(F.col("host"), F.col("path")).alias("ngrams"),
        F.col("blocked").cast("double").alias("label"),
        F.when(F.col("blocked"), n_allowed / n_blocked).otherwise(1.0).alias("weight"),
    )
    features = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=num_features, binary=True
    ).transform(rows)
    model = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
    ).fit(features)
    return UrlModel(
        [round(float(weight), 6) for weight in model.coefficients.toArray()],
        model.intercept,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is null and the URL is
    blocked if its probability exceeds `threshold`. A null or malformed URL is treated as an empty host and path.
    Rows are classified independently, so duplicates are preserved. Other input columns are ignored.
    """
    host, path = F.col("host"), F.col("path")

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    best_match = F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
    parsed = pages.select("page_id", *host_and_path(F.col("url")))
    scored = parsed.withColumns(
        {
            "fitting": best_match,
            "block_probability": model.block_probability(host, path),
        }
    )
    predicted = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fitting.verdict", predicted).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        verdict,
        "block_probability",
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash each character n-gram, including boundary markers. Host and path n-grams use separate namespaces."""

    def hash_ngrams(namespace: str, part: Column) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
                for size in NGRAM_SIZES
            )
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(namespace), ngram))

    return F.concat(hash_ngrams("host", host), hash_ngrams("path", path))
