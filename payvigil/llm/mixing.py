"""Mix sources to target weights using hash-based sampling.

Every document has a deterministic sampling hash, stored in the `draw` column. A source's target is met by a number of
full passes over it, plus the documents whose hash is below a threshold. The threshold is found from a histogram of
word counts bucketed by the leading hash bits. Only the bucket containing the target is refined by the next bits, until
one document remains. Documents are never sorted or shuffled, and since a larger budget only raises thresholds, each
mix is a subset of any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.llm.columns import WORD_PATTERN, doc_id, sanitized_text
from payvigil.operators.ordered import number_rows
from payvigil.operators.skew import salted_join
from payvigil.sources.scratch import materialize

_SAMPLING_HASH_BITS = 60


class MixPlan(NamedTuple):
    """Document sizes and sampling hashes, plus the `passes` and `threshold` for each source and budget."""

    sizes: DataFrame
    cutoffs: DataFrame
    budgets: Sequence[float]
    seed: int

    def report(self, budget: float | None = None) -> DataFrame:
        """Report how the mix samples each row.

        Returns `doc_id`, `size`, `source_size`, `target` (per source), `taken` (words sampled), `copies` and `source`.
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        copies_df = self._with_copies(self.sizes, budget)
        return copies_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def sample(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return each row of `docs` as many times as the mix samples it, preserving all columns."""
        hashed_df = docs.select(
            F.struct("*").alias("row"), _source_join_key(), _sampling_hash(self.seed)
        )
        copies_df = self._with_copies(hashed_df, budget)
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, hashed_df: DataFrame, budget: float | None) -> DataFrame:
        """Add the `target` and `copies` columns for one of the planned budgets (default: the largest)."""
        budget_idx = self.budgets.index(max(self.budgets) if budget is None else budget)
        joined_df = salted_join(
            hashed_df, self.cutoffs, ["key"], spread_by=["draw"], how="inner"
        )
        cutoff = F.col("cutoffs")[budget_idx]
        copies = cutoff["passes"] + (F.col("draw") < cutoff["threshold"]).cast("long")
        return joined_df.withColumns({"target": cutoff["target"], "copies": copies})


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 1,
    bucket_bits: int = 12,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix of `docs` for each of `budgets`, given as multiples of the corpus word count.

    `weights` has one row per `source` with its `weight`. Each budget is allocated by weight, capped at `max_repeats`
    times each source's size, with any excess redistributed to the other sources. Documents are never split, so a
    source misses its target by at most half a document. Each refinement uses `bucket_bits` more bits of the hash.

    Null is treated as a regular source. Sources with no positive weight or no words are not sampled. A null text has
    size 0. Duplicate rows have the same hash, so they are included or excluded together. Results are deterministic.
    """
    word_count = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        docs.select(
            doc_id(),
            F.col("source").cast("string"),
            _source_join_key(),
            _sampling_hash(seed),
            word_count,
        )
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    cap = (F.col("source_size") * max_repeats).alias("cap")
    sources = materialize(
        totals.select(
            "key", "source_size", cap, F.greatest("weight", F.lit(0.0)).alias("weight")
        )
    )

    allocation_rates = F.lit([_words_per_weight(sources, budget) for budget in budgets])
    targets = (
        sources.select("*", F.posexplode(allocation_rates).alias("budget", "level"))
        .withColumn(
            "target",
            F.least(F.col("level") * F.col("weight"), F.col("cap").cast("double")),
        )
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("passes", F.expr("wanted div greatest(source_size, 1)"))
        .withColumn("missing", F.col("wanted") - F.col("passes") * F.col("source_size"))
    )
    thresholds = _compute_sampling_thresholds(
        sizes, targets.select("key", "budget", "missing"), bucket_bits
    )
    cutoff = F.struct(
        "budget",
        "target",
        "passes",
        F.coalesce("threshold", F.lit(0)).alias("threshold"),
    )
    by_source = targets.join(thresholds, ["key", "budget"], "left").groupBy(
        "key", "source_size"
    )
    cutoffs = materialize(
        by_source.agg(F.sort_array(F.collect_list(cutoff)).alias("cutoffs"))
    )
    return MixPlan(sizes, cutoffs, list(budgets), seed)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weight_cycle` round-robin to the sorted sources, nulls last."""
    sources = materialize(docs.select(F.col("source").cast("string")).distinct())
    numbered_df = number_rows(
        sources, [F.isnull("source"), F.coalesce("source", F.lit(""))], "turn"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("turn") - 1) % len(weight_cycle)
    ]
    return numbered_df.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Return a null-safe join key for the `source` column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), sanitized_text()), 64 - _SAMPLING_HASH_BITS
    ).alias("draw")


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight after redistributing the excess from capped sources."""
    rate = 0.0
    while True:
        has_weight = F.col("weight") > 0
        is_capped = F.col("cap") <= rate * F.col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(has_weight & is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """For each source and budget, find the hash threshold whose sampled word count is closest to `missing`."""
    boundaries = targets.withColumn("bucket", F.lit(0))
    candidates_df = sizes.withColumn("bucket", F.lit(0))
    shift_bits = _SAMPLING_HASH_BITS
    while True:
        shift_bits = max(shift_bits - bucket_bits, 0)
        histogram = candidates_df.groupBy(
            "key", "bucket", F.shiftright("draw", shift_bits).alias("finer")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("key", "bucket").orderBy("finer")
        ) - F.col("words")
        boundaries = materialize(
            histogram.withColumn("before", preceding_words)
            .join(
                boundaries.select("key", "bucket", "budget", "missing"),
                ["key", "bucket"],
            )
            .filter("before <= missing AND missing < before + words")
            .selectExpr(
                "key",
                "budget",
                "finer AS bucket",
                "missing - before AS missing",
                "words",
                "lowest",
                "highest",
            )
        )
        if boundaries.filter("lowest < highest").isEmpty():
            return boundaries.selectExpr(
                "key", "budget", "lowest + if(2 * missing > words, 1, 0) AS threshold"
            )
        bucketed_df = sizes.withColumn("bucket", F.shiftright("draw", shift_bits))
        candidates_df = salted_join(
            bucketed_df,
            boundaries,
            ["key", "bucket"],
            spread_by=["draw"],
            how="left_semi",
        )
