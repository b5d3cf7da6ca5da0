"""Quality filtering based on the distance between a document's character and word distributions and a language's.

Each document gets two histograms: one over character classes and one over each language's common words. A language's
reference profile is the mean histogram of its documents. A document is kept if both histograms are within a
Jensen-Shannon distance threshold of the same reference. Everything is a DataFrame expression, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.functions.constants import literal_array
from payvigil.llm.columns import (
    WORD_PATTERN,
    bind,
    doc_id,
    array_sum,
    sanitized_text,
    words,
)
from payvigil.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"

# The character classes are these four, plus lowercase or caseless letters, word separators, and everything else.
_RARE_CHAR_CLASSES = (SYMBOLS, r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[\p{P}&&[^#*%&]]")
_N_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3
_LETTERS_AND_WHITESPACE = r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

_REPEAT_WINDOW = 3
_POSITION_BITS = 31
_MILLION = 1_000_000
_REFERENCE_SCHEMA = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"


class QualityRules(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    The base rules reject documents with fewer than `min_words` words (including null and empty ones) or with more than
    `max_repeat_percent` of their words in repeated trigrams. The rest must be within `max_class_distance` and
    `max_word_distance`, relaxed by `noise_allowance` times the divergence expected from sampling noise at that length.

    A reference profile uses the `common_words` words with the highest document frequency in its language. It requires
    `min_reference_docs` documents that pass the base rules; with no references, only the base rules apply. Rows without
    a `lang` form a reference only if no language has one. More than `max_languages` languages raises an error.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.14
    max_word_distance: float = 0.28
    noise_allowance: float = 2.0
    common_words: int = 16
    min_reference_docs: int = 5
    max_languages: int = 200

    def judge(self, docs: DataFrame, trusted: DataFrame | None = None) -> DataFrame:
        """Return each row's `doc_id`, base counts, `base_failed`, `kept`, nearest reference and both distances to it.

        References are built from the `text` and `lang` of the rows in `trusted` (default: `docs`) that pass the base
        rules and have a character distribution close to their language's median. Each document is compared against
        every reference, regardless of its own label.
        """
        top_words = self._common_words(docs if trusted is None else trusted)
        profiles = materialize(self._profiles(docs, top_words))
        examples = (
            profiles
            if trusted is None
            else materialize(self._profiles(trusted, top_words))
        )
        references = self._references(
            self._typical(examples.filter("n_words > 0 AND NOT base_failed")), top_words
        )
        return self._compare(profiles, references).select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            F.col("nearest.lang").alias("reference"),
            "nearest.class_distance",
            "nearest.word_distance",
        )

    def _common_words(self, docs: DataFrame) -> dict[str | None, list[str]]:
        terms = docs.select(
            _language_column(docs),
            F.explode(F.array_distinct(words(sanitized_text()))).alias("word"),
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "word")
        )
        top = (
            terms.groupBy("lang", "word")
            .count()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= self.common_words)
        )
        rows = (
            top.groupBy("lang")
            .agg(F.sort_array(F.collect_list("word")))
            .limit(self.max_languages + 1)
            .collect()
        )
        if len(rows) > self.max_languages:
            raise ValueError(
                f"The labels name more than {self.max_languages} languages."
            )
        return dict(rows)

    def _profiles(
        self, docs: DataFrame, top_words: dict[str | None, list[str]]
    ) -> DataFrame:
        """Compute per-document features: base counts, `class_shares` and common word counts (`uses`)."""
        vocabulary = sorted(
            {word for lang_words in top_words.values() for word in lang_words}
        )

        # Lambdas read an array much faster in the expression that creates it than after it is serialized into a row.
        def compute_word_stats(all_words: Column) -> Column:
            n_repeated = bind(
                _sorted_ngram_keys(all_words),
                lambda keys: _count_repeated_words(all_words, keys),
            )
            return F.struct(
                F.size(all_words).cast("long").alias("n_words"),
                n_repeated.cast("long").alias("n_repeat_words"),
                _value_counts(
                    F.filter(all_words, lambda word: word.isin(vocabulary))
                ).alias("uses"),
            )

        def count_chars(pattern: str) -> Column:
            return (
                F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))
            ).cast("long")

        text = F.col("text")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        doc_stats = (
            docs.select(
                doc_id(), _language_column(docs), sanitized_text().alias("text")
            )
            .withColumn("rest", F.regexp_replace(text, "[a-z ]+", ""))
            .select(
                "doc_id",
                "lang",
                bind(words(text), compute_word_stats).alias("by_word"),
                bind(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
                .cast("long")
                .alias("n_dup_lines"),
                (F.length(text) - n_spaces - count_chars(r"[\x09-\x0D]")).alias(
                    "word_chars"
                ),
                (F.length("rest") - count_chars(_LETTERS_AND_WHITESPACE)).alias(
                    "n_rarer"
                ),
                F.array(*map(count_chars, _RARE_CHAR_CLASSES)).alias("rarer"),
            )
            .select("*", "by_word.*")
        )
        n_words = F.col("n_words")
        n_rare = F.col("n_rarer")
        rare_counts = F.col("rarer")
        other_counts = F.array(
            F.col("word_chars") - n_rare,
            n_words,
            n_rare - array_sum(rare_counts).cast("long"),
        )
        repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        shares = F.transform(
            F.concat(rare_counts, other_counts),
            lambda n: F.try_divide(n, F.col("word_chars") + n_words),
        )
        return doc_stats.withColumns(
            {
                "n_symbols": rare_counts[0],
                "class_shares": shares,
                "base_failed": (n_words < self.min_words) | repetitive,
            }
        ).drop("by_word", "rarer", "n_rarer")

    def _typical(self, profiles: DataFrame) -> DataFrame:
        """Keep documents whose character distribution is near their language's median, which is robust to outliers."""
        n_chars = F.col("word_chars") + F.col("n_words")
        per_mille = (
            F.ceil(1000 * F.col("class_shares")[index])
            for index in range(_N_CHAR_CLASSES)
        )
        medians = (
            profiles.groupBy("lang").agg(F.array(*map(F.median, per_mille))).collect()
        )
        cases = (
            F.when(F.col("lang").eqNullSafe(lang), F.lit(_normalize_counts(values)))
            for lang, values in medians
        )
        median = F.coalesce(*cases, F.col("class_shares"))
        threshold = self._limit(self.max_class_distance, _N_CHAR_CLASSES - 1, n_chars)
        return profiles.filter(
            jensen_shannon(F.col("class_shares"), median) <= threshold
        )

    def _references(
        self, profiles: DataFrame, top_words: dict[str | None, list[str]]
    ) -> list[dict]:
        """Compute the mean distributions per language. Shares are summed as integer millionths for determinism.

        Bin keys are either words or labels containing a space, so the two cannot collide.
        """
        class_bins = [f"class {index}" for index in range(_N_CHAR_CLASSES)]
        bins = F.map_concat(
            F.map_from_arrays(F.lit(class_bins), "class_shares"),
            F.create_map(F.lit("all words"), F.lit(1.0)),
            F.transform_values("uses", lambda _, count: count / F.col("n_words")),
        )
        by_bin = profiles.select("lang", F.explode(bins)).groupBy("lang", "key")
        totals: dict[str | None, Counter[str]] = defaultdict(Counter)
        for lang, name, count in by_bin.agg(
            F.sum(F.floor(F.col("value") * _MILLION))
        ).collect():
            totals[lang][name] = count

        def build_reference(lang: str | None) -> dict:
            counts = totals[lang]
            word_counts = [counts[word] for word in top_words[lang]]
            return {
                "lang": lang,
                "class_shares": _normalize_counts(
                    [counts[name] for name in class_bins]
                ),
                "words": top_words[lang],
                "word_shares": _normalize_counts(
                    [*word_counts, counts["all words"] - sum(word_counts)]
                ),
            }

        eligible = [
            lang
            for lang, counts in totals.items()
            if counts["all words"] >= self.min_reference_docs * _MILLION
        ]
        return [
            build_reference(lang)
            for lang in eligible
            if lang is not None or eligible == [None]
        ]

    def _compare(self, profiles: DataFrame, references: list[dict]) -> DataFrame:
        """Add `nearest` (the reference with the lowest worst-case distance-to-threshold ratio) and the `kept` flag."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars") + F.col("n_words")
        thresholds = {
            "word_distance": self._limit(
                self.max_word_distance, self.common_words, n_words
            ),
            "class_distance": self._limit(
                self.max_class_distance, _N_CHAR_CLASSES - 1, n_chars
            ),
        }

        def compute_distances(reference: Column) -> Column:
            freqs = F.transform(
                reference["words"],
                lambda word: F.coalesce(F.col("uses")[word] / n_words, F.lit(0.0)),
            )
            word_shares = bind(
                freqs,
                lambda arr: F.array_append(
                    arr, F.greatest(1 - array_sum(arr), F.lit(0.0))
                ),
            )
            return F.struct(
                reference["lang"].alias("lang"),
                jensen_shannon(F.col("class_shares"), reference["class_shares"]).alias(
                    "class_distance"
                ),
                jensen_shannon(word_shares, reference["word_shares"]).alias(
                    "word_distance"
                ),
            )

        def add_threshold_ratio(candidate: Column) -> Column:
            max_ratio = F.greatest(
                *(candidate[name] / threshold for name, threshold in thresholds.items())
            )
            return F.struct(
                max_ratio.alias("strain"),
                *(candidate[name].alias(name) for name in (*thresholds, "lang")),
            )

        candidates = F.transform(
            literal_array(references, _REFERENCE_SCHEMA), compute_distances
        )
        nearest = F.when(
            n_words > 0, F.array_min(F.transform(candidates, add_threshold_ratio))
        )
        within_thresholds = F.coalesce(F.col("nearest.strain") <= 1, F.lit(True))
        return profiles.withColumn("nearest", nearest).withColumn(
            "kept", ~F.col("base_failed") & within_thresholds
        )

    def _limit(
        self, distance: float, degrees_of_freedom: Column | int, sample_size: Column
    ) -> Column:
        """Adjust a distance threshold for sampling noise.

        A sample drawn from the reference diverges from it by about degrees_of_freedom / (8 * sample_size * ln 2) bits.
        """
        return F.sqrt(
            distance**2
            + self.noise_allowance
            * degrees_of_freedom
            / (8 * math.log(2) * sample_size)
        )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two probability arrays that each sum to 1."""

    def divergence_nats(p: Column, q: Column) -> Column:
        left_term, right_term = (
            F.when(x > 0, x * F.log(2.0 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return left_term + right_term

    return F.sqrt(
        F.greatest(
            array_sum(F.zip_with(left, right, divergence_nats)) / math.log(4),
            F.lit(0.0),
        )
    )


def _normalize_counts(counts: Sequence[float]) -> list[float]:
    return [count / sum(counts) for count in counts]


def _language_column(docs: DataFrame) -> Column:
    return (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def _ngram_at(all_words: Column, pos: Column) -> list[Column]:
    return [
        all_words[pos],
        *(all_words[pos + offset] for offset in range(1, _REPEAT_WINDOW)),
    ]


def _sorted_ngram_keys(all_words: Column) -> Column:
    """Return sorted integer keys, one per word trigram, with the hash in the high bits and position in the low bits."""

    def pack_key(first_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(first_word, *_ngram_at(all_words, pos)[1:]), _POSITION_BITS
        ).bitwiseOR(pos)

    first_words = F.slice(
        all_words, 1, F.greatest(F.size(all_words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.sort_array(F.transform(first_words, pack_key))


def _count_repeated_words(all_words: Column, keys: Column) -> Column:
    """Count the words covered by repeated n-grams. Hash matches are verified by content to rule out collisions."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        differences = (key.bitwiseXOR(F.get(keys, index + step)) for step in (-1, 1))
        return (
            F.least(
                *(F.shiftrightunsigned(bits, _POSITION_BITS) for bits in differences)
            )
            == 0
        )

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_ngram_at(all_words, pos)).alias("words"), pos.alias("at")
        )

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.filter(sorted_ngrams, is_duplicate)["at"]

    starts = bind(
        F.sort_array(F.transform(F.filter(keys, has_duplicate_hash), resolve_ngram)),
        find_duplicate_positions,
    )
    covered = F.transform(
        starts, lambda pos: F.array(*(pos + offset for offset in range(_REPEAT_WINDOW)))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct value in an array to its number of occurrences."""

    def run_length_encode(ordered: Column) -> Column:
        def build_count_map(ends: Column) -> Column:
            def build_entry(end: Column, index: Column) -> Column:
                return F.struct(
                    ordered[end - 1],
                    (end - F.coalesce(F.get(ends, index - 1), F.lit(0))).cast("long"),
                )

            return F.map_from_entries(F.transform(ends, build_entry))

        ends = F.transform(
            ordered,
            lambda value, pos: F.when(
                ~value.eqNullSafe(F.get(ordered, pos + 1)), pos + 1
            ),
        )
        return bind(F.array_compact(ends), build_count_map)

    return bind(F.sort_array(values), run_length_encode)
