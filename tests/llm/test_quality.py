from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from payvigil.llm.quality import QualityRules, jensen_shannon
from payvigil.llm.queries import quality_verdicts
from tests.llm.corpus import (
    COMMON_WORDS,
    assert_native,
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_multiset,
    extract_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def clean_rows() -> list[tuple]:
    rng = Random(10)
    languages = enumerate(["aa", "bb"] * 20)
    return [
        (doc_id, generate_text(rng, rng.randint(50, 400), lang), lang)
        for doc_id, lang in languages
    ]


def corrupted_rows() -> list[tuple]:
    """Return documents deliberately corrupted in ways the base rules do not detect."""
    words = generate_text(Random(11), 300).split()
    corrupted_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if word not in COMMON_WORDS["aa"]),
        " ".join(f"{word} {i * 7919}" for i, word in enumerate(words)),
    ]
    return [(100 + i, text, "aa") for i, text in enumerate(corrupted_texts)]


def test_base_counts_match_brute_force(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "x y\n\n \n \nx y\nx y \nx y\r\nx y",
        "a a a a",
        "a b c a b c",
        "<#> $*%&| ^!",
        " ".join(unique_words[:49]),
    ]
    texts += [
        " ".join(unique_words),
        " ".join(["z"] * 25 + unique_words[:25]),
        " ".join(["z"] * 26 + unique_words[:24]),
    ]
    rows = [*clean_rows(), *corrupted_rows(), *enumerate(texts, 200), *edge_case_rows()]
    result_df = QualityRules().judge(make_documents_df(spark, rows))
    assert to_multiset(result_df.select(BASE_COLUMNS)) == to_multiset(
        expected_base_counts(*row[:2]) for row in rows
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_rejects_corrupted_text_and_keeps_clean_text_regardless_of_label(spark):
    mislabelled = [
        (50, generate_text(Random(12), 200, "bb"), "aa"),
        (51, generate_text(Random(13), 200), None),
    ]
    results = (
        QualityRules()
        .judge(make_documents_df(spark, clean_rows() + mislabelled + corrupted_rows()))
        .collect()
    )
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {
        row[0] for row in corrupted_rows()
    }
    assert {(50, "bb"), (51, "aa")} <= {(row.doc_id, row.reference) for row in results}


def test_builds_references_from_unlabelled_trusted_corpus(spark):
    trusted_df = make_documents_df(spark, clean_rows()[::2]).drop("lang")
    result_df = QualityRules().judge(
        make_documents_df(spark, corrupted_rows() * 5 + clean_rows()[:1]), trusted_df
    )
    assert [row.doc_id for row in result_df.filter("kept").collect()] == [0]


def test_verdicts_match_sample_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_jensen_shannon_matches_hand_computed_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon(F.lit(left), F.lit(right)) for left, right in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_too_few_documents_for_a_reference(spark):
    assert QualityRules().judge(make_documents_df(spark, [])).collect() == []
    result_df = QualityRules().judge(make_documents_df(spark, corrupted_rows()[:1]))
    assert result_df.select("kept", "reference").collect() == [(True, None)]


def test_profiling_uses_no_python_udfs(spark):
    assert_native(
        QualityRules()._profiles(make_documents_df(spark, clean_rows()), {"aa": ["a"]})
    )
