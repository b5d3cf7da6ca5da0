from __future__ import annotations

from collections import Counter
from random import Random
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payvigil.llm import substrings
from payvigil.llm.arrays import split_words
from payvigil.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from payvigil.llm.substrings import remove_repeats
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    edge_case_rows,
    generate_text,
    to_multiset,
    extract_words,
)

NO_COMMON_NGRAMS = np.array([np.iinfo(np.int64).max])


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: id_order(row[0])
    ):
        words, removed_indices = extract_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id] = (doc_id, len(words), len(removed_indices), deduped_text)
    return [results[row[0]] for row in rows]


def make_corpus() -> list[tuple]:
    rng = Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 9)
    prefixes = [generate_text(rng, rng.randrange(40)) for _ in range(90)]
    texts = [
        f"{prefix}\n{rng.choice([passage, line])}  {generate_text(rng, 25)}"
        for prefix in prefixes
    ]
    texts += [texts[3]] * 5 + ["ha " * 300, "tick tock " * 40]
    texts += [" ".join(passage.split()[:19]), " ".join(passage.split()[5:25])]
    texts += [" ".join(rng.choices("01", k=1500)) for _ in range(20)]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 8 << 20), (20, 10_000), (3, 10_000), (1, 8 << 20)]
)
def test_matches_brute_force(spark, window, bucket_bytes):
    deduped_df = remove_repeats(
        make_documents_df(spark, make_corpus()), window, bucket_bytes
    )
    assert to_multiset(deduped_df.drop("removed")) == to_multiset(
        brute_force(make_corpus(), window)
    )


def test_keeps_only_first_occurrence_across_partitions(spark):
    rng = Random(6)
    text = generate_text(rng, 50)
    prefix = generate_text(rng, 40)
    rows = (
        [(doc_id, text) for doc_id in range(10, 70)]
        + [(3, f"first {text}")] * 30
        + [(80, f"{prefix} {text}")] * 30
    )
    deduped_df = remove_repeats(
        make_documents_df(spark, rows, partitions=12), bucket_bytes=10_000
    )
    assert to_multiset(deduped_df.drop("removed")) == to_multiset(brute_force(rows, 20))


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert to_multiset(repeated_passages(spark, sample_dir)) == to_multiset(
            connection.sql(REPEATED_PASSAGES_SQL).fetchall()
        )


def test_reports_merged_spans_and_detects_duplicates_in_original_text(spark):
    rows = [(1, "a b c x"), (2, "y a b c d e z a b c"), (3, "c d e")]
    deduped_rows = remove_repeats(make_documents_df(spark, rows), 3).collect()
    actual = {
        row.doc_id: ([*map(tuple, row.removed)], row.text) for row in deduped_rows
    }
    assert actual == {
        1: ([], "a b c x"),
        2: ([(1, 4), (7, 10)], "y d e z"),
        3: ([(0, 3)], ""),
    }


def test_deduplicates_passage_across_texts_with_same_doc_id(spark):
    deduped_df = remove_repeats(
        make_documents_df(spark, [(1, "a b c x"), (1, "y y a b c")]), 3
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 3]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_table_or_blank_documents(spark, rows):
    assert to_multiset(
        remove_repeats(make_documents_df(spark, rows)).drop("removed")
    ) == to_multiset(brute_force(rows, 20))


def build_bucket_payloads(
    texts: list[str], common_hashes: np.ndarray, buckets: int, number: int = 0
) -> pa.Table:
    batch = pa.record_batch(
        {
            "place": np.arange(len(texts)),
            "variant": np.zeros(len(texts), np.int32),
            "text": texts,
        }
    )
    return pa.Table.from_batches(
        substrings._super_kmers(batch, number, 20, 4, common_hashes, buckets)
    )


def common_ngram_hashes(passage: str) -> np.ndarray:
    return np.sort(
        np.append(
            substrings._ngram_ranks(split_words(pa.array([passage])).hashes(), 4),
            NO_COMMON_NGRAMS,
        )
    )


def test_hash_collisions_cause_no_false_positives():
    payloads = build_bucket_payloads(
        [generate_text(Random(seed), 200) for seed in range(5)],
        NO_COMMON_NGRAMS,
        buckets=1,
    )
    with patch.object(
        substrings,
        "ngram_hashes",
        lambda hashes, size: np.zeros(len(hashes), np.uint64),
    ):
        assert substrings._find_repeats_in_bucket(payloads, 20).num_rows == 0


def test_shuffle_replicates_each_word_about_three_times():
    _, words = substrings._deserialize_runs(
        build_bucket_payloads(
            [generate_text(Random(2), 20_000)], NO_COMMON_NGRAMS, buckets=8
        )
    )
    assert len(words) < 3.5 * 20_000


def test_boilerplate_does_not_cause_bucket_skew():
    rng = Random(3)
    boilerplate = "all rights are reserved by the owner of this page"
    texts = [
        f"{generate_text(rng, 30)} {boilerplate} {generate_text(rng, 30)}"
        for _ in range(2000)
    ]

    def compute_skew_ratio(common_hashes: np.ndarray) -> float:
        sizes = [
            len(words)
            for words in build_bucket_payloads(texts, common_hashes, buckets=64)[
                "words"
            ].to_pylist()
        ]
        return max(sizes) / np.median(sizes)

    assert (
        compute_skew_ratio(common_ngram_hashes(boilerplate))
        < 2
        < compute_skew_ratio(NO_COMMON_NGRAMS)
    )


def test_exact_duplicate_adds_one_run_and_no_words_to_payload():
    text = generate_text(Random(4), 500)
    (baseline_runs, baseline_words), (runs_with_duplicates, words_with_duplicates) = (
        substrings._deserialize_runs(
            build_bucket_payloads([text] * copies, NO_COMMON_NGRAMS, buckets=8)
        )
        for copies in (1, 100)
    )
    assert (len(runs_with_duplicates), len(words_with_duplicates)) == (
        len(baseline_runs) + 99,
        len(baseline_words),
    )


def test_duplicates_in_every_batch_are_spread_across_buckets():
    text = generate_text(Random(5), 20)
    bucket_counts = Counter()
    for batch_id in range(400):
        bucket_counts.update(
            build_bucket_payloads(
                [text] * 3, common_ngram_hashes(text), buckets=400, number=batch_id
            )["bucket"].to_pylist()
        )
    assert max(bucket_counts.values()) < 50


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\r\x0b\x0c\x1c\u00a0abé😀", max_size=12), min_size=2, max_size=6
    )
)
def test_vectorized_word_splitting_matches_reference(texts):
    words = split_words(pa.array(texts)[1:])
    decoded_words = [word.decode() for word in words.spaced.to_pylist()]
    actual = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        [f"{word} " for word in extract_words(text)] for text in texts[1:]
    ]
