from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from payvigil.llm import jaccard
from payvigil.llm.jaccard import JaccardJoin, choose_banding
from payvigil.llm.queries import near_duplicate_classes, read_documents
from tests.llm.corpus import (
    component_ids,
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_multiset,
    extract_words,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    tokenized_texts = [extract_words(row[1]) for row in rows]
    shingle_sets = [
        {" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]

    def is_similar(left: set, right: set) -> bool:
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
    ]
    degrees = Counter(index for pair in edges for index in pair)
    return [
        (row[0], class_id, degrees[index])
        for index, (row, class_id) in enumerate(zip(rows, component_ids(rows, edges)))
    ]


def make_corpus() -> list[tuple]:
    """Build a corpus of exact duplicates, a large, partly linked near-duplicate cluster, and a chain of small edits."""
    rng = Random(4)
    base_words = generate_text(rng, 120).split()
    chain_words = generate_text(rng, 500).split()

    def make_near_duplicate(n_changes: int) -> str:
        positions = rng.sample(range(len(base_words)), n_changes)
        return " ".join(
            f"new{rng.random()}" if index in positions else word
            for index, word in enumerate(base_words)
        )

    texts = [make_near_duplicate(rng.randrange(4)) for _ in range(120)] + [
        generate_text(rng, 80)
    ] * 40
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)
    ] + [generate_text(rng, 30) for _ in range(30)]
    texts += [
        "a b c d e f g h",
        "a  b c d e f g h\ni",
        "a b c d e f g h i j k",
        "one ",
        "one two",
    ]
    return [*zip(rng.sample(range(1000), len(texts)), texts), *edge_case_rows()]


def test_matches_brute_force_when_groups_are_split(spark, as_if_huge):
    classes = (
        JaccardJoin(block_texts=16)
        .classes(make_documents_df(spark, make_corpus()))
        .collect()
    )
    assert to_multiset(
        (row.doc_id, row.class_id, row.n_links) for row in classes
    ) == to_multiset(brute_force(make_corpus()))
    assert {(row.class_id, row.class_size) for row in classes} == set(
        Counter(row.class_id for row in classes).items()
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == to_multiset(
        brute_force(rows)
    )


def test_deduplicate_keeps_first_row_per_class_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, make_corpus())
    deduplicated_df = JaccardJoin(block_texts=16).deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        {(class_id,) for _, class_id, _ in brute_force(make_corpus())}
    )


@pytest.fixture
def checks(spark, monkeypatch):
    """Return an accumulator that counts pairwise shingle set comparisons."""
    comparison_count = spark.sparkContext.accumulator(0)
    original_similar_enough = jaccard._similar_enough

    def counting_wrapper(texts, left, right, **kwargs):
        comparison_count.add(len(left))
        return original_similar_enough(texts, left, right, **kwargs)

    monkeypatch.setattr(jaccard, "_similar_enough", counting_wrapper)
    return comparison_count


def test_counts_links_in_dense_cluster_with_few_comparisons_per_text(spark, checks):
    """The last text is linked to all the others, but is not similar enough to join their clique."""
    text = generate_text(Random(21), 150)
    rng = Random(22)
    rows = [
        *((doc_id, f"{text} {doc_id}") for doc_id in range(3000)),
        (3000, f"{text} {generate_text(rng, 25)}"),
    ]
    classes_df = JaccardJoin().classes(make_documents_df(spark, rows))
    assert to_multiset(classes_df.select("class_id", "n_links")) == {(0, 3000): 3001}
    assert 3000 <= checks.value < 10 * 3000


def test_removes_near_duplicates_with_few_comparisons_per_text(spark, checks):
    text = generate_text(Random(21), 150)
    docs_df = make_documents_df(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(3000)]
    )
    assert [row.doc_id for row in JaccardJoin().deduplicate(docs_df).collect()] == [0]
    assert 3000 <= checks.value < 10 * 3000


def test_different_texts_with_same_id_are_distinct_documents(spark):
    rows = [(1, "red"), (1, "green"), (None, "blue"), (None, "black"), (None, "red")]
    assert to_multiset(
        JaccardJoin()
        .deduplicate(make_documents_df(spark, rows))
        .select("doc_id", "text")
    ) == to_multiset(rows[:4])


def test_empty_table(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("threshold", "recall", "hashes"),
    [(0.8, 0.9999, 192), (0.5, 0.9, 64), (0.95, 0.99, 128)],
)
def test_banding_uses_fewest_bands_that_meet_target_recall(threshold, recall, hashes):
    n_bands, rows_per_band = choose_banding(threshold, recall, hashes)
    assert n_bands * rows_per_band <= hashes
    assert (
        1 - (1 - threshold**rows_per_band) ** (n_bands - 1)
        < recall
        <= 1 - (1 - threshold**rows_per_band) ** n_bands
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)
