from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payvigil.llm import edit_embedding
from payvigil.llm.edit_embedding import (
    EditEmbedding,
    fingerprint_similarity,
    is_within_edit_distance,
)
from payvigil.llm.edit_filters import (
    EditDistanceLimit,
    EditDistancePrefilter,
    compute_blocking_keys,
)
from tests.llm.corpus import (
    component_ids,
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_multiset,
)


def levenshtein_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[index] + (left_char != right_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: Random, text: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "X", f"X{text[position]}"])
            + text[position + 1 :]
        )
    return text


@settings(deadline=None, database=None, max_examples=1500)
@given(st.text("ab😀", max_size=10), st.text("ab😀", max_size=10), st.integers(0, 8))
def test_edit_distance_check_matches_levenshtein(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        levenshtein_distance(left, right) <= limit
    )


def test_vectorized_random_walks_match_scalar_reference():
    texts = [
        edit_embedding._encode_symbols(generate_text(Random(5), 900)[:size])
        for size in (3000, 257, 256, 128, 1, 0)
    ]
    n_walks = 3
    cycle = edit_embedding._CYCLE
    steps = np.arange(0, 6000, 7)
    transitions = edit_embedding._build_walk_transitions(n_walks, seed=1)
    advance_mask = (transitions == np.arange(1, transitions.shape[1] + 1)).reshape(
        -1, n_walks, 2 * cycle
    )
    sample_steps = np.tile(steps[:, None], (n_walks, len(texts)))
    actual = edit_embedding._run_random_walks(
        np.concatenate(texts), np.array([*map(len, texts)]), transitions, sample_steps
    )
    for text_index, text in enumerate(texts):
        for walk in range(n_walks):
            position, expected = 0, []
            for step in range(6000):
                expected.append(int(text[position]) if position < len(text) else 256)
                position += int(
                    position < len(text)
                    and advance_mask[text[position], walk, step % cycle]
                )
            assert (
                actual.reshape(n_walks, -1, len(texts))[walk, :, text_index].tolist()
                == expected[::7]
            )


def test_similarity_decreases_with_edit_count_regardless_of_position(spark):
    rng, embedding = Random(6), EditEmbedding()
    text = generate_text(rng, 2000)
    candidates = [
        text,
        f"X{text}",
        text[:6000] + generate_text(rng, 2000)[: len(text) - 6000],
        generate_text(rng, 2000),
    ]
    similarity = fingerprint_similarity(
        embedding.fingerprint(F.lit(text)), embedding.fingerprint(F.col("text"))
    )
    scored_df = make_documents_df(spark, list(enumerate(candidates))).select(
        "doc_id", similarity
    )
    identical, shifted, half_replaced, unrelated = (
        score for _, score in sorted(scored_df.collect())
    )
    assert identical == 1 >= shifted > 0.8 > half_replaced > 0.3 > unrelated >= 0


def test_fingerprints_depend_only_on_text(spark):
    def collect_fingerprints(partitions: int) -> dict:
        docs_df = make_documents_df(spark, edge_case_rows(), partitions)
        return dict(
            docs_df.select(
                "doc_id", EditEmbedding().fingerprint(F.col("text"))
            ).collect()
        )

    fingerprints = collect_fingerprints(1)
    assert fingerprints == collect_fingerprints(7)
    assert fingerprints[9000] == fingerprints[9001]
    assert len(set(fingerprints.values())) == len(fingerprints) - 1
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {256}


def test_classes_match_brute_force(spark):
    rng = Random(7)
    base_texts = [generate_text(rng, 400) for _ in range(12)]
    rows = [
        *enumerate(
            apply_random_edits(rng, base, edits)
            for base in base_texts
            for edits in (0, 0, 1, 3, 9)
        ),
        *edge_case_rows(),
    ]
    texts = [row[1] or "" for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_within_edit_distance(texts[i], texts[j], 2)
    ]
    classes_df = EditEmbedding().classes(make_documents_df(spark, rows), max_edits=2)
    assert to_multiset(classes_df.drop("class_size")) == to_multiset(
        zip((row[0] for row in rows), component_ids(rows, edges))
    )


@pytest.mark.parametrize(
    "options", [{}, {"edit_share": 0.03}], ids=["fixed", "growing"]
)
def test_classes_are_exact_at_the_edit_limit_for_every_length(spark, options):
    def get_edit_limit(length: int) -> int:
        return max(16, int(options.get("edit_share", 0) * length))

    # The texts and their edits are synthetic test data.
    rng = Random(11)
    base_texts = [
        generate_text(rng, 600)[:size]
        for size in (20, 40, 67, 130, 204, 271, 340, 550, 1000, 2400)
        for _ in range(3)
    ]
    texts = [
        apply_random_edits(rng, base, edits)
        for base in base_texts
        for edits in (0, get_edit_limit(len(base)), get_edit_limit(len(base)) + 4)
    ]
    rows = list(enumerate(texts))
    pairs = combinations(enumerate(texts), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if is_within_edit_distance(
            left, right, get_edit_limit(min(len(left), len(right)))
        )
    ]
    classes_df = EditEmbedding().classes(make_documents_df(spark, rows), **options)
    assert to_multiset(classes_df.drop("class_size")) == to_multiset(
        enumerate(component_ids(rows, edges))
    )


@pytest.mark.parametrize("edits", [0, 1, 16])
def test_texts_within_edit_limit_always_share_a_blocking_key(edits):
    rng = Random(12)
    for size in range(edits + 1, 900):
        text = rng.choice([generate_text(rng, 300), "ab😀" * 300, "a" * 900])[:size]
        original_keys, edited_keys = compute_blocking_keys(
            pa.array([text, apply_random_edits(rng, text, edits)]),
            EditDistanceLimit(edits),
        ).to_pylist()
        assert set(original_keys) & set(edited_keys)


@pytest.mark.parametrize("limit", [0, 1, 5, 16, 56, 57])
def test_prefilter_has_no_false_negatives_and_few_false_positives(limit):
    rng = Random(13)
    base_texts = ["".join(rng.choices("abc😀", k=size)) for size in (35, 70, 150)]
    texts = [
        "",
        "a",
        *(
            apply_random_edits(rng, base, edits)[edits % 7 :]
            for base in base_texts
            for edits in range(30)
        ),
    ]
    left, right = np.triu_indices(len(texts))
    within_limit = np.array(
        [
            is_within_edit_distance(texts[i], texts[j], limit)
            for i, j in zip(left[::5], right[::5])
        ]
    )
    passed = EditDistancePrefilter(texts).may_be_within(
        left, right, np.full(len(left), limit)
    )[::5]
    assert passed[within_limit].all()
    assert limit > 56 or passed[~within_limit].mean() < 0.02


def test_empty_table(spark):
    assert EditEmbedding().classes(make_documents_df(spark, [])).count() == 0
