from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payvigil.llm import language
from payvigil.llm.language import train_language_model, build_suffix_automaton
from payvigil.llm.queries import language_predictions, read_documents
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_multiset,
)


def labelled_rows() -> list[tuple]:
    rng = Random(8)
    return [
        (doc_id, generate_text(rng, 100, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 40 + ["bb"] * 4)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, labelled_rows() + edge_case_rows())
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    expected, phrase = 0, "?"
    for char in text:
        expected, phrase = (
            (expected, phrase + char)
            if phrase + char in reference
            else (expected + 1, char)
        )
    automaton = build_suffix_automaton(reference)
    padded = np.array([[*map(ord, text), 0, 0]]).T
    assert language._count_phrases(
        padded, automaton, language._build_parsing_table(automaton)
    ) == [expected]
    assert automaton.states <= 2 * automaton.length


@pytest.mark.parametrize("size", [61, 62, 63, 300, 20_000])
def test_large_alphabet_has_no_character_collisions(size):
    # Synthetic text made of Chinese characters.
    rng = Random(size)
    alphabet = [chr(0x4E00 + i) for i in range(size)]
    reference = "".join(alphabet + rng.choices(alphabet, k=3 * size))
    text = "".join(rng.choices([*alphabet, "z"], k=400)) + reference[40:140]
    expected, phrase = 0, "?"
    for char in text:
        expected, phrase = (
            (expected, phrase + char)
            if phrase + char in reference
            else (expected + 1, char)
        )
    automaton = build_suffix_automaton(reference)
    padded = np.array([[*map(ord, text), 0, 0]]).T
    assert language._count_phrases(
        padded, automaton, language._build_parsing_table(automaton)
    ) == [expected]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    held_out = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98
    assert all(0 < row.score <= 1 for row in held_out)


def test_identify_handles_edge_case_rows(spark, model):
    predictions = model.identify(make_documents_df(spark, edge_case_rows())).collect()
    assert len(predictions) == len(edge_case_rows())
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {9000, 9001, 9002, 9004}
    expected = {9006: "aa", 9007: "aa", None: "aa", 2**62 + 1: "bb"}
    assert expected.items() <= {(row.doc_id, row.lang_pred) for row in predictions}


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{generate_text(Random(9), 3000, 'aa')} {generate_text(Random(9), 9000, 'bb')}"
    )
    assert (
        model.identify(make_documents_df(spark, [(1, text, "aa")])).first().lang_pred
        == "bb"
    )


def test_filter_drops_unknown_scripts_and_unwanted_languages(spark, model):
    rows = [
        (1, generate_text(Random(1), 30)),
        (2, generate_text(Random(2), 30, "bb")),
        (3, "совсем другой язык"),
        (4, None),
        (5, "42"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert to_multiset(model.keep_known(docs_df)) == to_multiset(
        docs_df.filter("doc_id <= 2")
    )
    assert to_multiset(model.keep_known(docs_df, ["bb"])) == to_multiset(
        docs_df.filter("doc_id = 2")
    )


def test_language_ties_are_broken_alphabetically(spark):
    duplicates_df = make_documents_df(
        spark, [(1, "same words", "y"), (2, "same words", "x")]
    )
    assert {
        (row.lang_pred, row.score)
        for row in train_language_model(duplicates_df).identify(duplicates_df).collect()
    } == {("x", 0.5)}


def test_training_enforces_sample_limits(spark):
    docs_df = make_documents_df(spark, labelled_rows())
    assert all(
        automaton.length <= 1002
        for automaton in train_language_model(docs_df, max_chars=1000).automata.values()
    )
    assert train_language_model(docs_df, max_documents=1).automata["aa"].length < 700
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs_df, max_languages=1)


def test_empty_tables(spark, model):
    assert model.identify(make_documents_df(spark, [])).collect() == []
    empty_model = train_language_model(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "words")])
    assert to_multiset(empty_model.identify(docs_df)) == to_multiset(
        [(1, "und", 0.0, 0.0)]
    )
    assert empty_model.keep_known(docs_df).collect() == []
