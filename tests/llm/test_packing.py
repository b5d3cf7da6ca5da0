from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payvigil.llm import packing
from payvigil.llm.packing import assemble_sequences, pack_documents
from payvigil.llm.packing_plan import plan_slots
from payvigil.llm.queries import TOKENIZER_FILE, packed_pieces, read_documents
from payvigil.llm.tokens import BatchEncoder
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[BatchEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def token_ids(tokenizer_file: str, rows: list[tuple]) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return {
        row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in rows
    }


def assert_full_and_gapless(pieces: list) -> None:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence_pieces in sequences.items():
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert len({(piece.tier, piece.step) for piece in sequence_pieces}) == 1
        assert num_tokens == sequence_pieces[0].tier or (
            num_tokens < sequence_pieces[0].tier and sequence_id == len(sequences) - 1
        )


TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x85\x1c'é😀",
    "  ",
    "'s",
    "the",
    "42",
    "!!",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, " " * 2000]) | st.text(max_size=4)
        ).map("".join),
        min_size=1,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_round_trip(spark, tokenizer_file):
    rng = Random(17)
    rows = [
        (doc_id, generate_text(rng, rng.choice([2, 9, rng.randrange(90)])))
        for doc_id in range(400)
    ] + edge_case_rows()
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        tokenizer_file,
        1,
        (16, 32, 128),
        2,
        group_tokens=500,
    )
    pieces = packed_df.collect()
    expected = token_ids(tokenizer_file, rows)
    assert_full_and_gapless(pieces)
    assert {piece.tier for piece in pieces} == {16, 32, 128}
    assert all(
        (piece.doc_tokens, piece.length)
        == (len(expected[piece.doc_id]), len(piece.ids))
        for piece in pieces
    )
    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(piece.ids, piece.start)
    )
    assert packed_tokens == Counter(
        (row[0], *token) for row in rows for token in enumerate(expected[row[0]])
    )

    sequences = assemble_sequences(packed_df, pad_id=0).sort("sequence_id").collect()
    assert all(len(sequence.ids) == sequence.tier for sequence in sequences)
    assert all(
        sequences[piece.sequence_id].ids[piece.offset :][: piece.length] == piece.ids
        for piece in pieces
    )
    sequences_per_step = Counter(
        (sequence.tier, sequence.step) for sequence in sequences
    )
    assert sorted(step for _, step in sequences_per_step) == list(
        range(len(sequences_per_step))
    )
    assert (
        sum(tier * count != 256 for (tier, _), count in sequences_per_step.items()) <= 3
    )


def test_splits_pieces_when_no_exact_fit_exists(spark, tokenizer_file):
    docs_df = make_documents_df(
        spark, [(doc_id, "the" + " the" * 9) for doc_id in range(30)]
    )
    pieces = pack_documents(docs_df, tokenizer_file, 1, (16,)).collect()
    assert_full_and_gapless(pieces)
    assert sum(piece.length for piece in pieces) == 330
    assert max(Counter(piece.doc_id for piece in pieces).values()) == 2


@pytest.mark.parametrize("hot_id", ["7", "null"])
def test_ranking_spreads_hot_doc_id_across_groups(spark, as_if_huge, hot_id):
    columns = (
        f"bigint(if(id < 1000, {hot_id}, id)) AS doc_id",
        "0 AS start",
        "4 AS length",
        "4 AS doc_tokens",
    )
    pieces_df = spark.range(3000).selectExpr(
        *columns, "binary('same') AS packed", "id AS serial"
    )
    ranked = packing._rank_within_length(
        pieces_df, {4: 3000}, group_tokens=400
    ).collect()
    assert sorted(piece.rank for piece in ranked) == list(range(3000))
    assert max(Counter(piece.group for piece in ranked).values()) < 150


def test_plan_fills_gaps_from_shorter_tiers_with_equal_tokens_per_step():
    slots = plan_slots(
        {16: 1, 13: 2, 9: 1, 7: 1, 5: 1, 3: 3, 2: 2}, tiers=[4, 8, 16], step_tokens=32
    )
    actual = [
        (slot.tier, slot.position, slot.length, slot.end_rank - slot.first_rank)
        for slot in slots
    ]
    longest_tier_slots = [
        (16, 0, 16, 1),
        (16, 16, 13, 2),
        (16, 29, 3, 2),
        (16, 48, 9, 1),
        (16, 57, 7, 1),
    ]
    assert actual == [(4, 0, 2, 2), (8, 0, 5, 1), (8, 5, 3, 1), *longest_tier_slots]


def test_sample_data_has_correct_checksums_and_few_splits(
    spark, sample_dir, tokenizer_file
):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = token_ids(
        tokenizer_file,
        read_documents(spark, sample_dir).select("doc_id", "text").collect(),
    )
    assert_full_and_gapless(pieces)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(expected[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    assert len(pieces) < 1.05 * sum(-(-len(ids) // 2048) for ids in expected.values())


def test_empty_table_and_invalid_tiers(spark, tokenizer_file):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file, 1).collect() == []
    )
    with pytest.raises(ValueError, match="must divide"):
        pack_documents(make_documents_df(spark, []), tokenizer_file, 1, tiers=(7, 16))
