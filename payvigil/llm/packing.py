"""Hierarchical packing of documents into training sequences of several lengths.

Each document is assigned to the shortest tier it fits in. Documents exceeding the longest tier are first split into
full sequences and a remainder. Tiers are packed longest first, and their gaps are filled with pieces from shorter
tiers. The plan uses only the length histogram. Each piece's position is derived from its rank among pieces of the same
length, so tokens are computed once and shuffled once, and each task processes them in groups of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payvigil.functions.constants import literal_array, literal_dataframe
from payvigil.llm.arrays import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    with_memory_release,
    split_batches,
)
from payvigil.llm.columns import doc_id, sanitized_text
from payvigil.llm.packing_plan import SlotAssignment, plan_slots
from payvigil.llm.tokens import BatchEncoder
from payvigil.operators.skew import MIN_HOT_KEY_SAMPLES, skew_sample
from payvigil.sources.scratch import materialize

_BATCH_BYTES = 16 << 20
_MAX_GROUPS_PER_LENGTH = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    sequences_per_step: int = 8,
    group_tokens: int = 100_000,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token `ids` and position in a sequence.

    Each document is encoded with the `tokenizers` file, which is only needed on the driver, and ends with `eos_id`.
    Returns `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id`, `offset`, `tier` and `step`. Every
    sequence except the last has exactly `tier` tokens; a piece is split in two only if it cannot be packed whole into
    a full sequence. A training step contains sequences of one tier with similar attention cost, totaling as many
    tokens as `sequences_per_step` sequences of the longest tier. Pieces are ranked in groups of about `group_tokens`
    tokens.

    A null or empty text becomes the single token `eos_id`. Rows are not deduplicated. The layout is independent of how
    `docs` is partitioned, unless one id (or null) is frequent enough to be a hot key.
    """
    tiers = sorted(set(tiers))
    step_tokens = sequences_per_step * tiers[-1]
    if tiers[0] < 1 or any(step_tokens % tier for tier in tiers):
        raise ValueError(f"Every tier must divide the {step_tokens} tokens of a step.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    @F.arrow_udf("array<int>")
    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        data, byte_offsets = to_bytes_and_offsets(packed)
        token_offsets = (byte_offsets // token_dtype.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, data.view(token_dtype).astype(np.int32)
        )

    tokenized_df = _tokenize_into_pieces(
        docs, tokenizer_json, eos_id, tiers[-1], token_dtype
    )
    pieces = materialize(
        tokenized_df.withColumn("serial", F.monotonically_increasing_id()),
        compression="zstd",
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = plan_slots(histogram, tiers, step_tokens)
    positioned_df = _split_at_sequence_boundaries(
        _with_positions(_rank_within_length(pieces, histogram, group_tokens), slots)
    )
    token_bytes = token_dtype.itemsize
    return positioned_df.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("size").alias("length"),
        unpack_token_ids(
            F.expr(
                f"substring(packed, int(skip * {token_bytes} + 1), int(size * {token_bytes}))"
            )
        ).alias("ids"),
        "doc_tokens",
        F.expr("first_sequence + (position + skip) div tier AS sequence_id"),
        F.expr("(position + skip) % tier AS offset"),
        "tier",
        F.expr(f"first_step + (position + skip) div {step_tokens} AS step"),
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence.

    Returns `sequence_id`, `tier`, `step`, the padded token `ids`, and the `doc_ids` and `lengths` of its pieces.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "tier", "step").agg(
        sorted_pieces, F.sum("length").alias("used")
    )
    padding = F.array_repeat(F.lit(pad_id), (F.col("tier") - F.col("used")).cast("int"))
    return sequences.select(
        "sequence_id",
        "tier",
        "step",
        F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    max_length: int,
    token_dtype: np.dtype,
) -> DataFrame:
    """Tokenize documents into pieces of at most `max_length` tokens, storing the token ids as bytes in `packed`."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_json)
            token_ids, doc_offsets = encoder.encode(batch["text"])
            token_ids = np.insert(
                token_ids.astype(token_dtype), doc_offsets[1:], eos_id
            )
            doc_lengths = np.diff(doc_offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
            )
            piece_offsets = np.append(
                doc_offsets[doc_idx] + doc_idx + starts, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_idx],
                    "packed": from_bytes_and_offsets(
                        token_ids.view(np.uint8), piece_offsets * token_dtype.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(doc_id(), sanitized_text().alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, packed binary"
    return texts.mapInArrow(
        lambda batches: with_memory_release(tokenize(batches)), schema
    )


def _piece_hash(pieces: DataFrame) -> Column:
    """Hash each piece by `doc_id` and `start`, or by its materialized `serial` if sampling shows a hot key."""
    key_hash = F.xxhash64("doc_id", "start")
    sample_df = skew_sample(pieces)
    hot_keys = (
        []
        if sample_df is None
        else sample_df.groupBy(key_hash)
        .count()
        .filter(F.col("count") >= MIN_HOT_KEY_SAMPLES)
        .collect()
    )
    return F.when(
        key_hash.isin([key for key, _ in hot_keys]), F.xxhash64("serial")
    ).otherwise(key_hash)


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], group_tokens: int
) -> DataFrame:
    """Add a zero-based `rank` among pieces of equal length. Common lengths are split into hash groups to limit skew."""
    tokens_per_length = (
        length * histogram.get(length, 1)
        for length in range(max(histogram, default=0) + 1)
    )
    groups_per_length = literal_array(
        [
            min(math.ceil(num_tokens / group_tokens), _MAX_GROUPS_PER_LENGTH)
            for num_tokens in tokens_per_length
        ],
        "int",
    )
    hashed_df = pieces.withColumn("draw", _piece_hash(pieces)).drop("serial")
    grouped_df = hashed_df.withColumn(
        "group", F.pmod("draw", groups_per_length[F.col("length")])
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        grouped_df.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count.alias("before"))
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "draw", "doc_id", "start", "doc_tokens", "packed"
    )
    rank = F.col("before") + F.row_number().over(group_window) - 1
    return grouped_df.join(group_offsets, ["length", "group"]).withColumn("rank", rank)


def _with_positions(ranked_df: DataFrame, slots: Sequence[SlotAssignment]) -> DataFrame:
    """Add each piece's slot and its `position` within its tier.

    The plan has only a few slots per length regardless of corpus size, so it is safe to broadcast.
    """
    schema = ", ".join(f"{name}: long" for name in SlotAssignment._fields)
    plan_df = literal_dataframe(
        ranked_df.sparkSession, [slot._asdict() for slot in slots], schema
    )
    assigned_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    offset_expr = "(rank - first_rank) % sequences * tier + (rank - first_rank) div sequences * length"
    return assigned_df.withColumn("position", F.col("position") + F.expr(offset_expr))


def _split_at_sequence_boundaries(positioned_df: DataFrame) -> DataFrame:
    """Split pieces that cross a sequence boundary into two rows. Each row covers `size` tokens from offset `skip`."""
    head_length = F.least(
        F.col("length"), F.col("tier") - F.col("position") % F.col("tier")
    )
    parts = [
        (F.lit(0).cast("long"), head_length),
        (head_length, F.col("length") - head_length),
    ]
    parts_array = F.array(
        *(F.struct(skip.alias("skip"), size.alias("size")) for skip, size in parts)
    )
    return positioned_df.select("*", F.inline(parts_array)).filter("size > 0")
