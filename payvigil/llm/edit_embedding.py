"""Fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký).

A random walk scans a text from the start. At each step it emits the current character, and a random bit that depends
only on the step and that character decides whether it advances. All texts share the same random bits, so walks over
similar texts diverge at an edit and soon resynchronise. A fingerprint is a few bits from sampled steps of several walks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.llm.arrays import (
    sizes_to_offsets,
    deterministic_random_uint64,
    splitmix64,
    chunk_texts,
)
from payvigil.llm.banding import cluster_similar_documents
from payvigil.llm.columns import array_sum, sanitized_text
from payvigil.llm.edit_filters import (
    EditDistanceLimit,
    EditDistancePrefilter,
    compute_blocking_keys,
)

_BATCH_BYTES = 16 << 20
_ALPHABET_SIZE = 256
_PADDING_SYMBOL = _ALPHABET_SIZE

# Below this many pairs, verifying them directly is faster than building a prefilter.
_MIN_SCREENED_PAIRS = 8

# Every eighth step advances regardless of its random bit, so a stride of characters needs at most one cycle of bits.
_FORCED_MOVE = 8
_STRIDE = 128
_CYCLE = _STRIDE * _FORCED_MOVE
_STEPS_PER_CHARACTER = 2 * _FORCED_MOVE / (_FORCED_MOVE + 1)


class EditEmbedding(NamedTuple):
    """An embedding that runs `walks` random walks per text and emits a hex digit at `samples` steps of each walk.

    Identical texts have identical fingerprints, and null is treated as an empty string. Steps are sampled across the
    whole text regardless of its length. Fingerprints are comparable only if computed with the same settings.
    """

    walks: int = 8
    samples: int = 32
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        num_walks, num_samples, seed = self

        @F.arrow_udf("string")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            transitions = _build_walk_transitions(num_walks, seed)
            sampling_steps = _build_sampling_steps(num_walks * num_samples, seed)
            for texts in batches:
                chunks = chunk_texts(texts, _BATCH_BYTES)
                yield pa.concat_arrays(
                    [
                        _compute_fingerprints(texts[chunk], transitions, sampling_steps)
                        for chunk in chunks
                    ]
                )

        return embed(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    @staticmethod
    def classes(
        docs: DataFrame, max_edits: int = 16, edit_share: float = 0.0
    ) -> DataFrame:
        """Cluster texts within `max_edits` edits of each other, returning `doc_id`, `class_id` and `class_size` per row.

        `edit_share` raises the limit to that fraction of the shorter text's length, if larger. Clustering is exact:
        candidates come from `compute_blocking_keys`, because texts within the limit always share a blocking key but
        may share no fingerprint band. Candidates are linked only if their Levenshtein distance is within the limit.
        Each cluster is labelled with its smallest id. Identical texts, such as null and empty texts or duplicate rows,
        are always in the same cluster.
        """
        if max_edits < 0 or edit_share < 0:
            raise ValueError("The edit limit cannot be negative.")
        limit = EditDistanceLimit(max_edits, edit_share)

        @F.arrow_udf("array<long>")
        def blocking_keys(texts: pa.Array) -> pa.Array:
            return compute_blocking_keys(texts, limit)

        sketch = F.struct(
            F.unhex(F.sha2(sanitized_text(), 256)).alias("digest"),
            blocking_keys(sanitized_text()).alias("bands"),
        )
        clusters = cluster_similar_documents(
            docs, sketch, partial(_find_spanning_links, limit=limit)
        )
        return clusters.select("doc_id", "class_id", "class_size")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the chance-corrected fraction of matching bits: 1 for identical texts, near 0 for unrelated ones."""

    def hex_to_longs(fingerprint: Column) -> Column:
        chunks = F.regexp_extract_all(fingerprint, F.lit(".{1,15}"), 0)
        return F.transform(chunks, lambda digits: F.conv(digits, 16, 10).cast("long"))

    hamming_distance = array_sum(
        F.zip_with(
            hex_to_longs(left),
            hex_to_longs(right),
            lambda a, b: F.bit_count(a.bitwiseXOR(b)),
        )
    )
    return F.greatest(1 - hamming_distance / (2 * F.length(left)), F.lit(0.0))


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most `limit`, using the Landau-Vishkin diagonal algorithm."""
    target_diagonal = len(right) - len(left)
    frontier = {0: _extend_diagonal(left, right, 0, 0)}
    for remaining_edits in reversed(range(limit)):
        if frontier.get(target_diagonal) == len(left):
            break
        previous, frontier = frontier, {}
        for diagonal in range(
            max(target_diagonal - remaining_edits, -len(left)),
            min(target_diagonal + remaining_edits, len(right)) + 1,
        ):
            pos = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            if pos >= 0:
                frontier[diagonal] = _extend_diagonal(
                    left, right, min(pos, len(left), len(right) - diagonal), diagonal
                )
    return frontier.get(target_diagonal) == len(left)


def _extend_diagonal(left: str, right: str, pos: int, diagonal: int) -> int:
    """Return the first index from `pos` where `left` differs from `right` shifted by `diagonal`, or either ends."""
    end = min(len(left), len(right) - diagonal)
    step = 1
    while step := min(step, end - pos):
        if right.startswith(left[pos : pos + step], pos + diagonal):
            pos, step = pos + step, step * 2
        else:
            step //= 2
    return pos


def _find_spanning_links(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, limit: EditDistanceLimit
) -> np.ndarray:
    """Return a mask selecting a spanning forest of the pairs within `limit`, skipping already connected pairs.

    Pairs are shuffled and processed in growing batches, so the first few batches connect a group of near-duplicates.
    """
    strings = texts.to_pylist()
    components = np.arange(len(texts))
    is_linked = np.zeros(len(left), bool)
    lengths = np.array([len(text) for text in strings])
    limits = limit.at(np.minimum(lengths[left], lengths[right]))
    pending = np.flatnonzero(np.abs(lengths[left] - lengths[right]) <= limits)
    prefilter = (
        EditDistancePrefilter(strings) if len(pending) >= _MIN_SCREENED_PAIRS else None
    )
    pending = pending[np.argsort(splitmix64(pending))]
    batch_size = 4 * len(strings)
    while len(pending):
        pairs = pending[:batch_size]
        pending = pending[batch_size:]
        if prefilter:
            pairs = pairs[
                prefilter.may_be_within(left[pairs], right[pairs], limits[pairs])
            ]
        for pair in pairs:
            i, j = left[pair], right[pair]
            if components[i] != components[j] and is_within_edit_distance(
                strings[i], strings[j], int(limits[pair])
            ):
                components[components == components[j]], is_linked[pair] = (
                    components[i],
                    True,
                )
        pending = pending[components[left[pending]] != components[right[pending]]]
        batch_size = 4 * batch_size
    return is_linked


def _build_walk_transitions(num_walks: int, seed: int) -> np.ndarray:
    """Build a table mapping symbol, walk and step to the step at which the next character is reached.

    Steps are numbered consecutively across walks. Each walk has two cycles of steps, so a stride can start anywhere
    in the first without wrapping around.
    """
    random_bytes = (
        deterministic_random_uint64(
            _ALPHABET_SIZE * num_walks * _CYCLE // 64, "coins", seed
        )
        .astype("<u8")
        .view(np.uint8)
    )
    advance_bits = np.tile(
        np.unpackbits(random_bytes).reshape(_ALPHABET_SIZE, num_walks, _CYCLE), 2
    ).reshape(_ALPHABET_SIZE, -1)
    advance_bits[:, _FORCED_MOVE - 1 :: _FORCED_MOVE] = 1
    steps = np.arange(
        1, advance_bits.shape[1] + 1, dtype=np.min_scalar_type(advance_bits.shape[1])
    )
    next_steps = np.where(advance_bits, steps, steps[-1])
    return np.ascontiguousarray(
        np.minimum.accumulate(next_steps[:, ::-1], axis=1)[:, ::-1]
    )


def _build_sampling_steps(num_samples: int, seed: int) -> np.ndarray:
    """Return, for each sample, the steps where a random per-step priority hits a new minimum (reservoir sampling).

    The last such step within a walk is uniform over its steps, and is usually the same for walks of similar length.
    """
    draws = (
        deterministic_random_uint64(num_samples * 64, "samples", seed).reshape(
            -1, num_samples
        )
        + 1.0
    ) / 2.0**64
    steps = [np.zeros(num_samples)]
    for draw in draws:
        steps.append(np.minimum(np.floor((steps[-1] + 1) / draw), 2.0**62))
    return np.array(steps, np.int64).T


def _encode_symbols(text: str) -> np.ndarray:
    utf32_bytes = np.frombuffer(text.encode("utf-32-le"), np.uint8)
    return utf32_bytes[0::4] ^ (utf32_bytes[1::4] * np.uint8(157)) ^ utf32_bytes[2::4]


def _compute_fingerprints(
    texts: pa.Array, transitions: np.ndarray, sampling_steps: np.ndarray
) -> pa.Array:
    symbols = [_encode_symbols(text.as_py()) for text in texts]
    longest_first = np.argsort([-len(text_symbols) for text_symbols in symbols])
    lengths = np.array([len(symbols[index]) for index in longest_first])
    last_steps = (lengths * _STEPS_PER_CHARACTER).astype(np.int64)
    steps = np.array(
        [
            candidates[np.searchsorted(candidates, last_steps, side="right") - 1]
            for candidates in sampling_steps
        ]
    )
    sampled_symbols = _run_random_walks(
        np.concatenate([symbols[index] for index in longest_first]),
        lengths,
        transitions,
        steps,
    )

    digits = np.empty((len(texts), len(sampling_steps)), np.uint8)
    for sample_idx in range(len(sampling_steps)):
        hash_input = (
            steps[sample_idx] * (_ALPHABET_SIZE + 1) + sampled_symbols[sample_idx]
        ) * len(sampling_steps) + sample_idx
        digits[longest_first, sample_idx] = np.frombuffer(
            b"0123456789abcdef", np.uint8
        )[splitmix64(hash_input) >> np.uint64(60)]
    return pa.array([row.tobytes().decode() for row in digits], pa.string())


def _run_random_walks(
    symbols: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Walk all texts in lockstep and return the symbols at the sampled `steps`. Texts must be sorted longest first."""
    num_walks = transitions.shape[1] // (2 * _CYCLE)
    starts = sizes_to_offsets(lengths)[:-1]
    steps = steps.reshape(num_walks, -1, len(lengths))
    sampled_symbols = np.full(steps.shape, _PADDING_SYMBOL, np.int16)
    start_steps = np.zeros((num_walks, len(lengths)), np.int64)
    walk_offsets = 2 * _CYCLE * np.arange(num_walks)[:, None]
    next_step = transitions.ravel().take
    for offset in range(0, lengths[0], _STRIDE):
        num_active = np.count_nonzero(lengths > offset)
        start_steps = start_steps[:, :num_active]
        stride = symbols.take(
            starts[:num_active] + offset + np.arange(_STRIDE)[:, None], mode="clip"
        )
        states = np.empty((_STRIDE + 1, num_walks, num_active), transitions.dtype)
        states[0] = walk_offsets + start_steps % _CYCLE
        for row_offsets, state, next_state in zip(
            stride * np.int64(transitions.shape[1]), states, states[1:]
        ):
            next_step(row_offsets + state, out=next_state, mode="clip")

        end_steps = start_steps + (states[-1] - states[0])
        target_steps = steps[:, :, :num_active]
        walk_idx, sample_idx, text_idx = np.nonzero(
            (target_steps >= start_steps[:, None]) & (target_steps < end_steps[:, None])
        )
        step = (
            target_steps[walk_idx, sample_idx, text_idx]
            - start_steps[walk_idx, text_idx]
            + states[0, walk_idx, text_idx]
        )
        pos = np.zeros(len(step), np.int64)
        for bit in reversed(range(_STRIDE.bit_length() - 1)):
            pos += (states[pos + (1 << bit), walk_idx, text_idx] <= step) << bit
        in_bounds = offset + pos < lengths[text_idx]
        sampled_symbols[
            walk_idx[in_bounds], sample_idx[in_bounds], text_idx[in_bounds]
        ] = stride[pos, text_idx][in_bounds]
        start_steps = end_steps
    return sampled_symbols.reshape(-1, len(lengths))
