"""Two candidate-pair filters for edit distance, neither of which produces false negatives.

Blocking keys implement a q-gram prefix filter (Xiao, Wang and Lin, Ed-Join). A text's keys are all its q-gram hashes up
to a cutoff, set high enough to include more non-overlapping q-grams than the number of allowed edits. For two texts
within the limit, at least one such q-gram of the text with the lower cutoff is unedited, so it also occurs in the other
text and is a key of both.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payvigil.llm.arrays import sizes_to_offsets, splitmix64

# Shorter q-grams occur in most texts, so a length range too short for the minimum size uses one key for all its texts.
_MIN_NGRAM_SIZE = 8
_MAX_NGRAM_SIZE = 64

# Number of bits guaranteed to be usable when a byte-aligned 64-bit read is shifted to an arbitrary bit offset.
_WORD_BITS = 57
_REDUCED_ALPHABET_SIZE = 64
_COLUMNS_PER_PASS = 16

# Prefiltering this many columns costs about as much as verifying one pair.
_COLUMNS_PER_PAIR = 8


class EditDistanceLimit(NamedTuple):
    """An edit distance threshold: the larger of `edits` and `share` times the shorter text's length."""

    edits: int
    share: float = 0.0

    def at(self, length: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.edits, np.floor(self.share * length)).astype(np.int64)


def compute_blocking_keys(texts: pa.Array, limit: EditDistanceLimit) -> pa.Array:
    """Return each text's blocking keys. Two texts within `limit` share a key in the shorter text's length range."""
    range_starts = [0]
    range_max_edits = []
    range_ends = []
    keys = []
    for text in texts:
        code_points = np.frombuffer(text.as_py().encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        while range_starts[-1] <= len(code_points):
            range_starts.append(
                range_starts[-1] + 4 * int(limit.at(range_starts[-1]) + 1)
            )
            range_max_edits.append(int(limit.at(range_starts[-1] - 1)))
            range_ends.append(range_starts[-1] + range_max_edits[-1])
        matching_ranges = range(
            bisect_right(range_ends, len(code_points)),
            bisect_right(range_starts, len(code_points)),
        )
        keys.append(
            np.concatenate(
                [
                    _keys_for_length_range(
                        code_points, range_starts[i], range_max_edits[i]
                    )
                    for i in matching_ranges
                ]
            ).view(np.int64)
        )
    return pa.array(keys, pa.list_(pa.int64()))


def _keys_for_length_range(
    code_points: np.ndarray, min_length: int, max_edits: int
) -> np.ndarray:
    ngram_size = min(2 * min_length // (3 * (max_edits + 1)), _MAX_NGRAM_SIZE)
    if ngram_size < _MIN_NGRAM_SIZE:
        return splitmix64(np.array([min_length]))
    hashes = splitmix64(_hash_ngrams(code_points, ngram_size) + np.uint64(min_length))
    cutoff = 2**64 * (max_edits + 1) // (len(hashes) - max_edits * ngram_size)
    while True:
        selected = np.flatnonzero(hashes <= np.uint64(min(cutoff, 2**64 - 1)))
        if _has_disjoint_ngrams(selected.tolist(), ngram_size, max_edits + 1):
            return np.unique(hashes[selected])
        cutoff += cutoff // 4


def _hash_ngrams(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of `ngram_size` code points by repeatedly doubling the window size."""
    hashes, window_size = code_points, 1
    for factor in splitmix64(np.arange((ngram_size - 1).bit_length())) | np.uint64(1):
        step = min(window_size, ngram_size - window_size)
        hashes = hashes[:-step] * factor + hashes[step:]
        window_size = window_size + step
    return hashes


def _has_disjoint_ngrams(starts: list[int], ngram_size: int, min_count: int) -> bool:
    idx = 0
    for _ in range(min_count):
        if idx == len(starts):
            return False
        idx = bisect_left(starts, starts[idx] + ngram_size, idx)
    return True


class EditDistancePrefilter:
    """Prunes candidate pairs in bulk using banded bit-parallel Levenshtein distance (Myers; Hyyrö).

    Characters are mapped to a reduced alphabet, which can only lower the distance, so pairs that pass must be verified.
    """

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts])
        self.starts = sizes_to_offsets(self.lengths)[:-1] + 64
        padding = "\0" * 64
        utf32_bytes = np.frombuffer(
            "".join([padding, *texts, padding, padding]).encode("utf-32-le"), np.uint8
        )
        self.symbols = utf32_bytes[::4] % _REDUCED_ALPHABET_SIZE
        bitmaps = np.array(
            [
                np.packbits(self.symbols == symbol, bitorder="little")
                for symbol in range(_REDUCED_ALPHABET_SIZE)
            ]
        )
        self.row_bytes = np.int64(bitmaps.shape[1])
        self.words = np.ndarray(bitmaps.size - 7, "<u8", bitmaps, strides=1)

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is False only for pairs whose edit distance exceeds their limit."""
        swap = self.lengths[left] > self.lengths[right]
        shorter = np.where(swap, right, left)
        longer = np.where(swap, left, right)
        length_diff = self.lengths[longer] - self.lengths[shorter]
        is_candidate = length_diff <= limits
        pairs = np.flatnonzero(is_candidate & (limits < _WORD_BITS))

        # Track the distance along the diagonal ending in the DP matrix's last cell, where it never decreases.
        upper_band = (limits - length_diff)[pairs] // 2
        one = np.uint64(1)
        col_starts = self.starts[shorter[pairs]]
        row_starts = self.starts[longer[pairs]] - upper_band
        num_columns = self.lengths[shorter[pairs]]
        remaining_edits = (limits - length_diff)[pairs]
        target_bit = one << (length_diff[pairs] + upper_band).astype(np.uint64)
        vert_neg = (one << upper_band.astype(np.uint64)) - one
        vert_pos, columns_done = ~vert_neg, 0
        while len(pairs) * _COLUMNS_PER_PAIR > columns_done:
            for column in range(columns_done, columns_done + _COLUMNS_PER_PASS):
                band_top = row_starts + column
                word = self.words[
                    self.symbols[col_starts + column] * self.row_bytes + (band_top >> 3)
                ]
                match_mask = word >> (band_top & 7).view(np.uint64)
                diag_zero = (
                    (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                    | match_mask
                    | vert_neg
                )
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                diag_shifted = diag_zero >> one
                vert_pos = (diag_zero & vert_pos) | ~(diag_shifted | horiz_pos)
                vert_neg = diag_shifted & horiz_pos
                remaining_edits -= ((diag_zero & target_bit) == 0) & (
                    column < num_columns
                )
            columns_done += _COLUMNS_PER_PASS
            is_candidate[pairs[remaining_edits < 0]] = False
            active = np.flatnonzero(
                (remaining_edits >= 0) & (num_columns > columns_done)
            )
            state = (
                pairs,
                col_starts,
                row_starts,
                num_columns,
                remaining_edits,
                target_bit,
                vert_pos,
                vert_neg,
            )
            (
                pairs,
                col_starts,
                row_starts,
                num_columns,
                remaining_edits,
                target_bit,
                vert_pos,
                vert_neg,
            ) = (array[active] for array in state)
        return is_candidate
