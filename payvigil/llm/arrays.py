"""Vectorised NumPy helpers for processing Arrow batches of text inside a Spark task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive items into chunks totalling about `limit`. Only a chunk's last item may cross the limit."""
    return run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def chunk_texts(texts: pa.Array, max_bytes: int) -> list[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `max_bytes` of `text` to bound per-batch memory usage."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], max_bytes):
            yield batch[chunk]


def release_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(results: Iterable) -> Iterator:
    """Yield a task's `results`, calling `release_memory` after each one is produced and at the end.

    Spark reuses Python workers, so later tasks would otherwise inherit this task's peak memory usage.
    """
    for result in results:
        release_memory()
        yield result
        del result
    release_memory()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def deterministic_random_uint64(count: int, namespace: str, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return splitmix64(
        np.arange(count, dtype=np.uint64)
        + np.uint64(xxhash.xxh64_intdigest(namespace.encode(), seed))
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_space_terminated(data: np.ndarray) -> pa.Array:
    """Split a buffer of words that each end in a single space, keeping the trailing spaces."""
    return from_bytes_and_offsets(
        data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    )


class TokenizedTexts(NamedTuple):
    """A flat array of space-terminated words from several texts, with each text's offsets into that array."""

    spaced: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        encoded = self.spaced.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every window of `size` words that fits within one text."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    data, offsets = to_bytes_and_offsets(texts)
    data = np.insert(data, offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))
    is_separator = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_ends = np.flatnonzero(is_separator[1:] & ~is_separator[:-1]) + 1
    data[word_ends], is_separator[word_ends] = SPACE, False
    return TokenizedTexts(
        split_space_terminated(data[~is_separator]), np.searchsorted(word_ends, offsets)
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each sliding window of `ngram_size` hashes into one n-gram hash."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        combined *= np.uint64(0xD1342543DE82EF95)
        combined += hashes[shift : shift + count]
    return splitmix64(combined)
