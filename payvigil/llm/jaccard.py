"""Near-duplicate detection by Jaccard similarity of word n-grams, using MinHash LSH and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.llm.arrays import (
    sizes_to_offsets,
    ngram_hashes,
    deterministic_random_uint64,
    with_memory_release,
    splitmix64,
    split_words,
    chunk_texts,
)
from payvigil.llm.banding import (
    BLOCK_TEXTS,
    keep_first_per_cluster,
    pairwise_intersection_sizes,
    cluster_similar_documents,
)
from payvigil.llm.columns import ROW_KEY_COLUMNS, sanitized_text

_BATCH_BYTES = 1 << 20


class JaccardJoin(NamedTuple):
    """Links documents whose sets of `ngram` consecutive words have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability,
    using at most `max_hashes` MinHash values. Every link is verified on the full sets, or inferred from two such
    checks by the triangle inequality, so there are no false positives. Each task compares two blocks of about
    `block_texts` texts.

    A text with fewer than `ngram` words forms a single n-gram, so it only matches texts with the same words. Null,
    empty and blank texts are all treated as duplicates of each other. Repeated rows also count as duplicates.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = BLOCK_TEXTS
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a cluster: a connected component of linked documents, identified by its smallest id.

        Returns `doc_id`, `class_id`, `class_size`, `n_links` (links to other rows) and `is_first` (within the cluster).
        """
        return self._classes(docs, count_links=True).drop(*ROW_KEY_COLUMNS)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, preserving all columns."""
        return keep_first_per_cluster(docs, self._classes(docs, count_links=False))

    def _classes(self, docs: DataFrame, count_links: bool) -> DataFrame:
        bands, rows = choose_banding(self.threshold, self.recall, self.max_hashes)
        multipliers = (
            deterministic_random_uint64(bands * rows, "minhash", self.seed)
            .astype(np.uint32)
            .reshape(bands, rows)
            | 1
        )
        ngram = self.ngram

        def sketch_batch(texts: pa.Array) -> pa.Array:
            chunks = chunk_texts(texts, _BATCH_BYTES)
            return pa.concat_arrays(
                [
                    _compute_minhash_sketches(texts[chunk], ngram, multipliers)
                    for chunk in chunks
                ]
            )

        @F.arrow_udf("digest binary, bands array<long>")
        def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return with_memory_release(map(sketch_batch, batches))

        verify = partial(_similar_enough, ngram=ngram, threshold=self.threshold)
        verify_half_distance = (
            partial(verify, threshold=(1 + self.threshold) / 2) if count_links else None
        )
        return cluster_similar_documents(
            docs,
            sketch(sanitized_text()),
            verify,
            self.block_texts,
            verify_half_distance,
        )


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return (bands, rows per band) that reach `recall` at `threshold`, maximizing rows to reduce false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        collision_prob = threshold**rows
        if 1 - (1 - collision_prob) ** (max_hashes // rows) >= recall:
            return (
                1
                if collision_prob == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


def _build_ngram_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as a sorted, non-empty array of 64-bit hashes."""
    words = split_words(texts)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, ngram)
    ngram_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < ngram:
            ngram_sets.append(ngram_hashes(word_hashes[start:end], end - start))
        else:
            sorted_ngrams = np.sort(ngrams[start : end - ngram + 1])
            ngram_sets.append(
                sorted_ngrams[np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])]
            )
    return ngram_sets


def _compute_minhash_sketches(
    texts: pa.Array, ngram: int, multipliers: np.ndarray
) -> pa.Array:
    ngram_sets = _build_ngram_sets(texts, ngram)
    hashes = np.concatenate(ngram_sets).astype(np.uint32) | 1
    starts = sizes_to_offsets([len(ngrams) for ngrams in ngram_sets])[:-1]
    band_keys = np.empty((len(ngram_sets), len(multipliers)), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        key = splitmix64(np.full(len(ngram_sets), band))
        for multiplier in band_multipliers:
            key = splitmix64(key ^ np.minimum.reduceat(hashes * multiplier, starts))
        band_keys[:, band] = key
    digests = pa.array(
        [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets], pa.binary()
    )
    offsets = np.arange(len(ngram_sets) + 1, dtype=np.int32) * len(multipliers)
    band_lists = pa.ListArray.from_arrays(offsets, band_keys.view(np.int64).ravel())
    return pa.StructArray.from_arrays([digests, band_lists], ["digest", "bands"])


def _similar_enough(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int, threshold: float
) -> np.ndarray:
    ngram_sets = _build_ngram_sets(texts, ngram)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    intersection_sizes = pairwise_intersection_sizes(
        np.concatenate(ngram_sets),
        np.repeat(np.arange(len(ngram_sets)), sizes),
        len(ngram_sets),
    )[left, right]
    return (
        intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
        >= threshold
    )
