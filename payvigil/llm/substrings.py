"""Exact substring deduplication using super-k-mer partitioning.

A window is a sequence of consecutive words, and its minimiser is its short n-gram with the lowest hash. Identical
windows have the same minimiser, so partitioning by it puts them in the same bucket. Adjacent windows usually share a
minimiser and are shuffled as one string, a super-k-mer, so each word is shuffled about three times instead of once per
window. Within a bucket, windows are sorted by content, so hash collisions cannot affect the result.

Three techniques limit bucket skew. Identical super-k-mers in a batch are deduplicated map-side, and only the first
one's text is shuffled. N-grams that are very frequent in a sample are excluded as minimisers. Windows containing only
such n-grams are salted across many buckets; each bucket emits its earliest occurrence as a candidate, and a second
stage compares those few candidates by content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvigil.llm.arrays import (
    sizes_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    ngram_hashes,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    run_slices,
    splitmix64,
    split_batches,
    split_space_terminated,
    split_words,
)
from payvigil.llm.columns import (
    ROW_KEY_COLUMNS,
    doc_id,
    row_key_columns,
    sanitized_text,
)
from payvigil.sources.scratch import materialize

MINIMISER_WORDS = 4
MAX_COMMON_NGRAMS = 1_000_000

_BATCH_BYTES = 4 << 20
_WORDS_PER_SHUFFLE_BATCH = 3 << 20
_SHUFFLE_BYTES_PER_INPUT_BYTE = 3
_COMMON_NGRAM_MIN_SAMPLES = 16
_NO_MINIMISER = np.iinfo(np.int64).max

# A run of consecutive windows in one document. Its text is shuffled with it unless it is already marked `repeated`.
_RUN_DTYPE = np.dtype(
    [
        ("place", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("repeated", "?"),
        ("salted", "?"),
    ]
)


def remove_repeats(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or a smaller start offset in the same text. Duplicates are detected on the input,
    not on the text left after removal. Returns `doc_id`, `n_words`, `n_removed`, `removed` (zero-based, end-exclusive
    word spans) and `text` (the remaining words, joined by single spaces). A bucket holds about `bucket_bytes` of text.

    Nothing is removed from null or empty texts, or those shorter than `window`. Rows with the same id and text count as
    one document, not as duplicates of each other. Different texts with the same id, or a null id, are ordered by a
    checksum.
    """

    def remove_spans_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, split_batches(batches, _BATCH_BYTES))

    texts = docs.select(doc_id(), *row_key_columns(), sanitized_text().alias("text"))
    spans = _find_repeated_spans(texts.drop("doc_id"), window, bucket_bytes)
    spans_by_doc = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_doc, ROW_KEY_COLUMNS, "left").select(
        "doc_id", "text", "spans"
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    return texts_with_spans.mapInArrow(remove_spans_from_batches, schema)


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the word spans covered by repeated windows. Spans may overlap."""
    spark = texts.sparkSession
    ngram = min(MINIMISER_WORDS, window)
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        4 * partitions,
        math.ceil(_SHUFFLE_BYTES_PER_INPUT_BYTE * corpus_bytes / bucket_bytes),
    )
    # A super-k-mer takes about 200 bytes, so an n-gram is common once it would fill a fifth of a bucket.
    common_ngrams = spark.sparkContext.broadcast(
        _find_common_ngrams(texts, ngram, min_documents=bucket_bytes / 1000)
    )

    def emit_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(
            split_batches(batches, _BATCH_BYTES), TaskContext.get().partitionId() << 32
        ):
            yield from _super_kmers(
                batch, number, window, ngram, common_ngrams.value, buckets
            )

    def find_repeats(payloads: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(payloads, window)

    payloads = texts.mapInArrow(
        emit_super_kmers, "bucket long, runs binary, words binary"
    )
    schema = "place long, variant int, start int, end int, finalist binary"
    spans = materialize(
        payloads.groupBy("bucket").applyInArrow(find_repeats, schema),
        compression="zstd",
    )
    rank = F.rank().over(
        Window.partitionBy("finalist").orderBy(*ROW_KEY_COLUMNS, "start")
    )
    salted_repeats = (
        spans.filter("finalist IS NOT NULL")
        .withColumn("turn", rank)
        .filter("turn > 1")
        .drop("turn")
    )
    return spans.filter("finalist IS NULL").unionByName(salted_repeats).drop("finalist")


def _ngram_ranks(word_hashes: np.ndarray, ngram: int) -> np.ndarray:
    return ngram_hashes(word_hashes, ngram).view(np.int64)


def _find_common_ngrams(
    texts: DataFrame, ngram: int, min_documents: float
) -> np.ndarray:
    """Return sorted hashes of up to `MAX_COMMON_NGRAMS` frequent n-grams. They affect partitioning, not the result."""

    def emit_distinct_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            words = split_words(batch["text"])
            starts, doc_indices = words.windows(ngram)
            ngrams = pa.table(
                {
                    "owner": doc_indices,
                    "rank": _ngram_ranks(words.hashes(), ngram)[starts],
                }
            )
            yield from ngrams.group_by(["owner", "rank"], use_threads=False).aggregate(
                []
            ).select(["rank"]).to_batches()

    sample = texts.select("text").sample(
        fraction=min(1.0, _COMMON_NGRAM_MIN_SAMPLES / min_documents), seed=0
    )
    counts = (
        sample.mapInArrow(emit_distinct_ngrams, "rank long").groupBy("rank").count()
    )
    top = (
        counts.filter(F.col("count") >= _COMMON_NGRAM_MIN_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(MAX_COMMON_NGRAMS)
    )
    return np.sort(np.append(top.toArrow()["rank"].to_numpy(), _NO_MINIMISER))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _super_kmers(
    batch: pa.RecordBatch,
    number: int,
    window: int,
    ngram: int,
    common_ngrams: np.ndarray,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Group a batch's windows into super-k-mers and yield them as serialized per-bucket payloads.

    The batch `number` is stable across task retries and determines the salt and the bucket for runs deduplicated
    map-side. Using sqrt(`buckets`) salts roughly balances a window's copies per bucket and its second-stage candidates.
    """
    _, unique_rows = np.unique(
        np.column_stack([batch[name] for name in ROW_KEY_COLUMNS]),
        axis=0,
        return_index=True,
    )
    batch = batch.take(unique_rows)
    salt = int(splitmix64(np.array([number]))[0])

    words = split_words(batch["text"])
    starts, doc_indices = words.windows(window)
    hashes = words.hashes()
    ranks = _ngram_ranks(hashes, ngram)
    ranks[common_ngrams[np.searchsorted(common_ngrams, ranks)] == ranks] = _NO_MINIMISER
    keys = _sliding_min(ranks, window - ngram + 1)[starts]
    if (salted := keys == _NO_MINIMISER).any():
        keys[salted] = _ngram_ranks(hashes, window)[starts[salted]] ^ (
            salt % math.isqrt(buckets)
        )

    run_starts = np.flatnonzero(
        run_start_mask(keys) | run_start_mask(salted) | run_start_mask(doc_indices)
    )
    first_words = starts[run_starts]
    run_doc_indices = doc_indices[run_starts]
    all_runs = np.zeros(len(run_starts), _RUN_DTYPE)
    for name in ROW_KEY_COLUMNS:
        all_runs[name] = batch[name].to_numpy()[run_doc_indices]
    all_runs["start"] = first_words - words.bounds[run_doc_indices]
    all_runs["windows"] = np.diff(run_starts, append=len(starts))
    all_runs["salted"] = salted[run_starts]
    bucket = (splitmix64(keys[run_starts]) % np.uint64(buckets)).astype(np.int64)

    sizes = all_runs["windows"] + (window - 1)
    for chunk in chunk_by_size(sizes, _WORDS_PER_SHUFFLE_BATCH):
        passages = _extract_passages(words.spaced, first_words[chunk], sizes[chunk])
        runs = all_runs[chunk]
        runs["repeated"] = repeated = _duplicate_mask(
            passages.dictionary_encode().indices.to_numpy(), runs
        )
        # Merge adjacent duplicate runs within a document, so a fully duplicated document needs only one run.
        heads = np.flatnonzero(
            ~repeated
            | run_start_mask(repeated)
            | run_start_mask(run_doc_indices[chunk])
        )
        runs["windows"][heads] = np.add.reduceat(runs["windows"], heads)
        yield _serialize_runs(
            runs[heads],
            passages.take(heads),
            np.where(repeated, salt % buckets, bucket[chunk])[heads],
        )


def _extract_passages(
    words: pa.Array, first_words: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Concatenate each range of space-terminated words into one string."""
    data, word_offsets = to_bytes_and_offsets(
        words.take(concat_ranges(first_words, sizes))
    )
    return from_bytes_and_offsets(data, word_offsets[sizes_to_offsets(sizes)])


def _duplicate_mask(content_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the runs whose content also occurs at an earlier position."""
    order = np.lexsort(
        (positions["start"], positions["variant"], positions["place"], content_ids)
    )
    is_group_start = run_start_mask(content_ids[order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return np.any(
        [
            positions[name] != positions[name][earliest]
            for name in (*ROW_KEY_COLUMNS, "start")
        ],
        axis=0,
    )


def _serialize_runs(
    runs: np.ndarray, passages: pa.Array, bucket: np.ndarray
) -> pa.RecordBatch:
    """Serialize runs to one compressed row per bucket, stored by byte plane since most planes are nearly constant."""
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs[order], bucket[order]
    data, offsets = to_bytes_and_offsets(passages.take(order[~runs["repeated"]]))
    offsets = offsets[sizes_to_offsets(~runs["repeated"])]
    planes = runs.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize)
    compress = zstandard.ZstdCompressor(level=3).compress
    parts = run_slices(bucket)
    return pa.record_batch(
        {
            "bucket": bucket[[part.start for part in parts]],
            "runs": [compress(planes[part].T.tobytes()) for part in parts],
            "words": [
                compress(data[offsets[part.start] : offsets[part.stop]])
                for part in parts
            ],
        }
    )


def _deserialize_runs(payloads: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Deserialize a bucket's payloads into runs and their words."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(compressed), np.uint8)
        for compressed in payloads["runs"].to_pylist()
    ]
    runs = np.frombuffer(
        b"".join(
            plane.reshape(_RUN_DTYPE.itemsize, -1).T.tobytes() for plane in planes
        ),
        _RUN_DTYPE,
    )
    data = np.frombuffer(
        b"".join(map(decompress, payloads["words"].to_pylist())), np.uint8
    )
    return runs, split_space_terminated(data)


def _find_repeats_in_bucket(payloads: pa.Table, window: int) -> pa.Table:
    """Return the spans repeated within a bucket, plus the remaining salted windows with their text in `finalist`."""
    runs, words = _deserialize_runs(payloads)
    word_ids = words.dictionary_encode().indices.to_numpy()
    unresolved = runs[~runs["repeated"]]
    first_words = sizes_to_offsets(unresolved["windows"] + (window - 1))[:-1]
    starts = concat_ranges(first_words, unresolved["windows"])

    def find_run_indices(window_starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(first_words, window_starts, side="right") - 1

    def to_runs(
        window_starts: np.ndarray, n_windows: np.ndarray | int = 1
    ) -> np.ndarray:
        run_indices = find_run_indices(window_starts)
        result = unresolved[run_indices]
        result["start"] += window_starts - first_words[run_indices]
        result["windows"] = n_windows
        return result

    # A window with a unique hash cannot be a duplicate. The rest are sorted and compared by content.
    hashes = ngram_hashes(splitmix64(word_ids), window)[starts]
    _, groups, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
    hash_matches = starts[sizes[groups] > 1]
    window_words = np.column_stack(
        [word_ids[hash_matches + offset] for offset in range(window)]
    )
    _, content_ids = np.unique(
        window_words.view(f"V{window_words.itemsize * window}").ravel(),
        return_inverse=True,
    )

    dups = hash_matches[_duplicate_mask(content_ids, to_runs(hash_matches))]
    run_starts = np.flatnonzero(
        run_start_mask(dups - np.arange(len(dups)))
        | run_start_mask(find_run_indices(dups))
    )
    repeats = np.concatenate(
        [
            runs[runs["repeated"]],
            to_runs(dups[run_starts], np.diff(run_starts, append=len(dups))),
        ]
    )

    candidates = np.setdiff1d(
        starts[np.repeat(unresolved["salted"], unresolved["windows"])],
        dups,
        assume_unique=True,
    )
    passages = _extract_passages(words, candidates, np.full_like(candidates, window))
    return pa.concat_tables(
        [
            _build_span_table(repeats, window, pa.nulls(len(repeats))),
            _build_span_table(to_runs(candidates), window, passages),
        ]
    )


def _build_span_table(
    runs: np.ndarray, window: int, candidate_texts: pa.Array
) -> pa.Table:
    columns = {
        name: np.ascontiguousarray(runs[name]) for name in (*ROW_KEY_COLUMNS, "start")
    }
    ends = runs["start"] + runs["windows"] + (window - 1)
    return pa.table(
        columns | {"end": ends, "finalist": candidate_texts.cast(pa.binary())}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    spans = batch["spans"].flatten()
    offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            spans.field(key).to_numpy() + offsets, minlength=len(words.spaced) + 1
        )
        for key in ("start", "end")
    )
    covered = np.cumsum(start_counts - end_counts)[:-1] > 0

    removed = np.flatnonzero(covered)
    doc_indices = np.searchsorted(words.bounds, removed, side="right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(removed - np.arange(len(removed))) | run_start_mask(doc_indices)
    )
    starts = removed[run_starts] - words.bounds[doc_indices[run_starts]]
    merged = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(removed))], ["start", "end"]
    )

    n_removed_before = np.searchsorted(removed, words.bounds)
    data, kept_offsets = to_bytes_and_offsets(words.spaced.filter(~covered))
    cleaned_texts = from_bytes_and_offsets(
        data, kept_offsets[words.bounds - n_removed_before]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(n_removed_before),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(removed[run_starts], words.bounds).astype(np.int32),
                merged,
            ),
            "text": pa.array(
                [text[:-1] for text in cleaned_texts.to_pylist()], pa.binary()
            ).cast(pa.string()),
        }
    )
