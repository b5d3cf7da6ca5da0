"""Report queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.llm.credentials import STRONG_KINDS, find_secrets
from payvigil.llm.edit_embedding import EditEmbedding
from payvigil.llm.jaccard import JaccardJoin
from payvigil.llm.language import train_language_model
from payvigil.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from payvigil.llm.packing import pack_documents
from payvigil.llm.quality import QualityRules
from payvigil.llm.substrings import remove_repeats
from payvigil.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGETS = (0.15, 0.5, 1.5)
MAX_REPEATS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

# DuckDB SQL equivalent of `repeated_passages`. The tests compare the two.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS all_words FROM documents
), words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan the data mix for a full run, plus two smaller nested mixes for trial runs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGETS, MAX_REPEATS
    )


def build_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens and return one row per document chunk.

    The tokenizer is loaded from `tokenizer_dir`, falling back to $TOKENIZER_DIR.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(directory, TOKENIZER_FILE), END_OF_DOCUMENT
    )


def ids_checksum(ids: Column) -> Column:
    """Return the CRC-32 of token ids encoded as little-endian uint32, so a data loader can verify a chunk."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy().astype("<u4")
        return pa.array(
            [
                zlib.crc32(values[low:high])
                for low, high in pairwise(lists.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return checksum(ids)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the labels and holding out the rest to evaluate."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = train_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "match_length"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, its distances to the nearest language, and whether it passes the filter."""
    return QualityRules().judge(read_documents(spark, data_dir))


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of texts within a small character edit distance."""
    return EditEmbedding().classes(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the full mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_documents(spark, data_dir)).report()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return (
        JaccardJoin()
        .classes(read_documents(spark, data_dir))
        .select("doc_id", "class_id", "n_links")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of those in `STRONG_KINDS`.

    Spans of these kinds cover the full pattern match, so an assignment's span starts at the variable name.
    """

    def expand_span(span: Column, index: Column) -> Column:
        strong_rank = F.array_position(F.lit(list(STRONG_KINDS)), span["kind"])
        start = F.when(strong_rank > 0, span["match_start"]).otherwise(span["start"])
        rank = F.when(strong_rank > 0, strong_rank).otherwise(
            len(STRONG_KINDS) + 1 + index
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = find_secrets(read_documents(spark, data_dir))
    return detections.withColumn(
        "spans", F.sort_array(F.transform("spans", expand_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = build_standard_packing(read_documents(spark, data_dir))
    return chunks.withColumn("ids", ids_checksum(F.col("ids"))).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the remaining text."""
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
