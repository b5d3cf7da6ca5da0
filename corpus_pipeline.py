"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a session, the previous stage's output, and the data directory. Its result is written to Parquet and
read back, so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.llm.credentials import redact_secrets
from payvigil.llm.jaccard import JaccardJoin
from payvigil.llm.language import train_language_model
from payvigil.llm.queries import (
    ids_checksum,
    read_documents,
    build_standard_mix,
    build_standard_packing,
)
from payvigil.session import session_builder
from payvigil.sources import files
from payvigil.sources.scratch import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a language in the `lang` labels.

    Individual labels may be null. If all labels are null, no language is learned and the result is empty.
    """
    return train_language_model(docs).keep_known(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping the smallest id in each group (nulls last)."""
    return JaccardJoin().deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows and recompute `n_chars`, which is null for null text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight. Upsampled rows keep their id."""
    return build_standard_mix(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into sequences. Null text becomes one end token."""
    return build_standard_packing(docs).withColumn(
        "ids_crc32", ids_checksum(F.col("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage to a new directory in `output` (default: scratch space)."""
    output = output or scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(files.join(output, name))
        docs = spark.read.parquet(files.join(output, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="gets one new folder per stage")
    arguments = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.output,
    )
