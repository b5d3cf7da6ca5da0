"""Test how much memory a Python worker retains between tasks, using synthetic text."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from payvigil.llm.packing import _tokenize_into_pieces
from payvigil.llm.queries import TOKENIZER_FILE


def anonymous_rss_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_tokenization_task_releases_unused_memory(spark, monkeypatch):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text")
    )
    captured_funcs = []
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda df, func, schema: captured_funcs.append(func),
    )
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    _tokenize_into_pieces(docs_df, tokenizer_json, 1, 2048, np.dtype("<u2"))
    batch = pa.record_batch({"doc_id": np.arange(4000), "text": [" the" * 1000] * 4000})

    assert sum(map(len, captured_funcs[0](iter([batch])))) == 4000
    rss_after_task_mb = anonymous_rss_mb()
    pa.default_memory_pool().release_unused()
    assert rss_after_task_mb - anonymous_rss_mb() < 10
