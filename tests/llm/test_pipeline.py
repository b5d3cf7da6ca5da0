from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_multiset,
)


def run_stages(spark, data_dir, rows) -> dict:
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    return {
        name: spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_every_stage_takes_effect(spark, tmp_path):
    rng = Random(20)
    languages = enumerate(["aa", "bb"] * 30)
    clean_rows = [
        (doc_id, generate_text(rng, 150, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in languages
    ]
    # The token is a dummy value, not a real secret.
    secret_row = (102, f"{generate_text(rng, 80)} token=madeUpForThisTest", "aa", "s0")
    unknown_lang_row = (103, "чужой язык " * 9, None, "s0")
    injected_rows = [
        (100, *clean_rows[0][1:]),
        (101, f"{clean_rows[1][1]} zu", "bb", "s1"),
        secret_row,
        unknown_lang_row,
    ]
    outputs = run_stages(
        spark, tmp_path, clean_rows + injected_rows + edge_case_rows(3000)
    )
    ids_by_stage = {
        name: {row.doc_id for row in df.select("doc_id").collect()}
        for name, df in outputs.items()
    }

    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    assert [df.dtypes == input_dtypes for df in outputs.values()] == [True] * 4 + [
        False
    ]
    assert ids_by_stage["language_id"] >= {*range(60), 100, 101, 102, 9006, 9007, None}
    assert not ids_by_stage["language_id"] & {103, 9000, 9001, 9002, 9004}
    assert to_multiset(outputs["near_duplicates"].select("doc_id")) == to_multiset(
        zip(ids_by_stage["language_id"] - {100, 101})
    )
    (redacted_row,) = (
        outputs["secret_scan"].exceptAll(outputs["near_duplicates"]).collect()
    )
    assert redacted_row.text == secret_row[1].replace(
        "madeUpForThisTest", "[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)

    mix_input_and_output = (
        outputs[name].collect() for name in ("secret_scan", "source_mix")
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in mix_input_and_output
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert to_multiset(
        outputs["packing"].filter("start = 0").select("doc_id")
    ) == to_multiset(outputs["source_mix"].select("doc_id"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, name, stage):
    assert stage(spark, make_documents_df(spark, edge_case_rows()), "").count() > 0


def test_empty_table(spark, tmp_path):
    assert [df.count() for df in run_stages(spark, tmp_path, []).values()] == [0] * 5
