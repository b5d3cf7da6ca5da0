from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from payvigil.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    assert_native,
    make_documents_df,
    edge_case_rows,
    to_multiset,
    extract_words,
)


def make_corpus() -> list[tuple]:
    rng = Random(14)
    sources = rng.choices(["hot", "Zoo", "é", "small", None], [50, 20, 20, 1, 9], k=600)
    return [
        (doc_id, "w " * rng.randrange(60), "aa", source)
        for doc_id, source in enumerate(sources)
    ] + edge_case_rows(900)


def test_targets_match_hand_computed_values(spark):
    sizes = {"a": 10, "b": 100, "c": 100, "d": 40, "e": 0, None: 150}
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "w " * size, "aa", source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    report_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), [1.5], max_repeats=2
    ).report()
    # Of the 600-word budget, a, d and e are capped immediately and b after one redistribution; c and null split the remaining 300.
    targets = {row.source: row.target for row in report_df.collect()}
    assert targets == {"a": 20, "b": 200, "c": 150, "d": 80, "e": 0, None: 150}


@pytest.mark.parametrize("bucket_bits", [3, 12])
def test_bucketed_sampling_matches_sorting_by_random_draw(
    spark, as_if_huge, bucket_bits
):
    docs_df = make_documents_df(spark, make_corpus())
    mix = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        [0.3, 1.5],
        max_repeats=2,
        bucket_bits=bucket_bits,
    )
    draws = dict(mix.sizes.select("doc_id", "draw").collect())
    copies_by_budget = {}
    for budget in mix.budgets:
        report_rows, by_source = mix.report(budget).collect(), defaultdict(
            lambda: defaultdict(list)
        )
        assert to_multiset(row[:2] for row in report_rows) == to_multiset(
            (row[0], len(extract_words(row[1]))) for row in make_corpus()
        )
        for row in sorted(report_rows, key=lambda row: draws[row.doc_id]):
            by_source[row.source, row.source_size, row.target][row.doc_id].append(row)
        for (_, source_size, target), rows_by_doc_id in by_source.items():
            ordered_sizes = [
                sum(row.size for row in rows) for rows in rows_by_doc_id.values()
            ]
            min_error = min(
                abs(running_total - round(target))
                for running_total in accumulate(ordered_sizes * 2, initial=0)
            )
            assert source_size == sum(ordered_sizes)
            assert (
                abs(
                    sum(row.taken for rows in rows_by_doc_id.values() for row in rows)
                    - round(target)
                )
                == min_error
            )
        copies_by_budget[budget] = {row.doc_id: row.copies for row in report_rows}
    assert all(
        copies_by_budget[0.3][doc_id] <= copies <= 2
        for doc_id, copies in copies_by_budget[1.5].items()
    )
    assert_native(mix.report())


def test_sample_matches_report_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_corpus())
    repartitioned_df = make_documents_df(spark, make_corpus()[::-1], partitions=5)
    weights_by_source = {"hot": 1.0, None: 3.0, "Zoo": 0.0, "é": None, "unseen": 9.0}
    weights_df = spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight double"
    )
    report_rows = plan_mix(docs_df, weights_df, [0.5], max_repeats=3).report().collect()
    sample_df = plan_mix(repartitioned_df, weights_df, [0.5], max_repeats=3).sample(
        repartitioned_df
    )
    assert sample_df.columns == docs_df.columns
    assert to_multiset(sample_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in report_rows for _ in range(row.copies)
    )
    assert {row.source for row in report_rows if row.taken} == {"hot", None}


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ", "aa", "web")]], ids=["no rows", "no words"]
)
def test_empty_table_or_blank_documents(spark, rows):
    docs_df = make_documents_df(spark, rows)
    report_df = (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
        .report()
        .select("doc_id", "target", "taken")
    )
    assert to_multiset(report_df) == to_multiset((row[0], 0, 0) for row in rows)
