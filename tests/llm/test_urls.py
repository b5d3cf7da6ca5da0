"""Test URL classification. All hosts and URLs are fictitious."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest

from payvigil.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import assert_native, to_multiset, with_conflicting_columns

RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]
BLOCK_ALL = UrlModel([0.0], 5.0)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def labelled(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "url string, blocked boolean")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, BLOCK),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, BLOCK),
        "x://É.org/a\nb/http://c.com/": ("É.org", "/a\nb/http://c.com/", None, BLOCK),
        "http://a.org/" + "😀" * 100_000: ("a.org", "/" + "😀" * 100_000, None, BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    classified_df = classify_urls(make_pages_df(spark, rows), BLOCK_ALL, RULES)
    assert to_multiset(classified_df.drop("block_probability")) == to_multiset(
        (page_id, *expected[url]) for page_id, url in rows
    )
    assert_native(classified_df)


def test_held_out_accuracy_with_host_and_path_features(spark):
    hosts = ["casino", "pills", "library", "garden", "weather", "museum"]
    urls = [
        (
            f"https://{host}{i}.example.org/{path_segment}/{i}",
            host in hosts[:2] or path_segment == "popunder",
        )
        for host, path_segment, i in product(
            hosts, ["popunder", "news", "casino-history", "docs"], range(25)
        )
    ]
    Random(15).shuffle(urls)
    model = train_url_model(
        labelled(spark, [*urls[:450], (None, False), ("http://x/", None)]),
        max_examples=300,
    )
    predictions = (
        classify_urls(
            make_pages_df(spark, enumerate(url for url, _ in urls[450:])), model
        )
        .sort("page_id")
        .collect()
    )
    assert [row.verdict == BLOCK for row in predictions] == [
        blocked for _, blocked in urls[450:]
    ]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True, True, None], BLOCK)]
)
def test_fewer_than_two_classes(spark, labels, verdict):
    model = train_url_model(
        labelled(spark, [("http://a.org/", label) for label in labels])
    )
    assert (
        classify_urls(make_pages_df(spark, [(1, "http://b.org/")]), model)
        .first()
        .verdict
        == verdict
    )


def test_first_rule_takes_precedence_on_tie(spark):
    rules = [Rule(ALLOW, "org"), Rule(BLOCK, "org")]
    assert (
        classify_urls(make_pages_df(spark, [(1, "http://b.org/")]), BLOCK_ALL, rules)
        .first()
        .verdict
        == ALLOW
    )


def test_empty_table(spark):
    assert classify_urls(make_pages_df(spark, []), BLOCK_ALL, RULES).collect() == []
