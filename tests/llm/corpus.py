"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row place variant key draw size count words word spans start end gaps tail guess score kept copies length rank "
    "group bucket node bands digest sketch ids target classes uses host path rule verdict is_first offset weight"
).split()

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ein ver ach ber keit zu".split(),
}
COMMON_WORDS = {"aa": "a na to i we".split(), "bb": "der die und im es".split()}


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(COMMON_WORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with null, empty, blank, short, non-ASCII and long texts, null and extreme ids, and a duplicate."""
    rng = Random(99)
    duplicate_row = (9007, generate_text(rng, 70), "aa", "web")
    return [
        (9000, None, "aa", "web"),
        (9001, "", None, None),
        (9002, " \t\r\n\x0b\x0c ", "aa", None),
        (9003, "one", None, "web"),
        (9004, "12 34 -- 56", "bb", ""),
        (9005, "ünï\u00a0cödé 😀😀 漢字\u2003かな \x00 x\x1cy", None, "web"),
        (9006, generate_text(rng, long_text_words), "aa", "books"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 60), "aa", "web"),
        (-(2**63), generate_text(rng, 55, "bb"), "bb", "web"),
        (2**62 + 1, generate_text(rng, 55, "bb"), "bb", "web"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text, lang, source) rows, plus conflicting columns. Trailing fields are optional."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "odd. name")}
    )


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def component_ids(
    rows: Sequence[tuple], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, where `edges` are pairs of row indices."""
    components = [{index} for index in range(len(rows))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min((rows[index][0] for index in component), key=id_order)
        for component in components
    ]


def assert_native(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
