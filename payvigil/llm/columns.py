"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns from `row_key_columns`, used to identify and sort documents.
ROW_KEY_COLUMNS = ["place", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key_columns() -> list[Column]:
    """Return a non-null composite join key: the id, and a text hash to distinguish texts that share an id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "place"
        ),
        F.hash(sanitized_text()).alias("variant"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the original columns in a `row` struct to avoid column name collisions."""
    return docs.select(*row_key_columns(), F.struct("*").alias("row"))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
