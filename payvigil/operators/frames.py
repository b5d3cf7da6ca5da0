"""Helpers for combining DataFrames and building SQL column expressions."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_JOIN_CHAIN = 8


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None inputs and filling missing columns with null."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    )


def join_wide(
    base_df: DataFrame, right_dfs: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left-join multiple DataFrames, each with one row per `join_key`, onto `base_df`.

    Above 100 columns, Spark disables whole-stage codegen and copies every column at each join. To avoid this, each
    DataFrame's columns are packed into one array per data type and unpacked after the last join. Packing prevents
    column pruning, so `base_df` is packed only for long join chains.
    """
    select_exprs: dict[str, str] = dict(
        zip(base_df.columns, quote_identifiers(base_df.columns))
    )

    def pack_columns(df: DataFrame, index: int) -> DataFrame:
        arrays = defaultdict(list)
        for name, dtype in df.drop(join_key).dtypes:
            alias = f"`{dtype} {index}`"
            select_exprs[name] = f"get({alias}, {len(arrays[alias])}) AS `{name}`"
            arrays[alias].append(name)
        array_exprs = (
            f"array({', '.join(quote_identifiers(names))}) AS {alias}"
            for alias, names in arrays.items()
        )
        return df.selectExpr(join_key, *array_exprs)

    joined_df = (
        pack_columns(base_df, 0) if len(right_dfs) >= _LONG_JOIN_CHAIN else base_df
    )
    for index, right_df in enumerate(right_dfs, start=1):
        joined_df = joined_df.join(pack_columns(right_df, index), join_key, "left")
    return joined_df.selectExpr(*select_exprs.values())


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a no-op generator so that downstream operators are compiled into a separate method.

    Whole-stage codegen fuses a chain of projections into one method, and the JVM does not JIT-compile huge methods.
    """
    return df.select("*", F.explode(F.array(F.lit(0))).alias("_once")).drop("_once")


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names for `selectExpr`, which is much faster than `select` for many columns."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def extract_identifiers(expressions: Iterable[str]) -> frozenset[str]:
    """Return the identifiers in SQL expressions, ignoring single-quoted string literals."""
    return frozenset(re.findall(r"\w+", re.sub(r"'[^']*'", "", " ".join(expressions))))


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of alias to SQL expression into aliased columns."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def explode_rows(rows: Sequence[Mapping[str, Column | str | int]]) -> Column:
    """Build a generator for `select` that explodes each input row into `rows`. Non-Column values become literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
