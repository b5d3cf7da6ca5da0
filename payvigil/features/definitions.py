"""Types and helpers for declaring features.

A feature is either an `AggregateFeature`, a per-user SQL aggregate over the rows of a `Grain`, or a `DerivedFeature`
computed from other features. Features with the same grain are aggregated together, wherever they are declared.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.features.attempts import REGISTRATION_COLUMNS, History, aggregate_attempts
from payvigil.operators.categories import stack_categories
from payvigil.operators.frames import to_aliased_columns, extract_identifiers
from payvigil.operators.quantiles import quantile_sql, with_cumulative_counts


@dataclass(frozen=True)
class AggregateFeature:
    """A per-user SQL aggregate. `default` is used when the result is null or the user has no rows."""

    grain: Grain
    sql: str
    default: str = "0"


@dataclass(frozen=True)
class DerivedFeature:
    """A feature that `column` computes from the features and user columns in `inputs`, after defaults are applied."""

    column: Callable[[], Column]
    inputs: frozenset[str]


Feature = AggregateFeature | DerivedFeature


class Grain:
    """The granularity of the rows that features aggregate over. The base class has one row per attempt."""

    def agg(self, sql: str, default: str = "0") -> AggregateFeature:
        return AggregateFeature(self, sql, default)

    def count(self, condition: str | None = None) -> AggregateFeature:
        return self.agg(f"count_if({condition})" if condition else "count(*)")

    def rows(self, history: History, columns: frozenset[str]) -> DataFrame:
        """Return rows with `id_user` and the requested `columns` that are available at this grain."""
        return history.attempts(columns)

    def per_user(self, history: History, agg_exprs: Mapping[str, str]) -> DataFrame:
        return (
            self.rows(history, extract_identifiers(agg_exprs.values()))
            .groupBy("id_user")
            .agg(*to_aliased_columns(agg_exprs))
        )


@dataclass(eq=False)
class Rollup(Grain):
    """One row per user and non-null value of `by`, such as a card or a day, with `measures` over its attempts.

    Rows also provide `uses`, `fails` and the user's registration columns. Both aggregation levels use partial
    aggregation before the shuffle, so a high-cardinality user's rows are never collected in a single task.
    """

    by: str
    measures: Mapping[str, str] = field(default_factory=dict)

    def rows(self, history: History, columns: frozenset[str]) -> DataFrame:
        user_columns = [name for name in REGISTRATION_COLUMNS if name in columns]
        return history.usage([self.by], user_columns, **self._measures(columns)).filter(
            f"{self.by} IS NOT NULL"
        )

    def _measures(self, columns: frozenset[str]) -> dict[str, str]:
        available_measures = {"fails": "count_if(status = 'fail')", **self.measures}
        return {
            name: sql for name, sql in available_measures.items() if name in columns
        }


class Distribution(Rollup):
    """A rollup by a numeric column that also provides `below`, `total` and `mean`, and supports exact quantiles."""

    def quantile(self, probability: float) -> str:
        return quantile_sql(self.by, probability)

    def rows(self, history: History, columns: frozenset[str]) -> DataFrame:
        if columns.isdisjoint({"below", "total", "mean"}):
            return super().rows(history, columns)
        measures = self._measures(columns)
        attempts, may_be_hot = history.to_sample(
            extract_identifiers([self.by, *measures.values()])
        )
        value_counts_df = aggregate_attempts(
            attempts.filter(f"{self.by} IS NOT NULL"), [self.by], measures
        )
        return with_cumulative_counts(
            value_counts_df, "id_user", self.by, attempts, may_be_hot
        )


@dataclass(eq=False)
class DistinctValues(Grain):
    """One row per user, `field` and distinct non-null value. `fields` maps field names to SQL expressions.

    Multiple distinct counts in one aggregation would expand every attempt once per count. Deduplicating on all
    fields first leaves only about one row per user to expand.
    """

    fields: Mapping[str, str]

    def distinct(self, name: str) -> AggregateFeature:
        return self.count(name)

    def rows(self, history: History, columns: frozenset[str]) -> DataFrame:
        selected = {name: sql for name, sql in self.fields.items() if name in columns}
        distinct_df = (
            history.attempts(extract_identifiers(selected.values()))
            .select("id_user", *to_aliased_columns(selected))
            .distinct()
        )
        unpivoted_df = stack_categories(
            distinct_df, {name: F.col(name) for name in selected}, ["id_user"]
        ).distinct()
        return unpivoted_df.withColumns(
            {name: F.col("field") == name for name in selected}
        )


def derived_from_sql(sql: str) -> DerivedFeature:
    return DerivedFeature(lambda: F.expr(sql), extract_identifiers([sql]))


def ratio(numerator: str, denominator: str, floor: float = 1) -> DerivedFeature:
    """Build a ratio feature, clamping the denominator to at least `floor` to avoid division by zero."""
    return derived_from_sql(f"{numerator} / greatest({denominator}, {floor}D)")


def product(left: str, right: str) -> DerivedFeature:
    """Build an interaction term. Very large counts can overflow a long, but not the doubles used in the matrix."""
    return derived_from_sql(f"{left} * {right}")


def indicator(condition: str) -> DerivedFeature:
    return derived_from_sql(f"if({condition}, 1, 0)")
