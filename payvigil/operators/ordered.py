"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task. `OrderedGroups` range-partitions each hot group into contiguous
slices, evaluates the window within each slice, and merges in the partial aggregates of the preceding slices. The
result is identical to a standard window, which is used directly when there are no hot groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payvigil.operators.search import with_count_below
from payvigil.operators.skew import (
    MIN_HOT_KEY_SAMPLES,
    SAMPLES_PER_SALT,
    repartition_if_large,
    skew_sample,
)
from payvigil.sources.sizes import propagate_row_count

_SLICE = "_slice"


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate of `value` over either the preceding rows of a group or the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, window: WindowSpec) -> Column:
        result = self.aggregate(self.value).over(window)
        return F.zeroifnull(result) if self.merge is _null_safe_add else result


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def sum_before(value: Column) -> Accumulator:
    """Sum `value` over the preceding rows. The first row gets 0."""
    return Accumulator(value, F.sum, _null_safe_add)


def count_before() -> Accumulator:
    """Count the preceding rows, giving each row's zero-based position in its group."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> Accumulator:
    """Take the maximum of `value` over the preceding rows, or null if there are none."""
    return Accumulator(value, F.max, F.greatest)


def group_sum(value: Column) -> Accumulator:
    return Accumulator(value, F.sum, _null_safe_add, whole_group=True)


def group_min(value: Column) -> Accumulator:
    return Accumulator(value, F.min, F.least, whole_group=True)


class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted ascending by `order_by`, which must be unique within a group.

    `previous` maps output column names to the columns to lag by one row. Slice boundaries are sampled from `df`, so
    `df` should be cheap to read twice. If it is not, and `previous` is unused, pass a materialized table with the
    same key and sort columns as `probe` to sample instead. `may_be_hot=False` skips hot key detection.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        previous: Mapping[str, str] | None = None,
        probe: DataFrame | None = None,
        may_be_hot: bool = True,
    ):
        if previous and probe is not None:
            raise ValueError(
                "Previous values are read from the cut rows, so the cuts must come from the rows."
            )
        self._keys = list(keys)
        self._order = list(order_by)
        self._previous = dict(previous or {})
        self._spark = df.sparkSession
        source_df = df if probe is None else probe
        self._cuts = self._find_cuts(source_df) if may_be_hot else None
        self._partition = [*keys, _SLICE] if self.is_sliced else list(keys)
        self._window = Window.partitionBy(*self._partition).orderBy(*order_by)
        if self.is_sliced:
            df = self._with_slice(df)
        partitioned_df = (
            repartition_if_large(df, self._partition, source_df)
            if may_be_hot and self._partition
            else df
        )
        self._rows = self._with_previous(partitioned_df) if previous else partitioned_df
        self._to_total = self._rows if previous else df

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def accumulate(
        self,
        accumulators: Mapping[str, Accumulator],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows with one additional column per accumulator.

        `lookup_df` must have at most one row per group and is left-joined without reshuffling the rows.
        """
        preceding = self._window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_aggs = {
            name: acc.over(unbounded if acc.whole_group else preceding)
            for name, acc in accumulators.items()
        }
        result_df = self._rows.withColumns(slice_aggs)
        if self.is_sliced and accumulators:
            merged = {
                name: acc.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, acc in accumulators.items()
            }
            result_df = (
                result_df.join(
                    F.broadcast(self._carried_over(accumulators)),
                    self._partition,
                    "left",
                )
                .withColumns(merged)
                .select(*result_df.columns)
            )
        if lookup_df is not None:
            result_df = result_df.join(
                self._once_per_slice(lookup_df), self._partition, "left"
            )
        return result_df.drop(_SLICE)

    def _find_cuts(self, source_df: DataFrame) -> pa.Table | None:
        """Return the sorted slice upper bounds, taken at fixed intervals from a bounded-size sample."""
        sample_df = skew_sample(source_df)
        if sample_df is None:
            return None
        columns = list(
            dict.fromkeys([*self._keys, *self._order, *self._previous.values()])
        )
        group_window = Window.partitionBy(*self._keys)
        boundaries = (
            sample_df.select(
                *columns,
                F.row_number().over(group_window.orderBy(*self._order)).alias("_place"),
                F.count("*").over(group_window).alias("_sampled"),
            )
            .filter(
                (F.col("_sampled") >= MIN_HOT_KEY_SAMPLES)
                & (F.col("_place") % SAMPLES_PER_SALT == 0)
            )
            .select(*columns, F.xxhash64(F.lit(0), *self._keys).alias("_group"))
            .orderBy(*self._keys, *self._order)
            .toArrow()
        )
        if not boundaries.num_rows:
            return None
        return boundaries.append_column(
            _SLICE, pa.array(range(1, boundaries.num_rows + 1), pa.int32())
        )

    def in_hot_group(self) -> Column:
        """Return a predicate matching rows that belong to a hot group. Requires `is_sliced`."""
        hashes = ", ".join(
            f"{value}L" for value in self._cuts["_group"].unique().to_pylist()
        )
        return F.expr(f"xxhash64({', '.join(['0', *self._keys])}) IN ({hashes})")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        columns = [*self._keys, *self._order]
        sort_key = F.when(self.in_hot_group(), F.struct(*columns))
        return with_count_below(
            df,
            _SLICE,
            sort_key,
            self._cuts.select(columns).to_pylist(),
            df.select(*columns).schema,
        )

    def _with_previous(self, df: DataFrame) -> DataFrame:
        lagged_df = df.withColumns(
            {
                name: F.lag(column).over(self._window)
                for name, column in self._previous.items()
            }
        )
        if not self.is_sliced:
            return lagged_df
        # Each boundary is an actual input row, so it supplies the lag values for the first row of the next slice.
        boundaries_df = self._spark.createDataFrame(self._cuts).select(
            *self._partition,
            *(
                F.col(column).alias(f"_cut_{name}")
                for name, column in self._previous.items()
            ),
        )
        return (
            lagged_df.withColumn("_opens", F.row_number().over(self._window) == 1)
            .join(F.broadcast(boundaries_df), self._partition, "left")
            .select(
                *df.columns,
                *(
                    F.when(F.col("_opens"), F.col(f"_cut_{name}"))
                    .otherwise(F.col(name))
                    .alias(name)
                    for name in self._previous
                ),
            )
        )

    def _carried_over(self, accumulators: Mapping[str, Accumulator]) -> DataFrame:
        """Return one row per slice of a hot group, with the other slices' contribution to each accumulator."""
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        following = (
            Window.partitionBy(*self._keys)
            .orderBy(F.desc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def aggregate_other_slices(name: str, acc: Accumulator) -> Column:
            agg = acc.aggregate(F.col(name))
            return (
                acc.merge(agg.over(preceding), agg.over(following))
                if acc.whole_group
                else agg.over(preceding)
            )

        return (
            self._to_total.filter(self.in_hot_group())
            .groupBy(*self._partition)
            .agg(
                *(
                    acc.aggregate(acc.value).alias(name)
                    for name, acc in accumulators.items()
                )
            )
            .select(
                *self._partition,
                *(
                    aggregate_other_slices(name, acc).alias(f"_carried_{name}")
                    for name, acc in accumulators.items()
                ),
            )
        )

    def _once_per_slice(self, df: DataFrame) -> DataFrame:
        if not self.is_sliced:
            return df
        adjacent_slices = F.explode(F.array(F.col(_SLICE) - 1, F.col(_SLICE))).alias(
            _SLICE
        )
        slices_df = (
            self._spark.createDataFrame(self._cuts)
            .select(*self._keys, adjacent_slices)
            .distinct()
        )
        return df.join(F.broadcast(slices_df), self._keys, "left").fillna({_SLICE: 0})


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, sorted ascending by `order_by`. Without `keys`, numbering is global."""
    sort_cols = {f"_order_{index}": column for index, column in enumerate(order_by)}
    sortable_df = propagate_row_count(df.withColumns(sort_cols), df)
    numbered_df = OrderedGroups(sortable_df, keys, list(sort_cols)).accumulate(
        {output_col: count_before()}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + 1).drop(*sort_cols)
