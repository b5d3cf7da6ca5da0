"""Binary search for column values in a bounded list of sorted constants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from payvigil.functions.constants import literal_array


def with_count_below(
    df: DataFrame,
    output_col: str,
    value: Column,
    sorted_values: Sequence,
    dtype: DataType | str,
) -> DataFrame:
    """Add `output_col` with the number of `sorted_values` strictly less than `value`, or 0 if `value` is null.

    `sorted_values` must be ascending. The binary search is unrolled into one projection per level. Unlike a loop in
    a higher-order function, the projections support whole-stage codegen, and each embeds only the pivots it needs.
    """
    df = df.withColumns({"_sought": value, output_col: F.lit(0)})
    for level in reversed(range(len(sorted_values).bit_length())):
        stride = 1 << level
        pivots = literal_array(sorted_values[stride - 1 :: 2 * stride], dtype)
        is_above_pivot = F.get(pivots, F.col(output_col)) < F.col("_sought")
        df = df.withColumn(
            output_col,
            F.expr(f"2 * {output_col}") + F.when(is_above_pivot, 1).otherwise(0),
        )
    return df.drop("_sought")
