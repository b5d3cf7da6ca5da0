"""Helpers that embed small constant datasets as literals, avoiding a join."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def literal_array(values: Sequence, element_type: DataType | str) -> Column:
    """Build an array literal from `values`. Serializing to JSON avoids one JVM call per element."""
    array_type = (
        f"array<{element_type}>"
        if isinstance(element_type, str)
        else ArrayType(element_type)
    )
    return F.from_json(F.lit(json.dumps(values)), array_type)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a report, from `rows`. `schema` has the form "name: string, size: int"."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )
