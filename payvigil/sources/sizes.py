"""DataFrame size statistics, used by operators to decide what to broadcast and what to split."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payvigil.sources.files import jvm_class

MAX_FOOTERS_READ = 32


class Size(NamedTuple):
    rows: int
    uncompressed_bytes: int


_stored: WeakSet[DataFrame] = WeakSet()
_size_cache: WeakKeyDictionary[DataFrame, Size | None] = WeakKeyDictionary()
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet files and register the DataFrame as a plain scan whose size can be read from the footers."""
    df = spark.read.load(list(paths), "parquet", schema)
    _stored.add(df)
    return df


def is_stored(df: DataFrame) -> bool:
    return df in _stored


def stored_size(df: DataFrame) -> Size | None:
    """Return the size of `df` from its Parquet footers, without running a Spark job.

    Return None if `df` did not come from `read_parquet` or has more than `MAX_FOOTERS_READ` files.
    """
    if df not in _size_cache:
        paths = df.inputFiles() if is_stored(df) else None
        can_read_footers = paths is not None and len(paths) <= MAX_FOOTERS_READ
        _size_cache[df] = (
            _sum_footers(df.sparkSession, paths) if can_read_footers else None
        )
    return _size_cache[df]


def row_count(df: DataFrame) -> int:
    """Return the row count, cached per DataFrame."""
    if df not in _row_count_cache:
        size = stored_size(df)
        _row_count_cache[df] = df.count() if size is None else size.rows
    return _row_count_cache[df]


def propagate_row_count(projection: DataFrame, source: DataFrame) -> DataFrame:
    """Reuse the row count of `source`, if known, for `projection`, which must have one row per source row."""
    if source in _row_count_cache or stored_size(source) is not None:
        _row_count_cache[projection] = row_count(source)
    return projection


def _sum_footers(spark: SparkSession, paths: Sequence[str]) -> Size:
    path_class = jvm_class(spark, "org.apache.hadoop.fs.Path")
    uri_class = jvm_class(spark, "java.net.URI")
    to_input_file = jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_reader = jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total_rows = total_bytes = 0
    for path in paths:
        with closing(
            open_reader(to_input_file(path_class(uri_class(path)), hadoop_conf))
        ) as reader:
            row_groups = reader.getRowGroups()
            total_rows += reader.getRecordCount()
            total_bytes += sum(
                row_groups.get(index).getTotalByteSize()
                for index in range(row_groups.size())
            )
    return Size(total_rows, total_bytes)
