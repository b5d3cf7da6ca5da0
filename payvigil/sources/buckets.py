"""Hash bucketing for Parquet data skipping: sorting by bucket lets a bucket filter prune most row groups and pages."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
N_BUCKETS = 1 << 16
MAX_RANGES = 64

# Each range predicate is evaluated on every row, so skipping a narrower gap costs more than it saves.
MIN_GAP = N_BUCKETS // 256

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def _bucket_id(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(N_BUCKETS)).cast("int")


def sort_by_bucket(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(BUCKET, _bucket_id(key)).sortWithinPartitions(BUCKET)


def build_bucket_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate matching at least the rows whose `key` is in `keys_df`, plus any rows with a null bucket.

    Uses a few ranges that exclude the widest gaps, because Parquet pushdown reduces a long IN list to its min and max.
    """
    buckets = sorted(
        keys_df.select(_bucket_id(key)).distinct().toArrow()[0].to_pylist()
    )
    candidate_gaps = [
        (low, high) for low, high in pairwise(buckets) if high - low > MIN_GAP
    ]
    widest_gaps = sorted(candidate_gaps, key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    bounds = (
        buckets[:1]
        + [bound for gap in sorted(widest_gaps) for bound in gap]
        + buckets[-1:]
    )
    predicates = (
        f"{BUCKET} >= {low} AND {BUCKET} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join([f"{BUCKET} IS NULL", *predicates]))
