"""Recommended Spark session settings for this library. None of them are required for correctness."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The feature matrix generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tree learners shuffle large numeric arrays, which Java serialization writes one element at a time.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing a Python call site for each column triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default, INT96, is slower to write and has no statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def session_builder(app_name: str = "payvigil") -> SparkSession.Builder:
    """Leaves the master, the resources, the shuffle partitions and `spark.checkpoint.dir` to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
