"""Read input tables from a data folder. Each is stored as `<name>.parquet`, either one file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.sources import files
from payvigil.sources.schemas import TABLES
from payvigil.sources.sizes import read_parquet


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, [table_path(data_dir, name)], TABLES[name])


def read_users_and_attempts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "users"), read_table(spark, data_dir, "attempts")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the table's existing files and any added later, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a single file path but accepts a glob, which matches either a file or a folder.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))
