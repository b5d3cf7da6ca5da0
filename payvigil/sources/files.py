"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names in `folder` matching the glob `pattern`, or an empty list if `folder` is missing."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(statuses[index].getPath().getName() for index in range(len(statuses)))


def relative_path(spark: SparkSession, path: Column, folder: str) -> Column:
    """Strip the `folder` prefix from a column of full paths under that folder."""
    file_system, hadoop_path = resolve(spark, folder)
    depth = file_system.makeQualified(hadoop_path).depth()
    return F.regexp_replace(path, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")


def total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it already exists. The file is empty, so it cannot be partially written."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write `value` to a small JSON file, failing if the file already exists."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str):
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
