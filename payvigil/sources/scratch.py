"""Scratch space on shared storage, used to truncate lineage in a way that survives executor loss.

Each application gets its own folder under `spark.checkpoint.dir`, which is removed when the application ends.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from payvigil.sources import files
from payvigil.sources.sizes import is_stored, read_parquet

_NO_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_NO_ROW_INDEX_OPTIONS = {"orc.create.index": "false", "orc.row.index.stride": "0"}

_application_folders: dict[tuple[str, str | None], str] = {}
_folder_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _application_folder(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (spark.sparkContext.applicationId, root)
    with _folder_lock:
        if cache_key not in _application_folders:
            folder = files.join(
                root or _default_scratch_root(spark), f"payvigil-{uuid.uuid4().hex}"
            )
            file_system, hadoop_path = files.resolve(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in scratch space."""
    return files.join(
        _scope.get() or _application_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory for Spark ML's iterative algorithms, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            files.join(_application_folder(spark), "checkpoints")
        )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the block. Lost partitions are recomputed from its lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. Long-running jobs wrap each step in a scope."""
    folder = scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, hadoop_path = files.resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(
    frame: DataFrame,
    session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `frame` to scratch space and read it back, in `session` if one is given.

    The copy has no lineage, supports column pruning, and has a known size.
    """
    if is_stored(frame):
        return frame
    spark = session or frame.sparkSession
    folder = scratch_folder(spark, "table")
    frame.write.parquet(folder, compression=compression)
    return read_parquet(spark, [folder], frame.schema)


def materialize_partitions(frame: DataFrame) -> DataFrame:
    """Materialize `frame`, preserving each partition's rows. The resulting partitions are ordered by byte size.

    Spark splits files by byte range but assigns whole row groups, so some splits get many rows and most get none.
    The copy is read in a separate session that has the caller's settings but neither splits nor combines files.
    """
    spark = frame.sparkSession
    session = frame.sparkSession.newSession()
    for key, value in (
        spark.conf.getAll | _NO_FILE_SPLIT_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return materialize(frame.select("*"), session)


def materialize_wide(frame: DataFrame) -> DataFrame:
    """Write a large table with many numeric and string columns to scratch space as ORC, and read it back.

    The Parquet writer accesses every column's dictionary for each row, which overflows the CPU cache on wide tables.
    The ORC writer encodes a batch of rows one column at a time. Unlike with `materialize`, getting the copy's size
    requires a Spark job.
    """
    folder = scratch_folder(frame.sparkSession, "table")
    frame.write.options(**_NO_ROW_INDEX_OPTIONS).orc(folder)
    return frame.sparkSession.read.schema(frame.schema).orc(folder)
