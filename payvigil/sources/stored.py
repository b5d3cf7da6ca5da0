"""Store job outputs and state as plain Parquet or CSV folders with atomic commits.

Every write goes to a new folder and becomes visible when an empty marker of the same name appears in `_commits`.
An interrupted write therefore leaves the previous contents readable, and a write whose `commit` id already exists is
skipped, which makes reruns and replayed micro-batches idempotent. Nothing is overwritten or deleted; `superseded`
lists what a retention job may expire. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payvigil.operators.frames import union_all
from payvigil.operators.skew import salted_join
from payvigil.sources import files
from payvigil.sources.buckets import (
    BUCKET,
    SMALL_PAGE_OPTIONS,
    build_bucket_filter,
    sort_by_bucket,
)
from payvigil.sources.scratch import materialize
from payvigil.sources.sizes import read_parquet

# The newest folders are compacted once this many of them have a similar size.
MERGE_WIDTH = 4

# The writer accesses every column's dictionary for each row. In a wide table, only small dictionaries fit the CPU cache.
_WIDE_TABLE_COLUMNS = 100
_SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": "8192"}

_SNAPSHOT = "snapshot"
_APPEND = "append"
_CHANGE = "change"


class _Version(NamedTuple):
    """A table version. A snapshot supersedes all earlier versions; other kinds supersede the last `merges` live ones."""

    number: str
    kind: str
    merges: str
    token: str
    commit: str

    @property
    def name(self) -> str:
        kind = f"{self.kind}_{self.merges}" if self.merges else self.kind
        return "-".join([self.number, kind, self.token, self.commit])

    @classmethod
    def named(cls, name: str) -> _Version:
        number, kind, token, commit = name.split("-", 3)
        return cls(number, *kind.partition("_")[::2], token, commit)


class VersionedFolder:
    """A folder of committed versions, independent of their data format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._known: list[_Version] = []

    def has(self, commit: str) -> bool:
        return any(version.commit == commit for version in self._versions())

    def exists(self) -> bool:
        return bool(self._versions())

    def commit_count(self) -> int:
        return len(self._versions())

    def current(self) -> list[str]:
        """Return the folders that make up the current contents."""
        return [self._folder(version) for version in self._live()]

    def superseded(self) -> list[str]:
        """Return the committed folders that later versions have replaced."""
        live_versions = set(self._live())
        return [
            self._folder(version)
            for version in self._versions()
            if version not in live_versions
        ]

    def holds(self, commit: str) -> bool:
        """Return whether `commit` is the only live version."""
        return [version.commit for version in self._live()] == [commit]

    def latest(self) -> str:
        """Return the folder of the latest commit."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self.current()[-1]

    def publish(self, write: Callable[[str], None], commit: str | None = None) -> None:
        """Commit a new snapshot written by `write`, unless `commit` is already the only live version."""
        if commit is None or not self.holds(commit):
            self._commit(_SNAPSHOT, commit or "full", write)

    def _folder(self, version: _Version) -> str:
        return files.join(self.path, version.name)

    def _versions(self) -> list[_Version]:
        """Return all versions in order. Markers are immutable, so the cache is refreshed only when a new one appears."""
        commits_dir = files.join(self.path, "_commits")
        if files.list_children(self.spark, commits_dir, f"{len(self._known):08d}-*"):
            self._known = [
                _Version.named(name)
                for name in files.list_children(self.spark, commits_dir)
            ]
        return self._known

    def _live(self, before: str | None = None) -> list[_Version]:
        live_versions: list[_Version] = []
        for version in self._versions():
            if version.commit == before:
                break
            retained_count = (
                0
                if version.kind == _SNAPSHOT
                else len(live_versions) - int(version.merges or 0)
            )
            live_versions[retained_count:] = [version]
        return live_versions

    def _commit(
        self, kind: str, commit: str, write: Callable[[str], None], merges: int = 0
    ) -> None:
        previous_versions = self._versions()
        version = _Version(
            f"{len(previous_versions):08d}",
            kind,
            str(merges or ""),
            uuid.uuid4().hex[:8],
            commit,
        )
        write(self._folder(version))
        if self._versions() != previous_versions:
            raise RuntimeError(
                f"Another writer has committed to {self.path} in the meantime."
            )
        files.create_marker(self.spark, files.join(self.path, "_commits", version.name))
        self._known = [*previous_versions, version]


class StoredTable(VersionedFolder):
    """A table that can be replaced and either appended to or, given non-null `keys`, upserted.

    Upserts are merge-on-read: only changed rows are written. Small folders are compacted together without rewriting
    large ones, so the folder count and write amplification grow only logarithmically with table size. Files are sorted
    by a hash of `lookup`, by default the first key, which enables data skipping for lookups on that column.
    `partition_by`, `sort_by` and `file_format` are for tables that are only ever replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        lookup: str | None = None,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        schema: StructType | None = None,
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._sort_by = list(sort_by)
        self._partition_by = list(partition_by)
        self._lookup = lookup or next(iter(keys), None)
        self._format, self._schema = file_format, schema

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those that match a row of `within` on all of its columns."""
        df = self.read_before(None, within)
        if df is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return df

    def read_before(
        self, commit: str | None, within: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before `commit`, which need not exist yet. Return None if it had no versions."""
        live_versions = self._live(before=commit)
        if not live_versions:
            return None
        load = self._loader(within)
        base_df = load(
            [version for version in live_versions if version.kind != _CHANGE]
        )
        change_versions = [
            version for version in live_versions if version.kind == _CHANGE
        ]
        if not change_versions:
            return base_df
        changes = load(change_versions)
        unchanged = base_df.join(changes.select(*self._keys), self._keys, "left_anti")
        return union_all(
            unchanged, self._newest(changes).filter("NOT _removed")
        ).select(base_df.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        self.publish(self._writer(df))
        return self.read()

    def reuse_or_build(self, commit: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first rebuilding it with `build` unless `commit` is already the only live version."""
        self.publish(lambda folder: self._writer(build())(folder), commit)
        return self.read()

    def append(self, df: DataFrame, commit: str) -> None:
        if not self.has(commit):
            self._merge_newest()
            self._commit(_APPEND, commit, self._writer(df))

    def append_unseen(
        self, df: DataFrame, commit: str, identity: Sequence[str] | None = None
    ) -> DataFrame:
        """Append and return the distinct rows whose non-null `identity` key (default: all columns) is not yet stored."""
        existing_rows = self.read_before(
            commit, within=df.select(*identity or df.columns)
        )
        new_rows = (
            df.distinct()
            if existing_rows is None
            else df.distinct().join(existing_rows, list(identity or df.columns), "anti")
        )
        self.append(new_rows, commit)
        return self._load(
            [version for version in self._versions() if version.commit == commit]
        )

    def upsert(
        self, df: DataFrame, commit: str, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and delete the keys in `removed`. Each key may appear only once across both inputs."""
        if self.has(commit):
            return
        if not self.exists():
            self._commit(_SNAPSHOT, commit, self._writer(df))
            return
        self._merge_newest()
        tombstones = (
            None
            if removed is None
            else removed.select(*self._keys, F.lit(True).alias("_removed"))
        )
        changes = union_all(df.withColumn("_removed", F.lit(False)), tombstones)
        self._commit(
            _CHANGE,
            commit,
            self._writer(changes.withColumn("_version", F.lit(self.commit_count()))),
        )

    def _merge_newest(self) -> None:
        """Compact from the oldest folder, if any, whose successors total at least `MERGE_WIDTH / 2` times its size."""
        live_versions = self._live()
        if len(live_versions) < MERGE_WIDTH:
            return
        sizes = [
            files.total_bytes(self.spark, self._folder(version))
            for version in live_versions
        ]
        candidate_starts = range(len(live_versions) - MERGE_WIDTH + 1)
        start = next(
            (
                index
                for index in candidate_starts
                if MERGE_WIDTH * sizes[index] <= 2 * sum(sizes[index + 1 :])
            ),
            None,
        )
        if start == 0:
            self.replace(self.read())
        elif start is not None:
            kind = live_versions[start].kind
            df = self._load(live_versions[start:])
            compacted = self._newest(df) if kind == _CHANGE else df
            self._commit(
                kind,
                "merge",
                self._writer(compacted),
                merges=len(live_versions) - start,
            )

    def _newest(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        return (
            changes.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        def write(folder: str) -> None:
            if self._lookup:
                writer = sort_by_bucket(df, self._lookup).write.options(
                    **SMALL_PAGE_OPTIONS
                )
            else:
                sorted_df = (
                    df.sortWithinPartitions(*self._partition_by, *self._sort_by)
                    if self._sort_by
                    else df
                )
                writer = sorted_df.write.partitionBy(self._partition_by)
            if len(df.columns) > _WIDE_TABLE_COLUMNS:
                writer = writer.options(**_SMALL_DICTIONARY_OPTIONS)
            writer.save(folder, self._format, header=True)
            if "_version" not in df.columns:
                self._schema = df.schema

        return write

    def _columns(self) -> StructType:
        if self._schema is None:
            self._schema = (
                self.spark.read.load(self.current()[0], self._format, header=True)
                .drop(BUCKET)
                .schema
            )
        return self._schema

    def _load(
        self, versions: Sequence[_Version], with_bucket: bool = False
    ) -> DataFrame:
        """Load the rows of `versions`, which must not mix change versions with other kinds."""
        folders = [self._folder(version) for version in versions]
        schema = StructType(list(self._columns()))
        if versions[0].kind == _CHANGE:
            schema.add("_version", "integer").add("_removed", "boolean")
        if with_bucket:
            schema.add(BUCKET, "integer")
        if self._format == "parquet":
            df = read_parquet(self.spark, folders, schema)
        else:
            df = self.spark.read.load(folders, self._format, schema, header=True)
        return df.select(*schema.names) if self._partition_by else df

    def _loader(
        self, within: DataFrame | None
    ) -> Callable[[Sequence[_Version]], DataFrame]:
        if within is None:
            return self._load
        cast_columns = (
            F.col(name).cast(self._columns()[name].dataType) for name in within.columns
        )
        lookup_keys = materialize(within.select(*cast_columns).distinct())
        bucket_filter = (
            build_bucket_filter(lookup_keys, self._lookup)
            if self._lookup in lookup_keys.columns
            else None
        )

        def load(versions: Sequence[_Version]) -> DataFrame:
            df = (
                self._load(versions)
                if bucket_filter is None
                else self._load(versions, True).filter(bucket_filter).drop(BUCKET)
            )
            matched = salted_join(
                df,
                lookup_keys,
                lookup_keys.columns,
                self._keys or df.columns,
                how="left_semi",
            )
            return matched.select(df.columns)

        return load
