"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from payvigil.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from payvigil.plans import sql
from payvigil.sources import files
from payvigil.sources.lines import ATTEMPT_LAYOUT, USER_LAYOUT
from payvigil.sources.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)

# Force the large-data code paths on small tables: split hot keys and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "8",
    MAX_BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(TABLES[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def add_file(data_dir: Path | str, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to a table, staging it under a hidden name so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in TABLES:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_csv_files(data_dir: str, output_dir: Path) -> None:
    """Export users and attempts as four CSV files with headers: train and test users and transactions."""
    users, attempts = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("users", "attempts")
    )
    train_user_ids = {user["id_user"] for user in users if user["split"] == "train"}
    for dataset, rows, layout in (
        ("users", users, USER_LAYOUT),
        ("transactions", attempts, ATTEMPT_LAYOUT),
    ):
        for split in ("train", "test"):
            fields = [
                name for name in layout.fields if split == "train" or name != "is_fraud"
            ]
            with (output_dir / f"{split}_{dataset}.csv").open(
                "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, fields, extrasaction="ignore")
                writer.writeheader()
                writer.writerows(
                    row
                    for row in rows
                    if (row["id_user"] in train_user_ids) == (split == "train")
                )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_before_commit(table: str, commit: str = "") -> Iterator[None]:
    """Simulate a crash after a job writes a version of `table`, but before the commit makes it visible."""
    original_create_marker = files.create_marker

    def create_marker_or_crash(spark: SparkSession, path: str) -> None:
        if f"/{table}/_commits/" in path and commit in Path(path).name:
            raise SimulatedCrash(path)
        original_create_marker(spark, path)

    with patch.object(files, "create_marker", create_marker_or_crash):
        yield


def tuned_f1(labels: Sequence[int], scores: Sequence[float]) -> tuple[float, float]:
    """Grid-search for the lowest threshold that maximizes F1 and return (threshold, F1)."""
    is_fraud, scores = np.asarray(labels) == 1, np.asarray(scores)
    thresholds = np.arange(10, 190) / 200
    trials = [
        (t, 2 * (is_fraud & (scores > t)).sum() / (is_fraud.sum() + (scores > t).sum()))
        for t in thresholds
    ]
    return max(trials, key=lambda trial: trial[1])


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql.load_statement(query_name)).to_arrow_table()


def index_by_key(df: DataFrame, key: str = "id_user") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
