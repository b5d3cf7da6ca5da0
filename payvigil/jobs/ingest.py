"""Ingestion of raw CSV lines into typed tables, with invalid lines quarantined."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.errors import InputError
from payvigil.functions.constants import literal_dataframe
from payvigil.jobs.outputs import publish_table
from payvigil.operators.categories import stack_categories
from payvigil.operators.frames import to_aliased_columns, union_all
from payvigil.operators.parallel import map_parallel
from payvigil.sources.lines import (
    ATTEMPT_LAYOUT,
    USER_LAYOUT,
    Layout,
    parse_delivery,
    read_line_files,
)
from payvigil.sources.scratch import cached

SPLITS = ("train", "test")


class LoadResult(NamedTuple):
    """The tables written by a load: valid records, rejected lines, and per-file counts of both."""

    records: DataFrame
    quarantine: DataFrame
    by_file: DataFrame

    def every_line(self) -> DataFrame:
        """Return one row per data line with its id, split, fault and parsed fields (null for rejected lines)."""
        id_column, split_column, *fields = self.records.columns
        return union_all(self.records, self.quarantine).select(
            id_column, split_column, "fault", *fields
        )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("fault").isNull()).drop(
        "file_name", "line", "line_no", "fault"
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("fault").isNotNull()).select(
        parsed.columns[0], "file_name", "line", "split", "fault"
    )


def _write_load_results(parsed: DataFrame, output: str, name: str) -> LoadResult:
    # Keep the raw text only for quarantined lines; keeping all of it would double the cache size.
    parsed = parsed.withColumn(
        "line", F.when(F.col("fault").isNotNull(), F.col("line"))
    ).drop("line_no")
    count_exprs = {"n_loaded": "count_if(fault IS NULL)", "n_rejected": "count(fault)"}
    tables = {
        name: select_valid_records(parsed),
        f"{name}_quarantine": select_rejected_lines(parsed),
        f"{name}_by_file": parsed.groupBy("file_name", "split").agg(
            *to_aliased_columns(count_exprs)
        ),
    }
    with cached(parsed):
        return LoadResult(
            *map_parallel(
                parsed.sparkSession,
                lambda table: publish_table(tables[table], output, table),
                tables,
            )
        )


def load_users(lines: DataFrame, output: str) -> LoadResult:
    """Parse user lines and overwrite `users`, `users_quarantine` and `users_by_file` under `output`."""
    return _write_load_results(parse_delivery(lines, USER_LAYOUT), output, "users")


def load_attempts(lines: DataFrame, output: str) -> LoadResult:
    """Overwrite `attempts` and its quarantine and count tables under `output`, using `line_id` as the `tx_id` key."""
    return _write_load_results(
        parse_delivery(lines, ATTEMPT_LAYOUT).withColumnRenamed("line_id", "tx_id"),
        output,
        "attempts",
    )


class ImportResult(NamedTuple):
    """The loaded train and test sources of one `kind`, with the header of each source file."""

    kind: str
    layout: Layout
    loaded: LoadResult
    headers: DataFrame

    def totals(self) -> DataFrame:
        return self.loaded.by_file.groupBy("split").agg(
            *(F.sum(name).alias(name) for name in ("n_loaded", "n_rejected"))
        )

    def column_report(self) -> DataFrame:
        """Profile each source's declared columns: position in the first file's header, and null and distinct counts."""
        records = self.loaded.records
        keys = ["split", "field"]
        converters = {
            "timestamp": F.unix_micros,
            "double": lambda name: F.col(name) + 0.0,
        }
        dtypes = {
            name: dtype for name, dtype in records.dtypes if name in self.layout.fields
        }
        values = {
            name: converters.get(dtype, F.col)(name).cast("string")
            for name, dtype in dtypes.items()
        }
        count_exprs = {
            "n_present": "count(*)",
            "n_distinct": "count(DISTINCT category)",
        }
        profiles = (
            stack_categories(records, values, ["split"])
            .groupBy(*keys)
            .agg(*to_aliased_columns(count_exprs))
        )

        split = (
            F.when(F.col("file_name").startswith("train"), "train")
            .otherwise("test")
            .alias("split")
        )
        first_headers = self.headers.groupBy(split).agg(
            F.min_by("header.places", "file_name").alias("places")
        )
        declared_columns = [
            {"split": split_name, "index": index, "field": name}
            for split_name in SPLITS
            for index, name in enumerate(self.layout.fields_in(split_name))
        ]
        return (
            literal_dataframe(
                records.sparkSession,
                declared_columns,
                "split: string, index: int, field: string",
            )
            .join(first_headers, "split", "left")
            .join(self.totals(), "split", "left")
            .join(profiles, keys, "left")
            .fillna(0)
            .selectExpr(
                f"concat(split, '_{self.kind}') AS source",
                "field AS column_name",
                "places[index] AS header_place",
                "n_loaded",
                "n_rejected",
                "n_loaded - n_present AS n_missing",
                "n_distinct",
            )
        )


def import_files(
    spark: SparkSession, input_dir: str, output: str
) -> list[ImportResult]:
    """Load CSV files with headers into tables under `output`; return the results for users, then attempts.

    Raises `InputError` if a non-empty source has no valid records, since that indicates an unexpected format.
    """
    loaders = {
        "users": (USER_LAYOUT, load_users),
        "transactions": (ATTEMPT_LAYOUT, load_attempts),
    }

    def import_kind(kind: str) -> ImportResult:
        layout, load = loaders[kind]
        source_files = read_line_files(spark, input_dir, layout)
        result = ImportResult(
            kind, layout, load(source_files.lines, output), source_files.headers
        )
        if failed := result.totals().filter("n_loaded = 0").first():
            raise InputError(
                f"None of the {failed.n_rejected} records of {failed.split}_{kind} is valid; see {output}."
            )
        return result

    return map_parallel(spark, import_kind, loaders)


def import_report(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Run `import_files` and return a profile of every declared column in the four sources."""
    return union_all(
        *(result.column_report() for result in import_files(spark, input_dir, output))
    )
