"""Parse raw CSV lines into typed records.

Spark's CSV reader repairs or drops malformed rows and supports only one null token. Ingestion must instead account
for every line and report its first validation error. Lines are therefore read as text and validated with column
expressions, which also work on streams.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.errors import InputError
from payvigil.functions.clock import MICROS_PER_SECOND
from payvigil.operators.frames import to_aliased_columns, add_codegen_barrier
from payvigil.operators.ordered import OrderedGroups, sum_before
from payvigil.operators.skew import salted_join
from payvigil.sources import files, schemas
from payvigil.sources.scratch import materialize
from payvigil.sources.sizes import propagate_row_count

CSV_FILES = "*.csv*"

_BLOCK_KEYS = ["path", "block"]

# Field values treated as null, in addition to the empty string.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long or malformed lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'"?((?<=")(?:[^"]++|"")*+|[^,"]*+)"?,'

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_COMPACT_TIME = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z"
_OFFSET = rf"[+-]{_HOUR_MINUTE}\z"
_FULL_TIME = rf"\A((?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|{_OFFSET})?\z"


def parse_id(text: Column) -> Column:
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))


def parse_label(text: Column) -> Column:
    return F.when(text.isin("0", "1"), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?\d++(?:\.\d++)?\z"), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime (compact or extended), defaulting to UTC. Return null if invalid."""
    extended = F.when(
        F.length(text) == len("YYYY-MM-DD"), F.concat(text, F.lit("T00:00:00"))
    ).otherwise(F.regexp_replace(text, _COMPACT_TIME, "$1-$2-$3T$4:$5:$6"))
    local_time = F.concat(
        F.regexp_extract(extended, _FULL_TIME, 1), F.lit("Z")
    ).try_cast("timestamp")
    offset = F.replace(F.regexp_extract(text, _OFFSET, 0), F.lit(":"))
    signed_hhmm = F.when(offset == "", 0).otherwise(offset.try_cast("long"))
    offset_minutes = (
        F.call_function("div", signed_hhmm, F.lit(100)) * 60 + signed_hhmm % 100
    )
    return F.timestamp_micros(
        F.unix_micros(local_time) - offset_minutes * 60 * MICROS_PER_SECOND
    )


@dataclass(frozen=True)
class TypedField:
    parse: Callable[[Column], Column]
    fault: str
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a file type. If `labelled` is set, the last field appears only in train files."""

    fields: tuple[str, ...]
    typed: Mapping[str, TypedField]
    file_pattern: str
    labelled: bool = False

    def fields_in(self, split: str) -> list[str]:
        return list(
            self.fields[:-1] if self.labelled and split != "train" else self.fields
        )


USER_LAYOUT = Layout(
    fields=tuple(name for name in schemas.USERS.names if name != "split"),
    typed={
        "id_user": TypedField(parse_id, "id", required=True),
        "timestamp_reg": TypedField(parse_time, "time"),
        "is_fraud": TypedField(parse_label, "label", required=True),
    },
    file_pattern="*users*.csv*",
    labelled=True,
)

ATTEMPT_LAYOUT = Layout(
    fields=tuple(name for name in schemas.ATTEMPTS.names if name != "tx_id"),
    typed={
        "id_user": TypedField(parse_id, "id", required=True),
        "timestamp_tr": TypedField(parse_time, "time"),
        "amount": TypedField(parse_amount, "amount"),
    },
    file_pattern="*transactions*.csv*",
)


def is_record_line() -> Column:
    """Return a predicate that excludes null, empty and header lines."""
    line = F.col("line")
    return line.isNotNull() & (line != "") & ~line.startswith("id_user,")


def _is_train() -> Column:
    return F.col("file_name").startswith("train")


def _declared_fields(layout: Layout) -> Column:
    """Return the field names required in each line's source file."""
    return F.when(_is_train(), F.lit(layout.fields_in("train"))).otherwise(
        F.lit(layout.fields_in("test"))
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Return null if the quoting is malformed."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), extracted_fields
    )


def parse_lines(
    lines: DataFrame, layout: Layout, missing_tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Add `split`, `fault` and the typed fields to a batch or streaming DataFrame of lines.

    Fields follow the layout's order unless a `header` column gives their positions. `fault` is 'fields' for malformed
    quoting or a wrong field count, otherwise the error code of the first invalid field, or null for a valid line.
    All parsed fields of an invalid line are null.
    """
    is_train = _is_train()
    null_tokens = [F.lit(token) for token in ("", *missing_tokens)]
    declared_count = F.size(_declared_fields(layout))
    positions = {name: F.lit(position) for position, name in enumerate(layout.fields)}
    expected_count = declared_count
    if "header" in lines.columns:
        positions = {
            name: F.get("header.places", position) - 1
            for name, position in positions.items()
        }
        expected_count = F.col("header.width")

    def get_raw_value(name: str) -> Column:
        field = F.get("_fields", positions[name])
        return F.when(~field.isin(null_tokens), field)

    error_code = F.when(~F.size("_fields").eqNullSafe(expected_count), "fields")
    for name, field in layout.typed.items():
        needs_value = (
            declared_count > layout.fields.index(name)
            if field.required
            else F.isnotnull(f"_{name}")
        )
        error_code = error_code.when(needs_value & F.isnull(name), field.fault)

    is_valid = F.isnull("fault")
    escaped_quote = F.lit('""')
    quote = F.lit('"')
    values = {
        name: (
            F.col(name)
            if name in layout.typed
            else F.replace(get_raw_value(name), escaped_quote, quote)
        )
        for name in layout.fields
    }
    validated = (
        add_codegen_barrier(lines.withColumn("_fields", _split_fields(F.col("line"))))
        .withColumns({f"_{name}": get_raw_value(name) for name in layout.typed})
        .withColumns(
            {
                name: field.parse(F.col(f"_{name}"))
                for name, field in layout.typed.items()
            }
        )
        .withColumn("fault", error_code)
    )
    return add_codegen_barrier(validated).select(
        *lines.drop("header").columns,
        F.when(is_train, "train").otherwise("test").alias("split"),
        "fault",
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
    )


def parse_delivery(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each record line into one row, deduplicating redelivered lines, which match on every column."""
    return parse_lines(
        (
            lines
            if "header" in lines.columns
            else lines.filter(is_record_line()).distinct()
        ),
        layout,
    )


class LineFiles(NamedTuple):
    """Record lines and each file's `header`: column count (`width`) and 1-based declared field positions (`places`)."""

    lines: DataFrame
    headers: DataFrame


def read_line_files(spark: SparkSession, folder: str, layout: Layout) -> LineFiles:
    """Read record lines from the CSV files matching `layout`, each of which may be a folder of part files.

    `line_id` numbers all lines from 1 in file name order. `line_no` numbers them within a file, so it is stable when
    files are added. If no file matches the layout's pattern, all CSV files are read. Large files are still read in
    parallel blocks. A file's header may list columns in any order and include extra ones, but a missing declared
    column is an error. If the first line names no declared column, the declared order is assumed.
    """
    pattern = next(
        (
            glob
            for glob in (layout.file_pattern, CSV_FILES)
            if files.list_children(spark, folder, glob)
        ),
        None,
    )
    if pattern is None:
        raise InputError(f"{folder} holds neither the input tables nor CSV files.")
    lines = materialize(
        spark.read.text(files.join(folder, pattern)).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    blocks = _number_blocks(lines, folder)
    headers = _read_headers(lines, blocks, layout)
    joined = salted_join(
        lines,
        materialize(blocks.join(headers, "file_name")),
        _BLOCK_KEYS,
        spread_by=["place"],
    )
    numbered = joined.withColumn(
        "line_id", F.col("lines_before") + F.col("place") - F.col("first_place") + 1
    )
    records = numbered.filter(
        (F.col("line") != "") & ~F.col("line").eqNullSafe(F.col("header_line"))
    )
    line_no = (F.col("line_id") - F.col("first_id") + 1).alias("line_no")
    return LineFiles(
        records.select(*schemas.LINES.names, line_no, "header"),
        headers.select("file_name", "header"),
    )


def _number_blocks(lines: DataFrame, folder: str) -> DataFrame:
    """Compute `file_name`, `first_place` and `lines_before` for each file block.

    `place` values are consecutive within a block, so the lines themselves need no sorting.
    """
    block_sizes = materialize(
        lines.groupBy(*_BLOCK_KEYS).agg(
            *to_aliased_columns({"first_place": "min(place)", "size": "count(*)"})
        )
    )
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    blocks = propagate_row_count(
        block_sizes.withColumn(
            "file_name", files.relative_path(lines.sparkSession, path, folder)
        ),
        block_sizes,
    )
    ordered_blocks = OrderedGroups(blocks, [], ["file_name", "block"])
    return materialize(
        ordered_blocks.accumulate({"lines_before": sum_before(F.col("size"))})
    )


def _read_headers(lines: DataFrame, blocks: DataFrame, layout: Layout) -> DataFrame:
    start_aggregates = {
        "first_id": "min(lines_before) + 1",
        "place": "min_by(first_place, block)",
    }
    file_starts = materialize(
        blocks.groupBy("path", "file_name").agg(*to_aliased_columns(start_aggregates))
    )
    first_lines = salted_join(
        lines, file_starts, ["path", "place"], spread_by=["place"], how="inner"
    )
    declared_fields = _declared_fields(layout)
    actual_fields = _split_fields(F.col("line"))
    is_header = F.arrays_overlap(actual_fields, declared_fields)
    column_names = F.when(is_header, actual_fields).otherwise(declared_fields)
    positions = F.transform(
        declared_fields, lambda name: F.array_position(column_names, name).cast("int")
    )
    headers = materialize(
        first_lines.select(
            "file_name",
            "first_id",
            F.when(is_header, F.col("line")).alias("header_line"),
            F.struct(
                F.size(column_names).alias("width"), positions.alias("places")
            ).alias("header"),
            F.array_join(F.array_except(declared_fields, column_names), ", ").alias(
                "lacking"
            ),
        )
    )
    if incomplete := headers.filter("lacking != ''").first():
        raise InputError(
            f"The header of {incomplete.file_name} lacks {incomplete.lacking}."
        )
    return headers
