"""Parse and hash records from plain or per-record gzipped WARC files, tolerating corrupt data."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payvigil.sources import files

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 16
_BUFFER_BYTES = 4 << 20
_RECORDS_PER_BATCH = 4096


def hash_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """Hash the raw bytes of each record in the `.warc` and `.warc.gz` files under `archive_path`.

    Returns one row per record with `file` (relative to `archive_path`), `offset`, `length`, `sha256`, `readable`,
    `record_id` and `target_uri`. Every byte belongs to exactly one row: corrupt data is reported as an unreadable
    range up to the next record marker. Tasks stream files through PyArrow, so files and records can be of any size.
    """
    file_system, path = files.resolve(spark, archive_path)
    root = file_system.makeQualified(path)
    uri = root.toUri().toString()
    prefix = root.toString().rstrip("/")

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_dir = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with io.BufferedReader(
                arrow_fs.open_input_file(f"{base_dir}/{name}"), _BUFFER_BYTES
            ) as file:
                for records in batched(
                    _iter_records(file, name.endswith(".gz")), _RECORDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(
                        [record | {"file": name} for record in records], _RECORD_SCHEMA
                    )

    files_df = spark.read.load(
        archive_path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    paths_df = files_df.select(F.substr("path", F.lit(len(prefix) + 2)).alias("file"))
    return paths_df.mapInArrow(scan_files, from_arrow_schema(_RECORD_SCHEMA))


def _iter_records(file: BinaryIO, is_gzip: bool) -> Iterator[dict]:
    offset, size = 0, file.seek(0, io.SEEK_END)
    while offset < size:
        parsed = (
            _parse_compressed_record(file, offset)
            if is_gzip
            else _parse_plain_record(file, offset, size)
        )
        end, header = parsed or (
            _find_marker(
                file, _GZIP_START if is_gzip else _PLAIN_START, offset + 1, size
            ),
            b"",
        )
        digest = hashlib.sha256()
        for chunk_start in range(offset, end, _CHUNK_BYTES):
            digest.update(
                _read_at(file, chunk_start, min(_CHUNK_BYTES, end - chunk_start))
            )
        yield {
            "offset": offset,
            "length": end - offset,
            "sha256": digest.digest(),
            "readable": parsed is not None,
            "record_id": _get_header_field(header, b"WARC-Record-ID"),
            "target_uri": _get_header_field(header, b"WARC-Target-URI"),
        }
        offset = end


def _read_at(file: BinaryIO, offset: int, n_bytes: int) -> bytes:
    file.seek(offset)
    return file.read(n_bytes)


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\r\n" + name + rb":([^\r]*)", header, re.IGNORECASE)
    return match and match[1].strip().decode(errors="replace")


def _parse_compressed_record(file: BinaryIO, offset: int) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at `offset`, or None if it is not an intact record."""
    if _read_at(file, offset, len(_GZIP_START)) != _GZIP_START:
        return None
    file.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(_CHUNK_BYTES // 8)
        try:
            decompressed = decompressor.decompress(compressed, _CHUNK_BYTES)
        except zlib.error:
            return None
        if not compressed and not decompressed:
            return None
        prefix += decompressed[: _CHUNK_BYTES - len(prefix)]
    if not prefix.startswith(_PLAIN_START):
        return None
    return file.tell() - len(decompressor.unused_data), prefix.partition(_BLANK_LINE)[0]


def _parse_plain_record(
    file: BinaryIO, offset: int, file_size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at `offset`, or None if its header or length is invalid."""
    header, separator, _ = _read_at(file, offset, _CHUNK_BYTES).partition(_BLANK_LINE)
    content_length = _get_header_field(header, b"Content-Length") or ""
    if not (
        separator
        and header.startswith(_PLAIN_START)
        and re.fullmatch("[0-9]{1,18}", content_length)
    ):
        return None
    content_end = offset + len(header) + len(separator) + int(content_length)
    if (
        content_end > file_size
        or _read_at(file, content_end, len(separator)) != separator
    ):
        return None
    return content_end + len(separator), header


def _find_marker(file: BinaryIO, marker: bytes, offset: int, file_size: int) -> int:
    """Return the offset of the next occurrence of `marker`, or `file_size` if there is none."""
    for chunk_start in range(offset, file_size, _CHUNK_BYTES):
        if (
            index := _read_at(file, chunk_start, _CHUNK_BYTES + len(marker)).find(
                marker
            )
        ) >= 0:
            return chunk_start + index
    return file_size
