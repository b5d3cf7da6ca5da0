"""Fixity tests using synthetic, deliberately corrupted WARC archives."""

from __future__ import annotations

import gzip
import hashlib
from itertools import accumulate
from pathlib import Path
from random import Random

from pyspark.sql import functions as F

from payvigil.llm.fixity import (
    LEAF_DEPTH,
    audit_replica,
    build_merkle_tree,
    compare_merkle_trees,
    read_root_hash,
)
from payvigil.llm.warc import hash_records
from tests.llm.corpus import to_multiset


def make_warc_record(record_id: str | None, body: bytes = b"some body") -> bytes:
    id_header = f"WARC-Record-ID: {record_id}\r\n" if record_id else ""
    return (
        f"WARC/1.1\r\n{id_header}content-length: {len(body)}\r\n\r\n".encode()
        + body
        + b"\r\n\r\n"
    )


def packed(plain: bytes) -> bytes:
    return gzip.compress(plain, mtime=0)


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_archive(archive_dir: Path, records_by_file: dict[str, list[bytes]]) -> str:
    archive_dir.mkdir()
    for file_name, records in records_by_file.items():
        (archive_dir / file_name).parent.mkdir(exist_ok=True)
        (archive_dir / file_name).write_bytes(b"".join(records))
    return str(archive_dir)


def test_record_hashes_cover_every_byte(spark, tmp_path):
    bodies = [
        b"",
        make_warc_record("inner") + packed(make_warc_record("inner")),
        Random(18).randbytes(300_000),
        bytes(5_000_000),
        b"",
    ]
    uncompressed = [make_warc_record(None, body) for body in bodies]
    records_by_file = {
        "a b/plain é.warc": [b"junk", *uncompressed, b"WARC/1.1\r\ncut"],
        "packed.warc.gz": [*map(packed, uncompressed)],
    }
    hashes_df = hash_records(
        spark,
        write_archive(
            tmp_path / "odd name", records_by_file | {"notes.txt": [b"no archive"]}
        ),
    )
    assert to_multiset(
        hashes_df.select(
            "file", "offset", "length", F.lower(F.hex("sha256")), "readable"
        )
    ) == to_multiset(
        (
            file_name,
            offset,
            len(record),
            hashlib.sha256(record).hexdigest(),
            len(record) > 20,
        )
        for file_name, records in records_by_file.items()
        for record, offset in zip(records, accumulate(map(len, records), initial=0))
    )


def test_audit_locates_every_type_of_corruption(spark, tmp_path):
    rng = Random(19)
    large_records = [
        packed(make_warc_record(f"large-{index}", rng.randbytes(9000)))
        for index in range(600)
    ]
    one, two, three = (
        make_warc_record(record_id) for record_id in ("one", "two", "three")
    )
    reference_files = {"large.warc.gz": large_records, "same.warc": [one, one]} | {
        f"{name}.warc": [one, two, three]
        for name in ("body", "header", "cut", "gap", "emptied", "lost")
    }
    replica_files = {
        "large.warc.gz": [
            flip_bit(record, 99) if index in (7, 8, 555) else record
            for index, record in enumerate(large_records)
        ],
        "same.warc": [one, one],
        "body.warc": [one, flip_bit(two, len(two) - 6), three],
        "header.warc": [one, flip_bit(two, 0), three],
        "cut.warc": [one, two[:-9]],
        "gap.warc": [one, three],
        "emptied.warc": [],
        "new.warc": [make_warc_record(None)],
    }
    findings_df = audit_replica(
        spark,
        write_archive(tmp_path / "sound", reference_files),
        write_archive(tmp_path / "damaged", replica_files),
    )
    second_offset = len(one)
    third_offset = len(one + two)
    all_missing = [
        (0, "missing", "one"),
        (second_offset, "missing", "two"),
        (third_offset, "missing", "three"),
    ]
    expected = {
        "large.warc.gz": [
            (len(b"".join(large_records[:index])), "unreadable", f"large-{index}")
            for index in (7, 8, 555)
        ],
        "body.warc": [(second_offset, "changed", "two")],
        "header.warc": [(second_offset, "unreadable", "two")],
        "cut.warc": [
            (second_offset, "unreadable", "two"),
            (third_offset, "missing", "three"),
        ],
        "gap.warc": [
            (second_offset, "missing", "two"),
            (third_offset, "moved", "three"),
        ],
        "emptied.warc": all_missing,
        "lost.warc": all_missing,
        "new.warc": [(0, "unexpected", None)],
    }
    assert to_multiset(
        findings_df.select("file", "offset", "problem", "record_id")
    ) == to_multiset(
        (file_name, *finding)
        for file_name, file_findings in expected.items()
        for finding in file_findings
    )


def test_identical_replicas_share_a_root_hash_and_matching_subtrees_are_skipped(
    spark, tmp_path
):
    hashes_df = hash_records(
        spark,
        write_archive(
            tmp_path / "archive",
            {f"{name}.warc": [make_warc_record(name)] * 3 for name in "ab"},
        ),
    )

    def write_tree(name: str, corrupted_files: list[str], partitions: int = 1) -> str:
        digest = F.when(F.col("file").isin(corrupted_files), F.lit(b"other")).otherwise(
            F.col("sha256")
        )
        build_merkle_tree(
            hashes_df.withColumn("sha256", digest).repartition(partitions),
            str(tmp_path / name),
        )
        return str(tmp_path / name)

    reference = write_tree("sound", [])
    repartitioned = write_tree("again", [], partitions=4)
    one_corrupted = write_tree("one", ["a.warc"])
    both_corrupted = write_tree("both", ["a.warc", "b.warc"])
    assert (
        read_root_hash(spark, reference)
        == read_root_hash(spark, repartitioned)
        != read_root_hash(spark, one_corrupted)
    )
    assert compare_merkle_trees(spark, reference, repartitioned).collect() == []

    # Leaf hashes differ for both files, but the internal nodes differ only for the first, so the second is skipped.
    (tmp_path / "mixed").mkdir()
    for depth in range(LEAF_DEPTH + 1):
        level = f"level-{depth}"
        (tmp_path / "mixed" / level).symlink_to(
            Path(both_corrupted if depth == LEAF_DEPTH else one_corrupted, level)
        )
    assert {
        row.file
        for row in compare_merkle_trees(
            spark, reference, str(tmp_path / "mixed")
        ).collect()
    } == {"a.warc"}


def test_empty_archives(spark, tmp_path):
    empty_archive = write_archive(tmp_path / "empty", {})
    populated_archive = write_archive(
        tmp_path / "filled", {"a.warc": [make_warc_record("a")]}
    )
    assert audit_replica(spark, empty_archive, empty_archive).collect() == []
    assert [
        row.problem
        for row in audit_replica(spark, populated_archive, empty_archive).collect()
    ] == ["missing"]
