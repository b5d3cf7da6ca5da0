"""Test CSV line parsing and loading. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from payvigil.cli import main
from payvigil.jobs.ingest import import_report
from payvigil.plans.loading import load_attempt_files, load_user_files
from payvigil.sources.lines import (
    ATTEMPT_LAYOUT,
    MISSING_TOKENS,
    USER_LAYOUT,
    parse_delivery,
    read_line_files,
)
from payvigil.sources.scratch import materialize
from payvigil.sources.stored import StoredTable
from payvigil.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    settings,
    write_csv_files,
)


def parse_users(
    spark, lines: list[str], file_name: str = "test_users.csv"
) -> list[dict]:
    rows = [
        {"line_id": index, "file_name": file_name, "line": line}
        for index, line in enumerate(lines)
    ]
    parsed = index_by_key(
        parse_delivery(make_df(spark, "user_lines", rows), USER_LAYOUT), "line_id"
    )
    return [parsed[index] for index in range(len(lines))]


def test_valid_timestamps_match_python_fromisoformat(spark):
    timestamps = [
        "2024-02-29",
        "20240229T235959",
        "2024-07-01 10:00:00",
        "2024-07-01T10:00:00.1Z",
        "2024-07-01T10:00:00.123456+05:30",
        "2024-07-01 00:10:00-00:45",
        "1969-12-31T23:59:59.999999-23:59",
        "1582-10-10",
    ]
    expected = [datetime.fromisoformat(ts) for ts in timestamps]
    parsed = parse_users(spark, [f"1,{ts},,,," for ts in timestamps])
    assert [row["timestamp_reg"] for row in parsed] == [
        ts.replace(tzinfo=ts.tzinfo or UTC) for ts in expected
    ]


def test_invalid_timestamps_are_rejected(spark):
    timestamps = [
        "2023-02-29",
        "0000-01-01",
        "20240101",
        "2024-1-1",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00:00+0530",
    ]
    timestamps += [
        "2024-01-01T10:00:00.",
        "20240101T100000Z",
        "2024-01-01t10:00:00",
        "٢٠٢٤-01-01",
        "2024-01-01 ",
        "now",
    ]
    assert {
        row["fault"] for row in parse_users(spark, [f"1,{ts},,,," for ts in timestamps])
    } == {"time"}


def test_invalid_rows_report_first_error_and_have_null_fields(spark):
    expected_errors = {
        "x,soon,a,b,c,d": "fields",
        'x,soon,"a,b,c,d,2': "fields",
        "x,soon,a,b,c,d,2": "id",
        "NA,,a,b,c,d,1": "id",
        "1,soon,a,b,c,d,2": "time",
        "1,,a,b,c,d,2": "label",
        "1,,a,b,c,d,": "label",
    }
    parsed = parse_users(spark, list(expected_errors), "train_users.csv")
    assert [row["fault"] for row in parsed] == list(expected_errors.values())
    assert {row[name] for row in parsed for name in USER_LAYOUT.fields} == {None}


def test_long_lines_are_parsed_without_truncation(spark):
    valid_row, malformed_row = parse_users(
        spark, ['1,,"' + 'a"",' * 200_000 + '",,,', '1,,"' + '"",' * 200_000]
    )
    assert valid_row["email"] == 'a",' * 200_000
    assert malformed_row["fault"] == "fields"


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('aN A,"\\é\t'), min_size=4, max_size=4),
        min_size=10,
        max_size=40,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_quoted_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        ["1", "", *record] for record in records
    )
    parsed = parse_users(spark, buffer.getvalue().splitlines())
    expected = [
        [None if field in ("", *MISSING_TOKENS) else field for field in record]
        for record in records
    ]
    assert [
        [row[name] for name in USER_LAYOUT.fields[2:6]] for row in parsed
    ] == expected


def test_line_ids_follow_file_order(spark, tiny_dir, tmp_path, as_if_huge):
    write_csv_files(tiny_dir, tmp_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        lines = sorted(
            read_line_files(spark, str(tmp_path), ATTEMPT_LAYOUT).lines.collect()
        )
    raw_lines = [
        line
        for path in sorted(tmp_path.glob("*transactions*"))
        for line in path.read_text().splitlines()
    ]
    expected = [
        (line_id, line)
        for line_id, line in enumerate(raw_lines, start=1)
        if not line.startswith("id_user")
    ]
    assert [(row.line_id, row.line) for row in lines] == expected


def test_lines_are_numbered_across_file_splits_and_materialized_once(
    spark, tmp_path, monkeypatch
):
    for name in ("a", "b"):
        (tmp_path / f"test_users_{name}.csv").write_text(
            "".join(f"{name}{number}\n" for number in range(1, 2001))
        )
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("payvigil.sources.lines.materialize", materialize_spy)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_line_files(spark, str(tmp_path), USER_LAYOUT).lines
    expected = [
        (offset + n, n, f"{name}{n}")
        for offset, name in ((0, "a"), (2000, "b"))
        for n in range(1, 2001)
    ]
    assert sorted(lines.select("line_id", "line_no", "line").collect()) == expected
    assert row_counts.count(4000) == 1


def test_tables_round_trip_through_csv(spark, tiny_dir, tmp_path):
    write_csv_files(tiny_dir, tmp_path)
    users = read_table(spark, tiny_dir, "users").replace("", None)
    assert_same_rows(load_user_files(spark, str(tmp_path)).select(users.columns), users)
    attempts = read_table(spark, tiny_dir, "attempts").drop("tx_id").replace("", None)
    assert_same_rows(
        load_attempt_files(spark, str(tmp_path)).select(attempts.columns), attempts
    )


def write_files_with_headers(directory, **overrides: str) -> str:
    contents = {
        "train_users_1.csv": "is_fraud,traffic_type,reg_country,gender,email,timestamp_reg,id_user\n1,ppc,X,,a@b,,1\n",
        "train_users_2+é %.csv/part-0": "2,,a@b,male,Y,ppc,0\n3,,,,,,maybe\n",
        "test_users.csv": (
            'note,"email",gender,id_user,is_fraud,reg_country,timestamp_reg,traffic_type\n"a,b",,,4,,Z,,\n'
        ),
        "test_transactions.csv": f"{','.join(ATTEMPT_LAYOUT.fields)}\n4,,0,,,,,,,,,,\n\n4,,-0,,,,,,,,,,\n",
    }
    for name, text in (
        contents | {f"{name}.csv": text for name, text in overrides.items()}
    ).items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_text(text, encoding="utf-8")
    return str(directory)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    output = tmp_path / "out"
    report = {
        row[:2]: row[2:]
        for row in import_report(
            spark, write_files_with_headers(tmp_path), str(output)
        ).collect()
    }
    users = (
        StoredTable(spark, output / "users")
        .read()
        .select("id_user", "reg_country", "is_fraud", "split")
    )
    assert sorted(users.collect()) == [
        (1, "X", 1, "train"),
        (2, "Y", 0, "train"),
        (4, "Z", None, "test"),
    ]
    rejected = (
        StoredTable(spark, output / "users_by_file").read().filter("n_rejected > 0")
    )
    assert rejected.collect() == [("train_users_2+é %.csv/part-0", "train", 1, 1)]
    assert len(report) == 39
    assert report["train_users", "email"] == (5, 2, 1, 0, 1)
    assert report["train_users", "gender"] == (4, 2, 1, 1, 1)
    assert report["test_transactions", "amount"] == (3, 2, 0, 0, 1)
    assert report["train_transactions", "amount"] == (None, 0, 0, 0, 0)


@pytest.mark.parametrize(
    ("test_users", "message"),
    [
        (
            "id_user,timestamp_reg,gender,reg_country,traffic_type\n",
            "test_users.csv lacks email",
        ),
        (
            f"{','.join(USER_LAYOUT.fields)}\n4;;;;;;\n",
            "None of the 1 records of test_users",
        ),
    ],
)
def test_import_fails_on_unparseable_source(
    spark, tmp_path, capsys, test_users, message
):
    assert (
        main(
            [
                "import",
                write_files_with_headers(tmp_path, test_users=test_users),
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 1
    )
    assert message in capsys.readouterr().err


def test_rerun_overwrites_output_and_quarantine_tables(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loaded = load_user_files(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        StoredTable(spark, tmp_path / "users").read(),
        loaded.filter("fault IS NULL").drop("fault"),
    )
    quarantine = StoredTable(spark, tmp_path / "users_quarantine").read()
    invalid = (
        read_table(spark, awkward_dir, "user_lines")
        .distinct()
        .join(loaded.filter("fault IS NOT NULL"), "line_id")
    )
    assert_same_rows(quarantine, invalid.select(quarantine.columns))
    assert {row.fault for row in quarantine.collect()} == {
        "fields",
        "id",
        "time",
        "label",
    }
