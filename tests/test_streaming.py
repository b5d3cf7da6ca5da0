"""Tests for streaming jobs with out-of-order events and crashes between the commits of a micro-batch."""

from __future__ import annotations

import pytest
from payvigil.sources.tables import stream_table
from payvigil.streaming.ingest import AttemptIngest
from payvigil.streaming.sequences import CardSwitchAlerts, FailStreaks
from payvigil.streaming.sessions import Sessions
from tests.awkward import generate_edge_case_tables
from tests.support import add_file, assert_same_rows, at, run_sql, settings

BATCH_COUNT = 4


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_streaming_ingest_matches_batch_load(spark, awkward_dir, tmp_path):
    lines = generate_edge_case_tables()["attempt_lines"]
    for batch in (lines[200:], lines[:250], lines[::7]):
        add_file(tmp_path, "attempt_lines", batch)
    job = AttemptIngest(spark, str(tmp_path / "job"))
    job.catch_up(stream_table(spark, str(tmp_path), "attempt_lines", files_per_batch=1))
    expected_df = spark.createDataFrame(run_sql("load_attempt_files", awkward_dir))
    assert len(job.attempts.current()) == 3
    assert_same_rows(
        job.attempts.read(), expected_df.filter("fault IS NULL").drop("fault")
    )
    assert_same_rows(
        job.quarantine.read().select("tx_id", "fault"),
        expected_df.select("tx_id", "fault").dropna(),
    )


def run_stream_with_late_event(job, input_dir, columns: list[str]) -> list[list[tuple]]:
    """Stream two failures, then a late success timestamped between them, in one run; return the result after each batch."""
    first_failure = {
        "tx_id": 1,
        "timestamp_tr": at(0),
        "status": "fail",
        "error_group": "fraud",
        "card_mask_hash": "A",
    }
    last_failure = {
        "tx_id": 2,
        "timestamp_tr": at(3600),
        "status": "fail",
        "card_mask_hash": "B",
    }
    late_success = {
        "tx_id": 3,
        "timestamp_tr": at(1800),
        "status": "success",
        "card_mask_hash": "A",
    }
    add_file(input_dir, "attempts", [])
    query = job.start(stream_table(job.spark, str(input_dir), "attempts"))
    results = []
    try:
        for batch in ([last_failure, first_failure], [late_success]):
            add_file(
                input_dir, "attempts", [{"id_user": 1, **attempt} for attempt in batch]
            )
            query.processAllAvailable()
            results.append(job.result().select(columns).collect())
    finally:
        query.stop()
    return results


def test_late_attempt_merges_two_sessions(spark, tmp_path):
    job = Sessions(spark, str(tmp_path / "job"))
    assert run_stream_with_late_event(job, tmp_path, ["s_tx", "s_cards"]) == [
        [(1, 1), (1, 1)],
        [(3, 2)],
    ]


def test_late_success_splits_fail_streak(spark, tmp_path):
    job = FailStreaks(spark, str(tmp_path / "job"))
    assert run_stream_with_late_event(
        job, tmp_path, ["num_fail_streaks", "open_streak"]
    ) == [[(1, 2)], [(2, 1)]]


def test_late_attempt_retracts_alert(spark, tmp_path):
    job = CardSwitchAlerts(spark, str(tmp_path / "job"))
    assert run_stream_with_late_event(job, tmp_path, ["tx_id", "prev_tx_id"]) == [
        [(2, 1)],
        [],
    ]
