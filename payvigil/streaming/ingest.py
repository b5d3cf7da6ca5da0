"""Streaming ingestion of raw payment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payvigil.jobs.ingest import select_rejected_lines, select_valid_records
from payvigil.operators.frames import to_aliased_columns
from payvigil.operators.parallel import run_parallel
from payvigil.sources.lines import ATTEMPT_LAYOUT, is_record_line, parse_lines
from payvigil.streaming.job import StreamJob

_COUNT_AGGREGATES = {
    "n_skipped": "count_if(NOT is_record)",
    "n_loaded": "count_if(is_record AND fault IS NULL)",
    "n_rejected": "count_if(is_record AND fault IS NOT NULL)",
    "n_fails": "count_if(status = 'fail')",
}


class AttemptIngest(StreamJob):
    """Appends each record line exactly once to `attempts` or `quarantine`, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.attempts = self.table("attempts")
        self.quarantine = self.table("quarantine")
        self.tallies = self.table("tallies")

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_lines(
            lines.dropDuplicates(["line_id"]), ATTEMPT_LAYOUT
        ).withColumnRenamed("line_id", "tx_id")

    def apply(self, batch: DataFrame, commit: str) -> None:
        records = batch.filter(is_record_line())
        aggregates = {
            **_COUNT_AGGREGATES,
            "first_time": "min(timestamp_tr)",
            "last_time": "max(timestamp_tr)",
        }
        file_stats = (
            batch.withColumn("is_record", is_record_line())
            .groupBy("file_name")
            .agg(*to_aliased_columns(aggregates))
        )
        run_parallel(
            self.spark,
            lambda: self.attempts.append(select_valid_records(records), commit),
            lambda: self.quarantine.append(select_rejected_lines(records), commit),
            lambda: self.tallies.append(file_stats, commit),
        )

    def result(self) -> DataFrame:
        """Return per-file skipped, loaded and rejected counts, plus the failure count and time range of loaded rows."""
        totals = {name: f"sum({name})" for name in _COUNT_AGGREGATES}
        time_range = {"first_time": "min(first_time)", "last_time": "max(last_time)"}
        return (
            self.tallies.read()
            .groupBy("file_name")
            .agg(*to_aliased_columns(totals | time_range))
        )
