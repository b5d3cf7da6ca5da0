"""Submit independent Spark jobs concurrently to keep the cluster busy between stages."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_SETTING = "spark.payvigil.parallelJobs"
DEFAULT_PARALLEL_JOBS = 16


def parallel_jobs(spark: SparkSession) -> int:
    """Return the configured number of concurrent jobs, used unless the caller overrides it."""
    return int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))


def map_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Map `func` over `items` concurrently, preserving order. Calls inherit the job group and scratch scope."""
    with ThreadPoolExecutor(max_workers or parallel_jobs(spark)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            for future in futures:
                future.cancel()


def run_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_parallel(spark, lambda step: step(), steps)
