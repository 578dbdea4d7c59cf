"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so one job's short final stage does not leave the cluster idle.

    Threads inherit the caller's job group, tags and scratch scope. Results are returned in input order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)


def memoize(job: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``job`` to run lazily and cache its result. Concurrent callers block until that result is ready."""
    lock, cached_job = Lock(), cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result
