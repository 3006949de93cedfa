"""Concurrent execution of independent Spark jobs, so short jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = 32
) -> list:
    """Run `jobs` in threads that inherit the caller's job group, and return their results."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
