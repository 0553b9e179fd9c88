"""Helpers for running independent Spark jobs concurrently, so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable[..., Result], *args
) -> Future[Result]:
    """Submit `func` to the thread pool, inheriting the caller's job group, scheduler pool and scratch scope."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(func), *args
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items concurrently and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, spark, func, item) for item in items]
    return [future.result() for future in futures]
