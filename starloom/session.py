"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh compiles several hundred generated classes, most of which recur in every run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the load jobs. If omitted, ``master`` comes from spark-submit."""
    builder = SparkSession.builder.appName("starloom").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def started_together(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[Iterator[T]]:
    """Submit all ``jobs`` to a thread pool and yield an iterator of results in submission order.

    A failed job raises when its result is consumed. Exiting the context waits for remaining jobs.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        yield (future.result() for future in futures)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run ``jobs`` concurrently and return their results in submission order."""
    with started_together(spark, jobs) as results:
        return list(results)
