"""Helpers to configure a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings improve performance and output readability. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Copy waves, micro-batches and jobs repeat the same stages. These three settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName("keyferry").config(map=RECOMMENDED_SETTINGS)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If the value was already set, it may belong to an overlapping block, which will restore the original.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def run_pipelined(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 8
) -> Iterator[Result]:
    """Yield the results of ``jobs`` in order while later jobs run in the background to keep the cluster busy.

    Jobs inherit the caller's job group, so cancelling the group cancels them. No new jobs start after a failure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        yield from pool.map(
            lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs]
        )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent ``jobs`` concurrently and return their results in submission order."""
    return list(run_pipelined(spark, jobs))
