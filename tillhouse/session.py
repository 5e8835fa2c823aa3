"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def create_session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Create a session builder with the recommended settings. The library also works with any existing session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # The JVM doesn't JIT-compile methods above this size, and the generated parser for a wide CSV can exceed it.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Jobs run the same plans for each feed and delivery, but by default Spark caches only 100 generated classes,
        # and every stream recompiles them under its own class loader.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which determines the number of salts and ranges."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that one Spark job's straggler tasks don't leave the cluster idle.

    Results are returned in input order. If a step fails, its exception is raised after the other steps finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
