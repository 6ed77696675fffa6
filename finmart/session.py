"""Spark session configuration and helpers for running independent jobs concurrently in one session."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 64

# Sizing (master, memory, shuffle partitions) and spark.checkpoint.dir come from the cluster configuration.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build reuses far more generated classes than the default codegen cache size of 100, and isolated
    # sessions (one per streaming query) would compile and warm up their own copies.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The streaming monitors keep three days of transactions in state, which may not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "finmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def try_run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    """Run independent jobs concurrently and return their completed futures. A failure does not stop other jobs."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(with_session(job)) for name, job in jobs.items()}


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently and return their results, raising the first failure after all finish."""
    return {
        name: future.result()
        for name, future in try_run_concurrently(spark, jobs).items()
    }
