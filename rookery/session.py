"""Spark session setup and helpers for parallelism and concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; the library produces the same output in a custom session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of players, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh runs several hundred distinct stages; the default cache of 100 would thrash.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A table partitioned by day has hundreds of folders; avoid one listing task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Let writes partitioned by verdict keep their few files open instead of sorting every row.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("rookery").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Count ``df`` and return the task count for ``rows_per_task``, with at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, df.count() // rows_per_task + 1)


@contextmanager
def concurrent_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(action, *args)`` function that runs Spark actions concurrently.

    This lets small jobs use the cores left idle by a large job's stragglers. The jobs inherit the
    caller's job group, so cancelling it cancels them too. Exiting the context waits for all jobs.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:

        def submit(action: Callable, *args) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), *args
            )

        yield submit


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order."""
    with concurrent_jobs(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
