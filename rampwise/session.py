"""SparkSession defaults, configurable size limits and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.rampwise.taskRows"
BROADCAST_BYTES_SETTING = "spark.rampwise.broadcastBytes"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state never expires, so store it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "rampwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the library's broadcast size limit in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 << 20)))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first error, if any.
    """
    # Each job gets its own copy of the job group and the other local properties.
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
