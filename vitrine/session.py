"""Spark session setup and session-level helpers."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds compress well and are expensive to decode, so even small shuffle partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Consecutive loads and micro-batches reuse far more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On local disk, listing files on the driver is cheaper than a Spark job, and Hadoop forks for most file operations.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Use RocksDB on a cluster, where streaming state is too large for the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64


def is_local_master(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    mode_settings = (
        LOCAL_SETTINGS if master and is_local_master(master) else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("vitrine").config(
        map={**SETTINGS, **mode_settings, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks overlap with other work.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value for the rest of the session unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition to avoid buffering and sorting its rows.

    The setting is never restored, because a concurrent write planned without the sort may still depend on it.
    """
    set_conf_if_unset(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
