"""Spark configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Gauge data compresses to a few bytes per row, so Spark's minimum partition sizes would leave
    # most cores idle on small inputs. Neither minimum affects large inputs.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Spark sizes tasks by compressed bytes. A reading takes about 5 bytes on disk but about 150 during
# a sort, so with the default partition sizes a task would hold gigabytes.
GAUGE_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    # After a shuffle, a task often buffers its days in an aggregate, a window and a join at once.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

MAX_OPEN_FILES = 64

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("hydrospark").config(map=STARTUP_DEFAULTS)
    if master is not None:
        builder = builder.master(master)
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the runtime defaults and ``extra_defaults`` to unset keys. None affects results."""
    for key, value in {**RUNTIME_DEFAULTS, **(extra_defaults or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a runtime setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so that partitioned writes skip the sort.

    By default Spark sorts all of a task's rows first, which can spill to disk. A task still falls
    back to sorting after `MAX_OPEN_FILES` partitions, so tasks are capped at 8 MB and 32 input
    files regardless of the session's settings. Concurrent threads must share one enclosing context.
    """
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with (
        setting(spark, max_bytes_key, GAUGE_PARTITION_SETTINGS[max_bytes_key]),
        setting(spark, open_cost_key, RUNTIME_DEFAULTS[open_cost_key]),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)),
    ):
        yield
