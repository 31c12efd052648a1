"""Spark session creation and tuned job settings."""

import secrets
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled fact row is about 10 bytes, so the 256 MB default amounts to 25 million rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # For a small table with many partitions, write time depends on file count, not data size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Fact files hold many rows for their size, so even a small one benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Clean up shuffle files when a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Hadoop stages every write under attempt 0, so an append would also commit files left by a
    # killed process and duplicate rows. A random attempt ID isolates this process's staged files.
    "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31 - 1) + 1),
}

# For writing rows already clustered by partition: each task keeps its few output files open,
# avoiding Spark's sort by partition columns and the resulting spill.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# A fact row takes about 5 bytes on disk, so the default 128 MB split is too large for one task.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Sorting or aggregating narrow rows takes 10x their shuffle size, so the 64 MB default spills.
SMALL_SHUFFLE_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m"}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A pipeline or a single micro-batch generates more classes than the default limit of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply ``JOB_SETTINGS`` and ``more``, skipping keys already set on the session."""
    settings = {**JOB_SETTINGS, **(more or {})}
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def min_shuffle_partitions(
    spark: SparkSession, minimum: int
) -> AbstractContextManager[None]:
    """Temporarily use at least ``minimum`` shuffle partitions; AQE still coalesces small ones."""
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = spark.conf.get(key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return temporary_settings(
        spark, {key: str(minimum)} if minimum > int(current) else {}
    )
