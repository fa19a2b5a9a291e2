"""Spark session creation, temporary config overrides and concurrent job submission."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# With dynamic allocation, the cluster may have no executors yet when a job is planned.
_MIN_CORES = 8

_lock = threading.Lock()
_override_ref_counts: Counter = Counter()
_original_conf_values: dict = {}


def session_builder(app_name: str = "skytally") -> SparkSession.Builder:
    """Return a builder with the library's default config. Master, memory and sizing are left to the caller."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Recording the Python call site of every column makes building a plan several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_core_parallelism(spark: SparkSession) -> int:
    """Return the partition count for aggregated data, which is too small to need more tasks than there are cores."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, _MIN_CORES),
    )


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, adjust: Callable[[str], int]
) -> Iterator[None]:
    """Temporarily override the config ``name`` with ``adjust`` applied to its current value.

    Contexts may overlap: the first to enter applies the override, and the last to exit restores the original value.
    """
    key = spark._jsparkSession, name
    with _lock:
        if not _override_ref_counts[key]:
            _original_conf_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, adjust(spark.conf.get(name)))
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                if (original_value := _original_conf_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the input split size at ``max_bytes``, keeping the session's value if it is smaller."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return temporary_setting(
        spark, SPLIT_BYTES_SETTING, lambda current: min(parse_bytes(current), max_bytes)
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, for jobs too small to saturate the cluster on their own.

    Results preserve the order of ``items``. A failure is raised only after the other jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
