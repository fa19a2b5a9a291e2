"""Concurrent output writers for writing a partitioned table without buffering a task's rows in memory."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from skytally.session import temporary_setting

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers up to one encoded row group. Above this limit, a task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64
ROW_GROUP_BYTES = 16 << 20


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tasks write each row directly to its partition's file instead of sorting all rows first.

    Spark only supports this as a session-level config. Contexts may overlap, and the last to exit restores it.
    """
    return temporary_setting(
        spark, OPEN_FILES_SETTING, lambda current: int(current) or MAX_OPEN_FILES
    )
