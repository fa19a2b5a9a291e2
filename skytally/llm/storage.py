"""Utilities for accessing shared storage from tasks and limiting disk usage in long-running jobs."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from skytally.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves to the same location on every node."""
    filesystem, location = files.hadoop_path(spark, path)
    return filesystem.makeQualified(location).toUri().toASCIIString()


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at a URI from :func:`qualify_path`, for use in a task."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, filesystem)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so Spark can delete the shuffle files of materialized results.

    Spark deletes shuffle files when their plans are garbage collected, which can otherwise take half an hour.
    In the meantime, shuffle files from every phase of a job would accumulate on the executors' disks.
    """
    spark._jvm.System.gc()
