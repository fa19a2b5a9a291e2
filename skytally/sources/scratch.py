"""Helpers for materializing intermediate results to shared storage or caching them in memory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# This many narrow rows use on the order of a hundred megabytes of executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return context.getCheckpointDir()


class ScratchFolder:
    """A uniquely named scratch folder, created under ``parent`` (the shared folder by default).

    It contains only this run's output and is the only thing the library ever deletes. As a context
    manager it is removed on exit; otherwise it is retained so that lazily evaluated DataFrames can read it.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.spark = spark
        self.path = f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        files.make_folder(spark, self.path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and read them back.

        This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
        statistics, so that it broadcasts the result only if it is small.
        """
        rows.write.parquet(self / name)
        return self.spark.read.schema(rows.schema).parquet(self / name)

    def remove(self, name: str = "") -> None:
        """Delete the entry ``name``, or the whole folder if no name is given."""
        filesystem, jvm_path = files.hadoop_path(self.spark, self / name)
        filesystem.delete(jvm_path, True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` with :meth:`ScratchFolder.store` in a new scratch folder that is not cleaned up."""
    return ScratchFolder(rows.sparkSession, prefix).store("rows", rows)


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return (
        materialized.hint("broadcast")
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


@contextmanager
def kept_in_memory(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
