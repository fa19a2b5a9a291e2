"""Streaming sources backed by directories of Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.session import get_core_parallelism
from skytally.sources.scratch import ScratchFolder

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 25_000


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each file that arrives in ``source_dir`` once, regardless of its modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table as a stream of about ``n_batches`` micro-batches, to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files in a
    temporary copy, which contains only the columns of ``schema``.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        path = ScratchFolder(spark, "replay").path
        df.write.option("maxRecordsPerFile", _rows_per_file(df, n_batches)).parquet(
            path, mode="append"
        )
        df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / n_batches)
    )


def _rows_per_file(df: DataFrame, n_batches: int) -> int:
    """Return a per-file row limit that gives every batch a file, and large batches one file per core."""
    rows_per_batch = math.ceil(df.count() / n_batches)
    return min(
        rows_per_batch,
        max(
            math.ceil(rows_per_batch / get_core_parallelism(df.sparkSession)),
            _MIN_ROWS_PER_FILE,
        ),
    )
