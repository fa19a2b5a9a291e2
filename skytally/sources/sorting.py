"""Sorting with a bounded number of rows per task, independent of the session's shuffle partition count."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from skytally.session import run_concurrently
from skytally.sources import files
from skytally.sources.scratch import ScratchFolder

# A flight row takes about 20 bytes in Parquet, but about 300 during a sort.
ROWS_PER_SORT = 500_000


def num_sort_partitions(n_rows: float) -> int:
    """Return the number of range partitions needed to sort ``n_rows`` rows."""
    return max(math.ceil(n_rows / ROWS_PER_SORT), 1)


def write_sorted(
    materialized: DataFrame, folder: str, n_files: int, key: str, salt: Column
) -> None:
    """Write ``materialized`` to a new ``folder`` as at most ``n_files`` Parquet files, each a sorted range of ``key``.

    The ``salt`` spreads a skewed key across several range partitions. A file too large for one task to sort
    is built by concatenating sorted chunks.
    """
    n_chunks = n_files * num_sort_partitions(materialized.count() / n_files)
    partitioned = materialized.withColumn("_salt", salt).repartitionByRange(
        n_chunks, key, "_salt"
    )
    sorted_chunks = partitioned.drop("_salt").sortWithinPartitions(key)
    if n_chunks == n_files:
        _write_one_file_per_task(sorted_chunks, folder)
        return
    with ScratchFolder(materialized.sparkSession, "_sorting", parent=folder) as scratch:
        _write_one_file_per_task(sorted_chunks, scratch / "pieces")
        _concat_sorted_chunks(scratch, materialized.schema, folder, n_files)


def _concat_sorted_chunks(
    scratch: ScratchFolder, schema: StructType, folder: str, n_files: int
) -> None:
    """Concatenate each group of consecutive chunks into one file, preserving row order."""
    spark = scratch.spark
    # Spark numbers the part files in range partition order.
    names = sorted(
        files.list_visible_names(spark, scratch / "pieces"),
        key=lambda name: int(name.split("-")[1]),
    )
    chunks_per_file = math.ceil(len(names) / n_files)

    def concat_group(start: int) -> None:
        paths = (
            scratch / f"pieces/{name}"
            for name in names[start : start + chunks_per_file]
        )
        # Read each chunk separately: a multi-file scan orders files by size, not in the order given.
        chunks = (spark.read.schema(schema).parquet(path) for path in paths)
        concat_dir = scratch / f"joined-{start}"
        _write_one_file_per_task(
            reduce(DataFrame.union, chunks).coalesce(1), concat_dir
        )
        (name,) = files.list_visible_names(spark, concat_dir)
        files.move(spark, f"{concat_dir}/{name}", f"{folder}/{name}")

    run_concurrently(spark, concat_group, range(0, len(names), chunks_per_file))


def _write_one_file_per_task(rows: DataFrame, folder: str) -> None:
    rows.write.option("maxRecordsPerFile", 0).parquet(folder)
