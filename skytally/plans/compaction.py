"""Compact the small files that appends and merges leave in the flight table's year partitions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from skytally.session import run_concurrently
from skytally.sources.flight_table import FlightTable
from skytally.sources.scratch import materialize

TARGET_FILE_BYTES = 128 << 20


def compact_table(
    spark: SparkSession, table_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite only the year partitions that have more files than needed at ``target_bytes`` per file.

    Rows are unchanged, so the marts stay current. Each year is verified and replaced independently, and an
    interrupted run is safe to retry. Returns each year's control totals, plus file counts and sizes before and after.
    """
    if target_bytes <= 0:
        raise ValueError(f"the target size must be positive, not {target_bytes}")
    table = FlightTable(spark, table_dir)
    table.open_for_change()
    table.refuse_if_unsettled()
    sizes_before = materialize(table.file_sizes(), "file-sizes")
    max_files_by_year = {
        year: max_files
        for year, n_files, n_bytes in sizes_before.collect()
        if n_files > (max_files := math.ceil(n_bytes / target_bytes))
    }
    run_concurrently(
        spark,
        lambda year: table.compact_year(year, max_files_by_year[year]),
        sorted(max_files_by_year),
    )
    return (
        table.read()
        .groupBy("year")
        .agg(
            count("*").alias("n_flights"),
            count_distinct("fl_date").alias("n_days"),
            F.sum("arr_delay").alias("sum_arr_delay"),
        )
        .join(sizes_before.toDF("year", "n_files_before", "n_bytes_before"), "year")
        .join(table.file_sizes().toDF("year", "n_files_after", "n_bytes_after"), "year")
    )
