"""Export each mart as a single Parquet file for consumers outside the cluster."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.marts import ALL_MARTS, Mart
from skytally.session import run_concurrently
from skytally.sources import files
from skytally.sources.mart_store import export_name, mart_table, read_mart
from skytally.sources.schemas import REPORTED_COLUMNS
from skytally.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)


def export_marts(
    spark: SparkSession, results_dir: str, export_dir: str, header_names: bool = False
) -> None:
    """Write ``<mart>.parquet`` for all eight marts, replacing any previous export.

    The previous export is replaced only after all new files are complete. The directory then lists only
    these eight files. A directory with other content raises ``FileExistsError`` rather than being cleared.

    With ``header_names``, the code columns use the raw files' header names, such as ``OP_CARRIER``,
    for consumers that expect those names and, unlike Spark, are case-sensitive.
    """
    if unexpected_entries := set(files.list_visible_names(spark, export_dir)) - set(
        map(export_name, ALL_MARTS)
    ):
        raise FileExistsError(
            f"{export_dir} holds entries that are no part of an export: {sorted(unexpected_entries)}"
        )
    mart_dfs = {
        mart: _read_required_mart(spark, results_dir, mart) for mart in ALL_MARTS
    }
    column_mapping = (
        {name: name.upper() for name in REPORTED_COLUMNS} if header_names else {}
    )

    with ScratchFolder(spark, "_exporting", parent=export_dir) as staging:

        def write_single_file(mart: Mart) -> str:
            mart_dir = staging / mart.name
            mart_dfs[mart].withColumnsRenamed(column_mapping).coalesce(1).write.option(
                "maxRecordsPerFile", 0
            ).parquet(mart_dir)
            (data_file,) = files.list_visible_names(spark, mart_dir)
            return f"{mart_dir}/{data_file}"

        for mart, data_file in zip(
            ALL_MARTS, run_concurrently(spark, write_single_file, ALL_MARTS)
        ):
            files.move(
                spark, data_file, f"{export_dir}/{export_name(mart)}", replace=True
            )
            log.info("exported %s", export_name(mart))


def export_inventory(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read back each exported file and return its row count and size in bytes."""
    row_dfs = (
        read_mart(spark, export_dir, mart).selectExpr(
            f"'{export_name(mart)}'", "1", "0"
        )
        for mart in ALL_MARTS
    )
    file_sizes = files.list_data_files(spark, export_dir).selectExpr(
        "substring_index(path, '/', -1)", "0", "length"
    )
    return (
        reduce(DataFrame.union, [*row_dfs, file_sizes])
        .toDF("file_name", "n_rows", "n_bytes")
        .groupBy("file_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
    )


def _read_required_mart(spark: SparkSession, results_dir: str, mart: Mart) -> DataFrame:
    table = mart_table(spark, results_dir, mart)
    if files.exists(spark, table.path) and (df := table.read()).inputFiles():
        return df
    raise FileNotFoundError(f"mart {mart.name} has no data file in {results_dir}")
