"""Access to marts stored in the cluster's results folder or exported for external consumers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.marts import ALL_MARTS, Mart
from skytally.sources import files
from skytally.sources.scratch import kept_in_memory
from skytally.sources.year_table import YearTable


def mart_table(spark: SparkSession, results_dir: str, mart: Mart) -> YearTable:
    """Return a mart's table in the results folder. It is partitioned by year to allow incremental refreshes."""
    return YearTable(spark, f"{results_dir}/{mart.name}", mart.schema)


def export_name(mart: Mart) -> str:
    return f"{mart.name}.parquet"


def read_mart(spark: SparkSession, folder: str, mart: Mart) -> DataFrame:
    """Read a mart from a results folder or from an export."""
    export_path = f"{folder}/{export_name(mart)}"
    if files.exists(spark, export_path):
        return spark.read.schema(mart.schema).parquet(export_path)
    return mart_table(spark, folder, mart).read()


@contextmanager
def marts_in_memory(spark: SparkSession, folder: str) -> Iterator[None]:
    """Cache all marts in ``folder`` within the context, so that repeated queries load each mart only once."""
    with ExitStack() as stack:
        for mart in ALL_MARTS:
            stack.enter_context(kept_in_memory(read_mart(spark, folder, mart)))
        yield
