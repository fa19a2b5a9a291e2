"""Build, write and audit the marts derived from the flight table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from skytally.operators.marts import ALL_MARTS, MART_FAMILIES, Mart, pre_aggregate
from skytally.session import run_concurrently
from skytally.sources.flight_table import FlightTable
from skytally.sources.mart_store import mart_table, read_mart
from skytally.sources.scratch import ScratchFolder, materialize

log = logging.getLogger(__name__)

# Relative tolerance for comparing measures, since floating-point sums depend on row order.
_FLOAT_TOLERANCE = 1e-9


def compute_marts(
    spark: SparkSession,
    table_dir: str,
    results_dir: str,
    years: Collection[int] | None = None,
) -> None:
    """Run :func:`save_marts` on the flight table in ``table_dir`` and mark the years as refreshed."""
    table = FlightTable(spark, table_dir)
    save_marts(table.read_settled(), results_dir, years)
    table.note_refreshed(table.unrefreshed_years() if years is None else years)


def save_marts(
    flights: DataFrame, results_dir: str, years: Collection[int] | None = None
) -> None:
    """Build all eight marts in two scans of the flights and write each to its own directory.

    Existing marts are overwritten. If ``years`` is given, only those partitions are read, computed and overwritten.
    """
    spark = flights.sparkSession
    if years is not None:
        flights = flights.filter(col("year").isin(*years))

    def save_family(marts: Sequence[Mart]) -> None:
        with ScratchFolder(spark, "mart-totals") as scratch:
            totals = scratch.store("totals", pre_aggregate(flights, marts))
            run_concurrently(
                spark,
                lambda mart: _write_mart(
                    mart, mart.of_shared_totals(totals), results_dir, years
                ),
                marts,
            )

    run_concurrently(spark, save_family, MART_FAMILIES)
    log.info("all %d marts saved in %s", len(ALL_MARTS), results_dir)


def save_mart(mart: Mart, flights: DataFrame, results_dir: str) -> None:
    """Build and write a single mart, overwriting any existing data."""
    _write_mart(mart, mart.of(flights), results_dir, None)


def mart_inventory(spark: SparkSession, results_dir: str) -> DataFrame:
    """Return the row count and the number of flights covered for each stored mart and year."""
    mart_dfs = (
        read_mart(spark, results_dir, mart).selectExpr(
            f"'{mart.name}' AS mart", "year", f"{mart.row_count} AS covered"
        )
        for mart in ALL_MARTS
    )
    return (
        reduce(DataFrame.union, mart_dfs)
        .groupBy("mart", "year")
        .agg(count("*").alias("n_rows"), F.sum("covered").alias("n_flights"))
    )


def audit_marts(flights: DataFrame, results_dir: str) -> DataFrame:
    """Reconcile the stored marts against marts recomputed from ``flights``.

    For each mart and year, count the groups that are missing from the stored mart, exist only in it (surplus),
    or have a changed measure. ``is_current`` is true for years with no mismatches; the others need a refresh.
    """
    spark = flights.sparkSession

    def diff_family(marts: Sequence[Mart]) -> DataFrame:
        totals = materialize(pre_aggregate(flights, marts), "mart-totals")
        comparisons = (
            (mart, mart.of_shared_totals(totals), read_mart(spark, results_dir, mart))
            for mart in marts
        )
        return reduce(DataFrame.union, starmap(_diff_mart_groups, comparisons))

    mismatch_counts = (
        count_if(col("verdict") == kind).alias(f"n_{kind}")
        for kind in ("missing", "surplus", "changed")
    )
    return (
        reduce(DataFrame.union, run_concurrently(spark, diff_family, MART_FAMILIES))
        .groupBy("mart", "year")
        .agg(*mismatch_counts, (count("verdict") == 0).alias("is_current"))
    )


def _diff_mart_groups(mart: Mart, fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer join the fresh and stored marts and label each group's mismatch type (null if it matches)."""
    join_condition = " AND ".join(f"fresh.{key} <=> stored.{key}" for key in mart.keys)
    measures_match = " AND ".join(
        f"(fresh.{name} <=> stored.{name} OR abs(fresh.{name} - stored.{name}) <= {_FLOAT_TOLERANCE} * (1 + abs(fresh.{name})))"
        for name in (measure.name for measure in mart.measures)
    )
    return (
        fresh.alias("fresh")
        .join(stored.alias("stored"), expr(join_condition), "full")
        .selectExpr(
            f"'{mart.name}' AS mart",
            "coalesce(fresh.year, stored.year) AS year",
            f"""CASE WHEN stored.{mart.row_count} IS NULL THEN 'missing'
                     WHEN fresh.{mart.row_count} IS NULL THEN 'surplus'
                     WHEN ({measures_match}) IS NOT TRUE THEN 'changed' END AS verdict""",
        )
    )


def _write_mart(
    mart: Mart, df: DataFrame, results_dir: str, years: Collection[int] | None
) -> None:
    table = mart_table(df.sparkSession, results_dir, mart)
    # Rebalance so that small marts write one file per year and larger ones are split by size.
    df = df.hint("rebalance", "year")
    if years is None:
        table.overwrite(df)
    else:
        table.replace_years(df, years)
    log.info("mart %s saved", mart.name)
