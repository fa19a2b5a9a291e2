"""End-to-end pipelines for the initial load of raw CSV files and for late-arriving corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import recommendation
from skytally.operators.marts import ROUTE_CARRIER_STATS, ROUTES
from skytally.operators.routes import busiest_routes
from skytally.plans.export import export_marts
from skytally.plans.ingest import ingest_pending_years
from skytally.plans.maintenance import merge_corrections
from skytally.plans.marts import compute_marts
from skytally.settings import (
    DEFAULT_WEIGHTS,
    DEFAULT_YEARS,
    MIN_ROUTE_CARRIER_FLIGHTS,
    TOP_ROUTES,
    RiskWeights,
    YearRange,
)
from skytally.sources import files
from skytally.sources.mart_store import read_mart
from skytally.sources.raw_folder import RawFolder
from skytally.sources.scratch import materialize

_RUN_OPEN = "_RUN_OPEN"
_RUN_CLOSED = "_RUN_CLOSED"


def get_stage_dirs(work_dir: str) -> tuple[str, str, str]:
    """Return a pipeline's flight table, mart and export directories."""
    return f"{work_dir}/flights", f"{work_dir}/results", f"{work_dir}/export"


def run_busiest_routes_pipeline(
    spark: SparkSession,
    raw_dir: str | RawFolder,
    work_dir: str,
    years: YearRange = DEFAULT_YEARS,
    top_n: int = TOP_ROUTES,
) -> DataFrame:
    """Ingest, aggregate and export, then read the busiest routes from the export.

    Writes ``flights``, ``results`` and ``export`` under ``work_dir``. A failed stage aborts
    the run, and the next run skips the years that are already loaded.
    """
    table_dir, results_dir, export_dir = (
        f"{work_dir}/{name}" for name in ("flights", "results", "export")
    )
    ingest_pending_years(spark, raw_dir, table_dir)
    compute_marts(spark, table_dir, results_dir)
    export_marts(spark, results_dir, export_dir)
    return busiest_routes(read_mart(spark, export_dir, ROUTES), years, top_n=top_n)


def corrections_to_recommendations(
    corrections: DataFrame,
    work_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Merge corrections, refresh affected mart years, export, and compare each route's old and new recommendation.

    Uses the directories from :func:`get_stage_dirs` and writes ``rejected`` and ``earlier_picks`` under ``work_dir``.
    A run interrupted at any point can be retried with the same result: the table tracks the years to refresh,
    and the snapshot of previous recommendations is retained until a run completes.
    """
    spark = corrections.sparkSession
    table_dir, results_dir, export_dir = get_stage_dirs(work_dir)
    snapshot_dir = f"{work_dir}/earlier_picks"

    def compute_recommendations() -> DataFrame:
        stats = read_mart(spark, export_dir, ROUTE_CARRIER_STATS)
        return recommendation.select_safest_per_route(
            recommendation.candidates(stats, years, min_flights, weights)
        )

    if not files.exists(spark, f"{snapshot_dir}/{_RUN_OPEN}"):
        compute_recommendations().write.mode("overwrite").parquet(snapshot_dir)
        files.touch(spark, f"{snapshot_dir}/{_RUN_OPEN}")
    if changed_years := merge_corrections(
        corrections, table_dir, f"{work_dir}/rejected"
    ):
        compute_marts(spark, table_dir, results_dir, changed_years)
    export_marts(spark, results_dir, export_dir)
    changes = materialize(
        recommendation.compare_recommendations(
            spark.read.parquet(snapshot_dir), compute_recommendations()
        ),
        "picks",
    )
    files.move(spark, f"{snapshot_dir}/{_RUN_OPEN}", f"{snapshot_dir}/{_RUN_CLOSED}")
    return changes
