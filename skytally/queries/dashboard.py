"""Publish the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.dashboard import DashboardParams, Dashboard
from skytally.queries.marts import stored_marts
from skytally.sources.dataset import read_table
from skytally.sources.scratch import ScratchFolder

DASHBOARD_PARAMS = DashboardParams(
    min_carrier_flights=100,
    trend_carriers=("QV", "XT", "ZK", "XB"),
    min_airport_flights=40,
    airport="QAV",
    origin="QAV",
    dest="XLO",
)


def publish_dashboard_views(
    spark: SparkSession, data_dir: str, params: DashboardParams = DASHBOARD_PARAMS
) -> DataFrame:
    """Write the marts, publish the tables for all seven analyses from them, and return a listing of the tables."""
    dashboard = Dashboard(
        spark,
        stored_marts(spark, data_dir),
        read_table(spark, data_dir, "carriers"),
        params,
    )
    return dashboard.publish(ScratchFolder(spark, "dashboard").path)
