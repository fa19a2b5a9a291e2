"""Readers for a dataset folder, which stores each input table as ``<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.sources import schemas

TABLE_SCHEMAS = {
    "flights": schemas.FLIGHTS_SCHEMA,
    "flight_csv_lines": schemas.CSV_LINES_SCHEMA,
    "flight_reloads": schemas.RELOADS_SCHEMA,
    "flight_corrections": schemas.CORRECTIONS_SCHEMA,
    "route_requests": schemas.ROUTE_REQUESTS_SCHEMA,
    "carriers": schemas.CARRIERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")
