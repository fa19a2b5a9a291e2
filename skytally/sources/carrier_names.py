"""Carrier name lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.sources import schemas


def read_carriers(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``op_carrier`` and ``carrier_name`` from Parquet, or return an empty DataFrame if no path is given."""
    if path:
        return spark.read.schema(schemas.CARRIERS_SCHEMA).parquet(path)
    return spark.range(0).selectExpr(
        *(f"string(NULL) AS {name}" for name in schemas.CARRIERS_SCHEMA.names)
    )
