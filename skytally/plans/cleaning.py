"""Write a cleaned copy of the flight table, so marts aggregate normalized codes and deduplicated flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import cleaning
from skytally.session import run_concurrently
from skytally.sources import files, schemas
from skytally.sources.flight_table import FlightTable
from skytally.sources.scratch import ScratchFolder
from skytally.sources.year_table import YearTable


def clean_table(
    spark: SparkSession, table_dir: str, clean_dir: str, quarantine_dir: str
) -> DataFrame:
    """Run :func:`save_clean_flights` on the table in ``table_dir``. Output paths must not overlap it."""
    files.validate_no_overlap(spark, table_dir, clean_dir, quarantine_dir)
    return save_clean_flights(
        FlightTable(spark, table_dir).read_settled(), clean_dir, quarantine_dir
    )


def save_clean_flights(
    flights: DataFrame, clean_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write the cleaned flights to a separate flight table and return its contents.

    Rows with a missing flight key are written unchanged to ``quarantine_dir``. Existing outputs are overwritten.
    """
    spark = flights.sparkSession
    output_table = FlightTable(spark, clean_dir, schemas.CLEAN_FLIGHTS_SCHEMA)

    def write_clean() -> None:
        with ScratchFolder(spark, "cleaning") as scratch:
            duplicate_hashes = scratch.store(
                "repeated", cleaning.duplicate_key_hashes(flights)
            )
            output_table.overwrite(cleaning.clean_flights(flights, duplicate_hashes))

    def write_quarantine() -> None:
        missing_key_flights = cleaning.flights_with_missing_key(flights).hint(
            "rebalance", "year"
        )
        YearTable(spark, quarantine_dir, schemas.FLIGHTS_SCHEMA).overwrite(
            missing_key_flights
        )

    run_concurrently(spark, lambda write: write(), [write_clean, write_quarantine])
    return output_table.read()
