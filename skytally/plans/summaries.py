"""Precompute yearly sketches and query them over any year range without scanning the flights."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from skytally.operators import summaries
from skytally.settings import DEFAULT_YEARS, YearRange
from skytally.sources.schemas import BIGINT, INT, STRING, build_schema
from skytally.sources.year_table import YearTable


@dataclass(frozen=True)
class SketchTable:
    """A table with one sketch per origin and year, stored at ``<summaries_dir>/<name>``."""

    name: str
    count_column: str
    summarize: Callable[[DataFrame], DataFrame]
    estimate: Callable[[DataFrame, YearRange], DataFrame]

    def store(
        self,
        flights: DataFrame,
        summaries_dir: str,
        years: Collection[int] | None = None,
    ) -> None:
        """Build sketches from ``flights`` and overwrite the table, or only the ``years`` partitions if given."""
        table = self._table(flights.sparkSession, summaries_dir)
        if years is None:
            table.overwrite(self.summarize(flights).hint("rebalance", "year"))
        else:
            filtered_flights = flights.filter(col("year").isin(*years))
            table.replace_years(
                self.summarize(filtered_flights).hint("rebalance", "year"), years
            )

    def answer(
        self, spark: SparkSession, summaries_dir: str, years: YearRange = DEFAULT_YEARS
    ) -> DataFrame:
        """Return estimates per origin over ``years``, using only the stored sketches."""
        return self.estimate(self._table(spark, summaries_dir).read(), years)

    def _table(self, spark: SparkSession, summaries_dir: str) -> YearTable:
        columns = {
            "origin": STRING,
            "year": INT,
            self.count_column: BIGINT,
            "sketch": BinaryType(),
        }
        return YearTable(spark, f"{summaries_dir}/{self.name}", build_schema(columns))


TAXI_OUT = SketchTable(
    "taxi_out", "n_values", summaries.summarize_taxi_out, summaries.taxi_out_percentiles
)
SERVICES = SketchTable(
    "services", "n_flights", summaries.summarize_services, summaries.distinct_services
)
SKETCH_TABLES = {table.name: table for table in (TAXI_OUT, SERVICES)}
