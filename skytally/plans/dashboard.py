"""Views for the seven dashboard analyses, computed from the marts alone."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skytally import settings
from skytally.functions.numeric import round_half_even
from skytally.operators import (
    airports,
    cancellations,
    carriers,
    marts,
    options,
    recommendation,
    routes,
)
from skytally.session import run_concurrently
from skytally.sources.mart_store import read_mart

log = logging.getLogger(__name__)

# Maps each analysis to the ``Dashboard`` methods that supply its selectors, charts and tables.
ANALYSES = {
    "airline_delays": (
        "carrier_options",
        "carrier_ranking",
        "carrier_trend",
        "carrier_table",
    ),
    "cancellations": (
        "cancellations_by_month",
        "cancellations_by_weekday",
        "cancellation_causes",
    ),
    "taxi_out": ("longest_taxi_out", "taxi_out_table"),
    "delay_causes": ("airport_options", "airport_causes", "airport_causes_by_year"),
    "haul_length": ("haul_mix",),
    "busiest_routes": ("busiest_routes", "routes_table"),
    "recommendation": (
        "route_options",
        "route_ranking",
        "recommendation_table",
        "recommendation_message",
    ),
}
VIEWS = {view: analysis for analysis, views in ANALYSES.items() for view in views}


@dataclass(frozen=True)
class DashboardParams:
    """User-configurable parameters. An airport missing from the data falls back to the first available one."""

    years: settings.YearRange = settings.DEFAULT_YEARS
    min_carrier_flights: int = settings.MIN_CARRIER_FLIGHTS
    trend_carriers: tuple[str, ...] = ("AA", "DL", "UA", "WN")
    min_airport_flights: int = settings.MIN_AIRPORT_FLIGHTS
    top_airports: int = settings.TOP_AIRPORTS
    airport: str = "JFK"
    routes_from: str = ""
    top_routes: int = settings.TOP_ROUTES
    origin: str = "JFK"
    dest: str = "LAX"
    min_route_flights: int = settings.MIN_ROUTE_CARRIER_FLIGHTS
    weights: settings.RiskWeights = settings.DEFAULT_WEIGHTS


class Dashboard:
    """Builds the views for one set of parameters from a results or export directory."""

    def __init__(
        self,
        spark: SparkSession,
        marts_dir: str,
        carrier_names: DataFrame,
        choices: DashboardParams = DashboardParams(),
    ):
        self._spark = spark
        self._marts_dir = marts_dir
        self._names = carrier_names
        self._choices = choices
        self._years = choices.years

    def view(self, name: str) -> DataFrame:
        """Return the named view, which must be one of ``VIEWS``."""
        if name not in VIEWS:
            raise ValueError(f"unknown view {name!r}; choose from {', '.join(VIEWS)}")
        return getattr(self, name)()

    def publish(self, out_dir: str) -> DataFrame:
        """Write each view to ``<analysis>/<view>``, overwriting existing output, and return the row counts."""

        def write_view(view_name: str) -> int:
            observation = Observation()
            df = self.view(view_name).observe(observation, count("*").alias("n_rows"))
            df.write.mode("overwrite").parquet(
                f"{out_dir}/{VIEWS[view_name]}/{view_name}"
            )
            log.info("view %s published", view_name)
            return observation.get["n_rows"]

        row_counts = run_concurrently(self._spark, write_view, VIEWS)
        return self._spark.createDataFrame(
            pa.table(
                {
                    "analysis": list(VIEWS.values()),
                    "view_name": list(VIEWS),
                    "n_rows": row_counts,
                }
            )
        )

    def carrier_options(self) -> DataFrame:
        return options.carrier_options(self._read(marts.CARRIER_DELAYS), self._names)

    def carrier_ranking(self) -> DataFrame:
        mart = self._read(marts.CARRIER_DELAYS)
        return carriers.carrier_ranking(
            mart, self._names, self._years, self._choices.min_carrier_flights
        )

    def carrier_trend(self) -> DataFrame:
        return carriers.carrier_trend(
            self._read(marts.CARRIER_DELAYS), self._choices.trend_carriers, self._years
        )

    def carrier_table(self) -> DataFrame:
        return _round_for_display(self.carrier_ranking().drop("op_carrier", "pct_rank"))

    def cancellations_by_month(self) -> DataFrame:
        return cancellations.by_month(self._read(marts.CANCELLATIONS_TIME), self._years)

    def cancellations_by_weekday(self) -> DataFrame:
        return cancellations.by_weekday(
            self._read(marts.CANCELLATIONS_TIME), self._years
        )

    def cancellation_causes(self) -> DataFrame:
        return cancellations.cause_shares(
            self._read(marts.CANCELLATION_CAUSES), self._years
        )

    def longest_taxi_out(self) -> DataFrame:
        mart = self._read(marts.AIRPORT_TAXI_OUT)
        choices = self._choices
        return airports.longest_taxi_out(
            mart, self._years, choices.min_airport_flights, choices.top_airports
        )

    def taxi_out_table(self) -> DataFrame:
        return _round_for_display(self.longest_taxi_out())

    def airport_options(self) -> DataFrame:
        return options.airport_options(
            self._read(marts.AIRPORT_DELAY_CAUSES), self._choices.airport
        )

    def airport_causes(self) -> DataFrame:
        return airports.cause_shares(self._causes_at_airport(), self._years)

    def airport_causes_by_year(self) -> DataFrame:
        return airports.causes_by_year(self._causes_at_airport(), self._years)

    def haul_mix(self) -> DataFrame:
        mart = self._read(marts.DISTANCE_CARRIERS)
        return carriers.haul_mix(
            mart, self._names, self._years, self._choices.min_carrier_flights
        )

    def busiest_routes(self) -> DataFrame:
        mart = self._read(marts.ROUTES)
        return routes.busiest_routes(
            mart, self._years, self._choices.routes_from, self._choices.top_routes
        )

    def routes_table(self) -> DataFrame:
        return _round_for_display(self.busiest_routes().drop("origin", "dest"))

    def route_options(self) -> DataFrame:
        return options.route_options(
            self._read(marts.ROUTE_CARRIER_STATS),
            self._choices.origin,
            self._choices.dest,
        )

    def route_ranking(self) -> DataFrame:
        return recommendation.rank_carriers(self._route_candidates(), self._names)

    def recommendation_table(self) -> DataFrame:
        ranked_candidates = self._route_candidates().withColumn(
            "risk_rank", recommendation.risk_rank()
        )
        return recommendation.build_comparison_tables(
            ranked_candidates, self._names, "risk_rank"
        ).orderBy("risk_rank")

    def recommendation_message(self) -> DataFrame:
        return recommendation.messages(
            self._route_candidates(), self._names, self._years
        )

    def _read(self, mart: marts.Mart) -> DataFrame:
        return read_mart(self._spark, self._marts_dir, mart)

    def _causes_at_airport(self) -> DataFrame:
        return airports.filter_by_airport(
            self._read(marts.AIRPORT_DELAY_CAUSES), self._choices.airport
        )

    @cached_property
    def _route(self) -> tuple[str, str]:
        return options.get_default_route(
            self._read(marts.ROUTE_CARRIER_STATS),
            self._choices.origin,
            self._choices.dest,
        )

    def _route_candidates(self) -> DataFrame:
        stats = recommendation.filter_by_route(
            self._read(marts.ROUTE_CARRIER_STATS), *self._route
        )
        return recommendation.candidates(
            stats, self._years, self._choices.min_route_flights, self._choices.weights
        )


def _round_for_display(df: DataFrame) -> DataFrame:
    """Round all double columns to two decimal places."""
    return df.withColumns(
        {
            name: round_half_even(name, 2)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
