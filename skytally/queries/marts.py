"""Queries that build, write, refresh, export and merge the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.operators import marts, revisions, routes
from skytally.plans import export
from skytally.plans.marts import (
    audit_marts,
    compute_marts,
    mart_inventory,
    save_mart,
    save_marts,
)
from skytally.queries.flight_table import RELOADED_FLIGHTS_SQL, stored_flights
from skytally.settings import YearRange
from skytally.sources.dataset import read_flights, read_table
from skytally.sources.mart_store import read_mart
from skytally.sources.schemas import ROUTE_CARRIER_KEY
from skytally.sources.scratch import ScratchFolder

MERGED_YEARS = YearRange(2011, 2015)


def _materialize_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    results_dir = ScratchFolder(spark, "results").path
    save_mart(mart, read_flights(spark, data_dir), results_dir)
    return read_mart(spark, results_dir, mart)


def stored_marts(spark: SparkSession, data_dir: str) -> str:
    """Materialize all eight marts from the dataset's flights and return the output directory."""
    results_dir = ScratchFolder(spark, "results").path
    save_marts(read_flights(spark, data_dir), results_dir)
    return results_dir


def mart_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return flight counts, delays and cancellations per carrier and year."""
    return _materialize_mart(spark, data_dir, marts.CARRIER_DELAYS)


MART_CARRIER_DELAYS_SQL = """
SELECT op_carrier, year, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       sum((arr_delay >= 15)::INT)::BIGINT AS n_delayed, sum(cancelled) AS n_cancelled
FROM flights GROUP BY ALL
"""


def mart_cancellations_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return flight and cancellation counts per year, month and day of week."""
    return _materialize_mart(spark, data_dir, marts.CANCELLATIONS_TIME)


MART_CANCELLATIONS_TIME_SQL = """
SELECT year, month(fl_date)::INT AS month, (dayofweek(fl_date) + 1)::INT AS day_of_week,
       count(*) AS n_flights, sum(cancelled) AS n_cancelled
FROM flights GROUP BY ALL
"""


def mart_cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return cancellation counts per year and cancellation code."""
    return _materialize_mart(spark, data_dir, marts.CANCELLATION_CAUSES)


MART_CANCELLATION_CAUSES_SQL = """
SELECT year, cancellation_code, count(*) AS n_cancelled FROM flights WHERE cancelled = 1 GROUP BY ALL
"""


def mart_airport_taxi_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return mean taxi times per origin and year."""
    return _materialize_mart(spark, data_dir, marts.AIRPORT_TAXI_OUT)


MART_AIRPORT_TAXI_OUT_SQL = """
SELECT origin, year, count(*) AS n_flights, avg(taxi_out) AS avg_taxi_out, avg(taxi_in) AS avg_taxi_in
FROM flights GROUP BY ALL
"""


def mart_airport_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return total delay minutes by cause per origin and year."""
    return _materialize_mart(spark, data_dir, marts.AIRPORT_DELAY_CAUSES)


MART_AIRPORT_DELAY_CAUSES_SQL = """
SELECT origin, year, count(*) AS n_flights, sum(carrier_delay) AS sum_carrier_delay,
       sum(weather_delay) AS sum_weather_delay, sum(nas_delay) AS sum_nas_delay,
       sum(security_delay) AS sum_security_delay, sum(late_aircraft_delay) AS sum_late_aircraft_delay
FROM flights GROUP BY ALL
"""


def mart_distance_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return flight counts, mean delay and mean distance per carrier, distance bucket and year."""
    return _materialize_mart(spark, data_dir, marts.DISTANCE_CARRIERS)


MART_DISTANCE_CARRIERS_SQL = """
SELECT op_carrier,
       CASE WHEN distance < 500 THEN 'short (<500 mi)'
            WHEN distance < 1500 THEN 'medium (500-1500 mi)'
            ELSE 'long (>1500 mi)' END AS distance_bucket,
       year, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, avg(distance) AS avg_distance
FROM flights GROUP BY ALL
"""


def mart_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return traffic and on-time performance per route and year."""
    return _materialize_mart(spark, data_dir, marts.ROUTES)


MART_ROUTES_SQL = """
SELECT origin, dest, year, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       sum((arr_delay >= 15)::INT)::BIGINT AS n_delayed, sum(cancelled) AS n_cancelled, avg(distance) AS avg_distance
FROM flights GROUP BY ALL
"""


def mart_route_carrier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return on-time performance per route, carrier and year, used for recommendations."""
    return _materialize_mart(spark, data_dir, marts.ROUTE_CARRIER_STATS)


MART_ROUTE_CARRIER_STATS_SQL = """
SELECT origin, dest, op_carrier, year, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
       avg(arr_delay) AS avg_arr_delay, sum((arr_delay >= 15)::INT)::BIGINT AS n_delayed, sum(cancelled) AS n_cancelled
FROM flights GROUP BY ALL
"""


def compute_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight table partitioned by year, build all eight marts from it, and return yearly row counts."""
    results_dir = ScratchFolder(spark, "results").path
    compute_marts(spark, stored_flights(spark, data_dir).path, results_dir)
    return mart_inventory(spark, results_dir)


MART_INVENTORY_SQL = f"""
SELECT mart, year, count(*) AS n_rows, sum(n_flights)::BIGINT AS n_flights
FROM (SELECT 'carrier_delays' AS mart, year, n_flights FROM ({MART_CARRIER_DELAYS_SQL})
      UNION ALL SELECT 'cancellations_time', year, n_flights FROM ({MART_CANCELLATIONS_TIME_SQL})
      UNION ALL SELECT 'cancellation_causes', year, n_cancelled FROM ({MART_CANCELLATION_CAUSES_SQL})
      UNION ALL SELECT 'airport_taxi_out', year, n_flights FROM ({MART_AIRPORT_TAXI_OUT_SQL})
      UNION ALL SELECT 'airport_delay_causes', year, n_flights FROM ({MART_AIRPORT_DELAY_CAUSES_SQL})
      UNION ALL SELECT 'distance_carriers', year, n_flights FROM ({MART_DISTANCE_CARRIERS_SQL})
      UNION ALL SELECT 'routes', year, n_flights FROM ({MART_ROUTES_SQL})
      UNION ALL SELECT 'route_carrier_stats', year, n_flights FROM ({MART_ROUTE_CARRIER_STATS_SQL}))
GROUP BY ALL
"""


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts, export each as a single file, and return each file's row count and size in bytes."""
    export_dir = ScratchFolder(spark, "export").path
    export.export_marts(spark, stored_marts(spark, data_dir), export_dir)
    return export.export_inventory(spark, export_dir)


def refresh_marts_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all eight marts, overwrite only the reloaded years, and return ``route_carrier_stats``."""
    results_dir = stored_marts(spark, data_dir)
    reloaded, years = revisions.get_latest_revisions(
        read_table(spark, data_dir, "flight_reloads")
    )
    save_marts(reloaded, results_dir, years)
    return read_mart(spark, results_dir, marts.ROUTE_CARRIER_STATS).withColumn(
        "refreshed", col("year").isin(*years)
    )


REFRESHED_ROUTE_CARRIER_STATS_SQL = f"""
WITH reloaded AS ({RELOADED_FLIGHTS_SQL})
SELECT *, year IN (SELECT year FROM flight_reloads) AS refreshed
FROM (WITH flights AS (FROM reloaded) {MART_ROUTE_CARRIER_STATS_SQL})
"""


def stale_mart_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts and audit them against the flights with reloads applied to find stale years."""
    reloaded, years = revisions.get_latest_revisions(
        read_table(spark, data_dir, "flight_reloads")
    )
    current_flights = (
        read_flights(spark, data_dir)
        .filter(~col("year").isin(*years))
        .unionByName(reloaded)
    )
    return audit_marts(current_flights, stored_marts(spark, data_dir))


_MART_GROUPS_SQL = " UNION ALL ".join(
    f"SELECT '{mart.name}' AS mart, year, row({', '.join(mart.keys)})::VARCHAR AS mart_key, m::VARCHAR AS content "
    f"FROM ({sql}) m"
    for mart, sql in [
        (marts.CARRIER_DELAYS, MART_CARRIER_DELAYS_SQL),
        (marts.CANCELLATIONS_TIME, MART_CANCELLATIONS_TIME_SQL),
        (marts.CANCELLATION_CAUSES, MART_CANCELLATION_CAUSES_SQL),
        (marts.AIRPORT_TAXI_OUT, MART_AIRPORT_TAXI_OUT_SQL),
        (marts.AIRPORT_DELAY_CAUSES, MART_AIRPORT_DELAY_CAUSES_SQL),
        (marts.DISTANCE_CARRIERS, MART_DISTANCE_CARRIERS_SQL),
        (marts.ROUTES, MART_ROUTES_SQL),
        (marts.ROUTE_CARRIER_STATS, MART_ROUTE_CARRIER_STATS_SQL),
    ]
)
STALE_MART_YEARS_SQL = f"""
WITH reloaded AS ({RELOADED_FLIGHTS_SQL}),
stored AS ({_MART_GROUPS_SQL}),
fresh AS (WITH flights AS (FROM reloaded) {_MART_GROUPS_SQL})
SELECT mart, year, count(*) FILTER (stored.content IS NULL) AS n_missing,
       count(*) FILTER (fresh.content IS NULL) AS n_surplus,
       count(*) FILTER (stored.content <> fresh.content) AS n_changed,
       n_missing + n_surplus + n_changed = 0 AS is_current
FROM stored FULL JOIN fresh USING (mart, year, mart_key) GROUP BY mart, year
"""


def merge_route_carrier_years(
    spark: SparkSession, data_dir: str, years: YearRange = MERGED_YEARS
) -> DataFrame:
    """Roll up the yearly metrics per route and carrier over a year range."""
    mart = marts.ROUTE_CARRIER_STATS
    merged = mart.merge_years(
        mart.of(read_flights(spark, data_dir)), ROUTE_CARRIER_KEY, years
    )
    return merged.select(
        *ROUTE_CARRIER_KEY,
        "n_flights",
        "n_with_delay_data",
        "n_delayed",
        "n_cancelled",
        "avg_arr_delay",
    )


MERGED_ROUTE_CARRIER_YEARS_SQL = """
SELECT origin, dest, op_carrier, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
       count(*) FILTER (arr_delay >= 15) AS n_delayed, coalesce(sum(cancelled), 0) AS n_cancelled,
       avg(arr_delay) AS avg_arr_delay
FROM flights
WHERE year BETWEEN 2011 AND 2015 AND origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL
GROUP BY ALL
"""


def merge_route_years_exact(
    spark: SparkSession, data_dir: str, years: YearRange = MERGED_YEARS
) -> DataFrame:
    """Compare each route's exact means over a year range with the flight-weighted means."""
    return routes.compare_exact_and_weighted_means(
        routes.EXACT_ROUTES.of(read_flights(spark, data_dir)), years
    )


EXACT_AND_WEIGHTED_ROUTE_MEANS_SQL = """
SELECT origin, dest, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data,
       avg(arr_delay) AS exact_arr_delay, avg(coalesce(yearly_delay, 0)) AS weighted_arr_delay,
       avg(distance) AS exact_distance, avg(coalesce(yearly_distance, 0)) AS weighted_distance
FROM (SELECT *, avg(arr_delay) OVER route_year AS yearly_delay, avg(distance) OVER route_year AS yearly_distance
      FROM flights WINDOW route_year AS (PARTITION BY origin, dest, year))
WHERE year BETWEEN 2011 AND 2015 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY ALL
"""


def merge_carrier_years_exact(
    spark: SparkSession, data_dir: str, years: YearRange = MERGED_YEARS
) -> DataFrame:
    """Compare each carrier's exact mean departure delay over a year range with the weighted mean in its ranking."""
    mart = marts.CARRIER_DELAYS.with_exact_means()
    merged = mart.merge_years(
        mart.of(read_flights(spark, data_dir)), ["op_carrier"], years
    )
    return merged.selectExpr(
        "op_carrier",
        "n_flights",
        "exact_dep_delay",
        "avg_dep_delay AS weighted_dep_delay",
    )


EXACT_AND_WEIGHTED_DEPARTURE_DELAYS_SQL = """
SELECT op_carrier, count(*) AS n_flights, avg(dep_delay) AS exact_dep_delay,
       avg(coalesce(yearly_delay, 0)) FILTER (arr_delay IS NOT NULL) AS weighted_dep_delay
FROM (SELECT *, avg(dep_delay) OVER (PARTITION BY op_carrier, year) AS yearly_delay FROM flights)
WHERE year BETWEEN 2011 AND 2015 AND op_carrier IS NOT NULL
GROUP BY ALL
"""


def merge_airport_years_exact(
    spark: SparkSession, data_dir: str, years: YearRange = MERGED_YEARS
) -> DataFrame:
    """Compare each origin's exact mean taxi times over a year range with the taxi-out ranking's weighted means."""
    mart = marts.AIRPORT_TAXI_OUT.with_exact_means()
    return mart.merge_years(
        mart.of(read_flights(spark, data_dir)), ["origin"], years
    ).selectExpr(
        "origin",
        "n_flights",
        "exact_taxi_out",
        "avg_taxi_out AS weighted_taxi_out",
        "exact_taxi_in",
        "avg_taxi_in AS weighted_taxi_in",
    )


EXACT_AND_WEIGHTED_TAXI_TIMES_SQL = """
SELECT origin, count(*) AS n_flights,
       avg(taxi_out) AS exact_taxi_out, avg(coalesce(yearly_out, 0)) AS weighted_taxi_out,
       avg(taxi_in) AS exact_taxi_in, avg(coalesce(yearly_in, 0)) AS weighted_taxi_in
FROM (SELECT *, avg(taxi_out) OVER airport_year AS yearly_out, avg(taxi_in) OVER airport_year AS yearly_in
      FROM flights WINDOW airport_year AS (PARTITION BY origin, year))
WHERE year BETWEEN 2011 AND 2015 AND origin IS NOT NULL
GROUP BY ALL
"""
