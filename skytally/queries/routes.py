"""Route-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import options, routes
from skytally.operators.marts import ROUTE_CARRIER_STATS, ROUTES
from skytally.settings import DEFAULT_YEARS, TOP_ROUTES, YearRange
from skytally.sources.dataset import read_flights

_TOP_ROUTES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, origin, dest))::INT AS route_rank, origin, dest,
       origin || ' -> ' || dest AS route, count(*) AS n_flights, avg(coalesce(yearly_delay, 0)) AS avg_arr_delay,
       100 * count(*) FILTER (arr_delay >= 15) / count(*) AS pct_delayed, coalesce(sum(cancelled), 0) AS n_cancelled,
       avg(coalesce(yearly_distance, 0)) AS avg_distance
FROM (SELECT *, avg(arr_delay) OVER route_year AS yearly_delay, avg(distance) OVER route_year AS yearly_distance
      FROM flights WINDOW route_year AS (PARTITION BY origin, dest, year))
WHERE year BETWEEN 2009 AND 2018 AND {origins} AND dest IS NOT NULL
GROUP BY origin, dest QUALIFY route_rank <= 20
"""


def route_options(
    spark: SparkSession, data_dir: str, origin: str = "QAV", dest: str = "XLO"
) -> DataFrame:
    """List the available origins and their destinations, with sort positions and default flags."""
    return options.route_options(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir)), origin, dest
    )


ROUTE_OPTIONS_SQL = """
SELECT origin, dest, (dense_rank() OVER (ORDER BY origin))::INT AS origin_position,
       (row_number() OVER (PARTITION BY origin ORDER BY dest))::INT AS dest_position,
       origin = first(origin) OVER (ORDER BY origin <> 'QAV', origin) AS default_origin,
       dest = first(dest) OVER (PARTITION BY origin ORDER BY dest <> 'XLO', dest) AS default_dest
FROM (SELECT DISTINCT origin, dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL)
"""


def busiest_routes(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    top_n: int = TOP_ROUTES,
) -> DataFrame:
    """Return the top routes by flight count, with their on-time performance."""
    return routes.busiest_routes(
        ROUTES.of(read_flights(spark, data_dir)), years, top_n=top_n
    )


BUSIEST_ROUTES_SQL = _TOP_ROUTES_SQL.format(origins="origin IS NOT NULL")


def busiest_routes_from_origin(
    spark: SparkSession,
    data_dir: str,
    origin_text: str = " qav ",
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return the busiest routes from a user-entered origin, ignoring the input's case and surrounding whitespace."""
    return routes.busiest_routes(
        ROUTES.of(read_flights(spark, data_dir)), years, origin_text
    )


BUSIEST_ROUTES_FROM_ORIGIN_SQL = _TOP_ROUTES_SQL.format(origins="origin = 'QAV'")


def busiest_routes_per_origin(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    top_n: int = TOP_ROUTES,
) -> DataFrame:
    """Return each origin's busiest routes, with their share of its departures."""
    return routes.rank_routes_per_origin(
        ROUTES.of(read_flights(spark, data_dir)), years, top_n
    )


BUSIEST_ROUTES_PER_ORIGIN_SQL = """
SELECT origin, dest, (row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, dest))::INT AS route_rank,
       count(*) AS n_flights, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share,
       100 * count(*) FILTER (arr_delay >= 15) / count(*) AS pct_delayed
FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest QUALIFY route_rank <= 20
"""


def dominant_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.5% of a year's flights."""
    return routes.dominant_routes(ROUTES.of(read_flights(spark, data_dir)))


DOMINANT_ROUTES_SQL = """
SELECT year, origin, dest, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_flights, count(*) AS n_flights
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY year, origin, dest QUALIFY 200 * count(*) >= year_flights
"""


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market concentration, top carrier and delay rate per route and year."""
    return routes.compute_competition(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))
    )


ROUTE_COMPETITION_SQL = """
SELECT origin, dest, year, count(*) AS n_flights, count(DISTINCT op_carrier) AS n_carriers,
       first(op_carrier ORDER BY carrier_flights DESC, op_carrier) AS top_carrier,
       max(carrier_flights) / count(*) AS top_share, avg(carrier_flights) / count(*) AS concentration,
       100 * avg((arr_delay >= 15)::INT) AS pct_delayed
FROM (SELECT *, count(*) OVER (PARTITION BY origin, dest, year, op_carrier) AS carrier_flights FROM flights)
WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL GROUP BY ALL
"""


def route_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes each carrier opened or closed year over year."""
    return routes.detect_network_changes(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))
    )


ROUTE_NETWORK_CHANGES_SQL = """
WITH served AS (
    SELECT year, op_carrier, origin, dest, count(*) AS n FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL GROUP BY ALL),
served_before AS (SELECT * REPLACE (year + 1 AS year) FROM served)
SELECT year, op_carrier, origin, dest, IF(served.n IS NULL, 'closed', 'opened') AS change_type,
       coalesce(served.n, served_before.n) AS n_flights
FROM served FULL JOIN served_before USING (year, op_carrier, origin, dest)
WHERE (served.n IS NULL OR served_before.n IS NULL)
  AND year IN (SELECT year FROM served INTERSECT SELECT year FROM served_before)
"""


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90, p99 and maximum arrival delay per route and carrier."""
    return routes.compute_delay_percentiles(read_flights(spark, data_dir))


ROUTE_DELAY_PERCENTILES_SQL = """
SELECT origin, dest, op_carrier, n AS n_with_delay_data, delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99, delays[n] AS worst_delay
FROM (SELECT origin, dest, op_carrier, count(*) AS n, list(arr_delay ORDER BY arr_delay) AS delays FROM flights
      WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL)
"""
