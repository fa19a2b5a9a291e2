"""Carrier queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import carriers, options, padding, sampling, subtotals
from skytally.operators.marts import (
    CARRIER_DELAYS,
    DISTANCE_CARRIERS,
    ROUTE_CARRIER_STATS,
)
from skytally.queries.marts import MART_DISTANCE_CARRIERS_SQL
from skytally.settings import DEFAULT_YEARS, YearRange
from skytally.sources.dataset import read_flights, read_table

MIN_FLIGHTS = 100

CARRIER_LABEL_SQL = "op_carrier || ' - ' || coalesce(carrier_name, 'other carrier')"


def _build_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return CARRIER_DELAYS.of(read_flights(spark, data_dir))


def carrier_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled, numbered list of the carriers present in the flight data."""
    return options.carrier_options(
        _build_carrier_delays(spark, data_dir), read_table(spark, data_dir, "carriers")
    )


CARRIER_OPTIONS_SQL = f"""
SELECT op_carrier, {CARRIER_LABEL_SQL} AS carrier, (row_number() OVER (ORDER BY op_carrier))::INT AS list_position
FROM (SELECT DISTINCT op_carrier FROM flights WHERE op_carrier IS NOT NULL) LEFT JOIN carriers USING (op_carrier)
"""


def carrier_ranking(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Rank carriers by mean arrival delay and by percentage of delayed flights."""
    carrier_names = read_table(spark, data_dir, "carriers")
    return carriers.carrier_ranking(
        _build_carrier_delays(spark, data_dir), carrier_names, years, min_flights
    )


CARRIER_RANKING_SQL = f"""
WITH totals AS (
    SELECT op_carrier, count(*) AS n_flights,
           avg(coalesce(yearly_dep_delay, 0)) FILTER (arr_delay IS NOT NULL) AS avg_dep_delay,
           avg(arr_delay) AS avg_arr_delay, 100 * avg((arr_delay >= 15)::INT) AS pct_delayed,
           coalesce(sum(cancelled), 0) AS n_cancelled
    FROM (SELECT *, avg(dep_delay) OVER (PARTITION BY op_carrier, year) AS yearly_dep_delay FROM flights)
    WHERE year BETWEEN 2009 AND 2018 AND op_carrier IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 100)
SELECT op_carrier, {CARRIER_LABEL_SQL} AS carrier, n_flights, avg_dep_delay, avg_arr_delay, pct_delayed, n_cancelled,
       (row_number() OVER (ORDER BY round(avg_arr_delay, 9) DESC NULLS LAST, op_carrier))::INT AS delay_rank,
       (row_number() OVER (ORDER BY round(pct_delayed, 9) DESC NULLS LAST, op_carrier))::INT AS pct_rank
FROM totals LEFT JOIN carriers USING (op_carrier)
"""


def carrier_trend(
    spark: SparkSession,
    data_dir: str,
    codes: Iterable[str] = ("QV", "XT", "ZK", "XB"),
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return the yearly mean arrival delay for the given carriers."""
    return carriers.carrier_trend(_build_carrier_delays(spark, data_dir), codes, years)


CARRIER_TREND_SQL = """
SELECT op_carrier, year, avg(arr_delay) AS avg_arr_delay
FROM flights WHERE op_carrier IN ('QV', 'XT', 'ZK', 'XB') AND year BETWEEN 2009 AND 2018 GROUP BY ALL
"""


def haul_mix(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Return flight counts and mean delay by distance bucket for carriers with at least ``min_flights`` flights."""
    mart = DISTANCE_CARRIERS.of(read_flights(spark, data_dir))
    return carriers.haul_mix(
        mart, read_table(spark, data_dir, "carriers"), years, min_flights
    )


HAUL_MIX_SQL = f"""
WITH yearly AS (SELECT * FROM ({MART_DISTANCE_CARRIERS_SQL}) WHERE year BETWEEN 2009 AND 2018)
SELECT op_carrier, {CARRIER_LABEL_SQL} AS carrier, distance_bucket, sum(n_flights)::BIGINT AS n_flights,
       sum(coalesce(avg_arr_delay, 0) * n_flights) / sum(n_flights) AS avg_arr_delay
FROM yearly LEFT JOIN carriers USING (op_carrier)
WHERE op_carrier IN (SELECT op_carrier FROM yearly GROUP BY op_carrier HAVING sum(n_flights) >= 100)
GROUP BY ALL
"""


def carrier_ranking_all_year_ranges(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Rank carriers for every selectable year range."""
    return carriers.rankings_for_all_year_ranges(
        _build_carrier_delays(spark, data_dir), years, min_flights
    )


CARRIER_RANKING_ALL_YEAR_RANGES_SQL = """
WITH starts AS (SELECT unnest(range(2009, 2019))::INT AS year_from),
ranges AS (SELECT year_from, unnest(range(year_from, 2019))::INT AS year_to FROM starts)
SELECT year_from, year_to, op_carrier, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       100 * avg((arr_delay >= 15)::INT) AS pct_delayed,
       (row_number() OVER (PARTITION BY year_from, year_to
                           ORDER BY round(avg(arr_delay), 9) DESC NULLS LAST, op_carrier))::INT AS delay_rank
FROM flights JOIN ranges ON year BETWEEN year_from AND year_to
WHERE op_carrier IS NOT NULL
GROUP BY year_from, year_to, op_carrier HAVING count(*) >= 100
"""


def carrier_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's yearly punctuality rank and its year-over-year change."""
    return carriers.year_over_year(_build_carrier_delays(spark, data_dir))


CARRIER_YEAR_OVER_YEAR_SQL = """
WITH yearly AS (
    SELECT op_carrier, year, count(*) AS n_with_delay_data, 100 * avg((arr_delay >= 15)::INT) AS pct_delayed
    FROM flights WHERE op_carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, (rank() OVER (PARTITION BY year ORDER BY round(pct_delayed, 9)))::INT AS year_rank FROM yearly)
SELECT this.*, this.pct_delayed - earlier.pct_delayed AS pct_change, this.year_rank - earlier.year_rank AS rank_change
FROM ranked this LEFT JOIN ranked earlier ON earlier.op_carrier = this.op_carrier AND earlier.year = this.year - 1
"""


def carrier_route_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delay with that of its competitors on the same routes in the same years."""
    return carriers.route_adjusted_delay(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))
    )


CARRIER_ROUTE_ADJUSTED_DELAY_SQL = """
SELECT op_carrier, count(*) AS n_compared, avg(arr_delay) AS avg_arr_delay, avg(rival_delay) AS avg_rival_delay,
       avg(arr_delay) - avg(rival_delay) AS excess_delay
FROM (SELECT op_carrier, arr_delay,
             avg(arr_delay) OVER (PARTITION BY origin, dest, year ORDER BY op_carrier
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                                  EXCLUDE GROUP) AS rival_delay
      FROM flights
      WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL)
WHERE rival_delay IS NOT NULL GROUP BY ALL
"""


def punctuality_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of punctuality metrics by year, carrier and origin, including all subtotals."""
    return subtotals.punctuality_subtotals(read_flights(spark, data_dir))


PUNCTUALITY_SUBTOTALS_SQL = """
SELECT ['year,op_carrier,origin', 'year,op_carrier', 'year,origin', 'year', 'op_carrier,origin', 'op_carrier',
        'origin', 'total'][grouping(year, op_carrier, origin) + 1] AS grouped_by,
       year, op_carrier, origin, count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       100 * avg((arr_delay >= 15)::INT) AS pct_delayed, coalesce(sum(cancelled), 0) AS n_cancelled
FROM flights GROUP BY CUBE (year, op_carrier, origin)
"""


def sampled_carrier_punctuality(
    spark: SparkSession, data_dir: str, size: int = sampling.SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Estimate each carrier's delay rate from a random sample of its arrivals."""
    return sampling.estimate_punctuality(read_flights(spark, data_dir), size, seed)


def carrier_delay_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each carrier's year-over-year delay change into same-route and network mix effects."""
    return carriers.decompose_delay_change(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))
    )


CARRIER_DELAY_CHANGE_SPLIT_SQL = """
WITH arrivals AS (SELECT * FROM flights WHERE op_carrier IS NOT NULL AND arr_delay IS NOT NULL),
carrier_before AS (SELECT op_carrier, year + 1 AS next_year, avg(arr_delay) AS mean FROM arrivals GROUP BY ALL),
route_before AS (
    SELECT op_carrier, origin, dest, year + 1 AS next_year, avg(arr_delay) AS mean FROM arrivals GROUP BY ALL)
SELECT a.op_carrier, year, avg(arr_delay) AS avg_arr_delay, avg(arr_delay - c.mean) AS delay_change,
       avg(coalesce(arr_delay - r.mean, 0)) AS same_routes_change, delay_change - same_routes_change AS network_change
FROM arrivals a JOIN carrier_before c ON c.op_carrier = a.op_carrier AND c.next_year = year
LEFT JOIN route_before r ON r.op_carrier = a.op_carrier AND r.next_year = year
                        AND r.origin IS NOT DISTINCT FROM a.origin AND r.dest IS NOT DISTINCT FROM a.dest
GROUP BY a.op_carrier, year
"""


def carrier_schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how padding (scheduled time beyond a route's median duration) affects each carrier's yearly delay rate."""
    return padding.compute_schedule_padding(read_flights(spark, data_dir))


CARRIER_SCHEDULE_PADDING_SQL = """
WITH padded AS (
    SELECT op_carrier, year, arr_delay,
           crs_elapsed_time - quantile_disc(actual_elapsed_time, 0.5) OVER (PARTITION BY origin, dest, year) AS padding
    FROM flights
    WHERE op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
      AND crs_elapsed_time > 0 AND actual_elapsed_time > 0)
SELECT op_carrier, year, count(*) AS n_flights, avg(padding) AS avg_padding,
       100 * avg((arr_delay >= 15)::INT) AS pct_delayed,
       100 * avg((arr_delay + padding >= 15)::INT) AS pct_delayed_unpadded
FROM padded GROUP BY op_carrier, year
"""
