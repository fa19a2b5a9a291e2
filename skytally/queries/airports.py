"""Airport queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import airports, ground_times, options
from skytally.operators.marts import AIRPORT_DELAY_CAUSES, AIRPORT_TAXI_OUT
from skytally.plans import summaries
from skytally.settings import DEFAULT_YEARS, TOP_AIRPORTS, YearRange
from skytally.sources.dataset import read_flights
from skytally.sources.scratch import ScratchFolder

PREFERRED_AIRPORT = "QAV"

VALID_DEPARTURE_TIME_SQL = "crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 1 = 0 AND crs_dep_time % 100 < 60"
_SELECTED_AIRPORT_SQL = "SELECT origin FROM flights WHERE origin IS NOT NULL ORDER BY origin <> 'QAV', origin LIMIT 1"
_CAUSE_MINUTES_SQL = """
SELECT origin, year,
       unnest(['Carrier', 'Weather', 'NAS (air traffic control)', 'Security', 'Late aircraft']) AS cause,
       unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS minutes_lost
FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL
"""


def _build_airport_delay_causes(
    spark: SparkSession, data_dir: str, preferred: str
) -> DataFrame:
    return AIRPORT_DELAY_CAUSES.of(
        airports.filter_by_airport(read_flights(spark, data_dir), preferred)
    )


def _build_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AIRPORT_DELAY_CAUSES.of(read_flights(spark, data_dir))


def airport_options(
    spark: SparkSession, data_dir: str, preferred: str = PREFERRED_AIRPORT
) -> DataFrame:
    """Return the numbered airport options for the delay cause breakdown, with the default flagged."""
    return options.airport_options(_build_delay_causes(spark, data_dir), preferred)


AIRPORT_OPTIONS_SQL = f"""
SELECT origin, (row_number() OVER (ORDER BY origin))::INT AS origin_position,
       origin = ({_SELECTED_AIRPORT_SQL}) AS default_origin
FROM flights WHERE origin IS NOT NULL GROUP BY origin
"""


def longest_taxi_out(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = 40,
    top_n: int = TOP_AIRPORTS,
) -> DataFrame:
    """Return the airports with the longest mean taxi-out time."""
    return airports.longest_taxi_out(
        AIRPORT_TAXI_OUT.of(read_flights(spark, data_dir)), years, min_flights, top_n
    )


LONGEST_TAXI_OUT_SQL = """
WITH totals AS (
    SELECT origin, count(*) AS n_flights, avg(coalesce(yearly_out, 0)) AS avg_taxi_out,
           avg(coalesce(yearly_in, 0)) AS avg_taxi_in
    FROM (SELECT *, avg(taxi_out) OVER airport_year AS yearly_out, avg(taxi_in) OVER airport_year AS yearly_in
          FROM flights WINDOW airport_year AS (PARTITION BY origin, year))
    WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL GROUP BY ALL HAVING count(*) >= 40)
SELECT (row_number() OVER (ORDER BY round(avg_taxi_out, 9) DESC, origin))::INT AS taxi_rank, *
FROM totals QUALIFY taxi_rank <= 15
"""


def cause_shares_all_airports(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return each airport's delay minutes, broken down by the five delay causes."""
    return airports.cause_shares(_build_delay_causes(spark, data_dir), years)


CAUSE_SHARES_ALL_AIRPORTS_SQL = f"""
SELECT *, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY origin), 0) AS cause_share
FROM (SELECT origin, cause, coalesce(sum(minutes_lost), 0) AS delay_minutes FROM ({_CAUSE_MINUTES_SQL}) GROUP BY ALL)
"""


def airport_cause_shares(
    spark: SparkSession,
    data_dir: str,
    preferred: str = PREFERRED_AIRPORT,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return delay minutes by cause for ``preferred``, or for the first airport if it has no departures."""
    return airports.cause_shares(
        _build_airport_delay_causes(spark, data_dir, preferred), years
    )


AIRPORT_CAUSE_SHARES_SQL = f"SELECT * FROM ({CAUSE_SHARES_ALL_AIRPORTS_SQL}) WHERE origin = ({_SELECTED_AIRPORT_SQL})"


def airport_causes_by_year(
    spark: SparkSession,
    data_dir: str,
    preferred: str = PREFERRED_AIRPORT,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return delay minutes by cause and year for ``preferred``, falling back to the first airport."""
    return airports.causes_by_year(
        _build_airport_delay_causes(spark, data_dir, preferred), years
    )


AIRPORT_CAUSES_BY_YEAR_SQL = f"""
SELECT origin, year, cause, sum(minutes_lost) AS delay_minutes
FROM ({_CAUSE_MINUTES_SQL}) WHERE origin = ({_SELECTED_AIRPORT_SQL}) GROUP BY ALL
"""


def airport_scorecard(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return one row per airport with departures, arrivals, taxi times, cancellations and the main delay cause."""
    return airports.scorecard(read_flights(spark, data_dir), years)


AIRPORT_SCORECARD_SQL = """
WITH departures AS (
    SELECT origin AS airport, count(*) AS n, count(DISTINCT dest) AS n_dests, count(DISTINCT op_carrier) AS n_codes,
           avg(taxi_out) AS avg_taxi_out, 100 * avg(coalesce(cancelled, 0)) AS pct_cancelled,
           [sum(carrier_delay), sum(weather_delay), sum(nas_delay), sum(security_delay),
            sum(late_aircraft_delay)] AS sums
    FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL GROUP BY origin),
arrivals AS (
    SELECT dest AS airport, count(*) AS n, avg(taxi_in) AS avg_taxi_in,
           100 * avg((arr_delay >= 15)::INT) AS pct_arrivals_delayed
    FROM flights WHERE year BETWEEN 2009 AND 2018 AND dest IS NOT NULL GROUP BY dest)
SELECT airport, coalesce(departures.n, 0) AS n_departures, coalesce(n_dests, 0) AS n_destinations,
       coalesce(n_codes, 0) AS n_carriers, avg_taxi_out, pct_cancelled,
       CASE WHEN list_max(sums) > 0 THEN
           ['carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay']
           [list_position(sums, list_max(sums))] END AS main_cause,
       coalesce(arrivals.n, 0) AS n_arrivals, avg_taxi_in, pct_arrivals_delayed
FROM departures FULL JOIN arrivals USING (airport)
"""


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay and taxi-out metrics by airport and scheduled departure hour."""
    return airports.delay_by_departure_hour(read_flights(spark, data_dir))


DELAY_BY_DEPARTURE_HOUR_SQL = """
WITH clock AS (SELECT tick // 60 * 100 + tick % 60 AS hhmm, (tick // 60 % 24)::INT AS dep_hour FROM range(1441) t(tick))
SELECT origin, dep_hour, count(*) AS n_flights, avg(dep_delay) AS avg_dep_delay, avg(taxi_out) AS avg_taxi_out,
       100 * avg((arr_delay >= 15)::INT) AS pct_delayed
FROM flights LEFT JOIN clock ON crs_dep_time = hhmm WHERE origin IS NOT NULL GROUP BY ALL
"""


def airport_rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 28-day delay and cancellation rates by airport and date."""
    return airports.rolling_punctuality(read_flights(spark, data_dir))


AIRPORT_ROLLING_PUNCTUALITY_SQL = """
SELECT DISTINCT origin, fl_date, count(*) OVER (PARTITION BY origin, fl_date) AS n_flights,
       count(*) OVER four_weeks AS n_flights_28d,
       100 * avg((arr_delay >= 15)::INT) OVER four_weeks AS pct_delayed_28d,
       100 * avg(coalesce(cancelled, 0)) OVER four_weeks AS pct_cancelled_28d
FROM flights WHERE origin IS NOT NULL AND fl_date IS NOT NULL
WINDOW four_weeks AS (PARTITION BY origin ORDER BY fl_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
"""


def approx_taxi_out_percentiles(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Write taxi-out time sketches per airport and year, then estimate percentiles from the sketches."""
    return _save_and_query_sketches(
        summaries.TAXI_OUT, read_flights(spark, data_dir), years
    )


def approx_distinct_services(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Write service sketches per airport and year, then estimate distinct counts from the sketches."""
    return _save_and_query_sketches(
        summaries.SERVICES, read_flights(spark, data_dir), years
    )


def _save_and_query_sketches(
    sketch_table: summaries.SketchTable, flights: DataFrame, years: YearRange
) -> DataFrame:
    summaries_dir = ScratchFolder(flights.sparkSession, "summaries").path
    sketch_table.store(flights, summaries_dir)
    return sketch_table.answer(flights.sparkSession, summaries_dir, years)


def taxi_out_by_queue_length(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return mean taxi-out time by airport and queue length (the number of aircraft already taxiing)."""
    return ground_times.taxi_out_by_queue_length(read_flights(spark, data_dir), years)


TAXI_OUT_BY_QUEUE_LENGTH_SQL = f"""
WITH taxiing AS MATERIALIZED (
    SELECT origin, taxi_out,
           (fl_date - DATE '1970-01-01') * 1440 + floor(crs_dep_time / 100) * 60 + crs_dep_time % 100
               + dep_delay AS leaves
    FROM flights WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND {VALID_DEPARTURE_TIME_SQL})
SELECT origin, queue_length, count(*) AS n_flights, avg(taxi_out) AS avg_taxi_out
FROM (SELECT *, (SELECT count(*) FROM taxiing other
                 WHERE other.origin = own.origin AND other.leaves < own.leaves
                   AND other.leaves + other.taxi_out > own.leaves) AS queue_length
      FROM taxiing own WHERE leaves + taxi_out > leaves)
GROUP BY origin, queue_length
"""


def missed_connection_risk(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    transfer_minutes: int = ground_times.TRANSFER_MINUTES,
) -> DataFrame:
    """Estimate the missed-connection probability by airport and carrier for layovers of 30 to 120 minutes."""
    return ground_times.missed_connection_risk(
        read_flights(spark, data_dir), years, transfer_minutes=transfer_minutes
    )


MISSED_CONNECTION_RISK_SQL = """
WITH inbound AS (
    SELECT dest AS airport, op_carrier, arr_delay, count(*) AS n_in,
           sum(n_in) OVER (PARTITION BY dest, op_carrier)::BIGINT AS n_arrivals
    FROM flights WHERE year BETWEEN 2009 AND 2018 AND arr_delay IS NOT NULL GROUP BY dest, op_carrier, arr_delay),
onward AS (
    SELECT origin AS airport, op_carrier, dep_delay, count(*) AS n_out,
           sum(n_out) OVER (PARTITION BY origin, op_carrier)::BIGINT AS n_departures
    FROM flights WHERE year BETWEEN 2009 AND 2018 AND dep_delay IS NOT NULL GROUP BY origin, op_carrier, dep_delay)
SELECT airport, op_carrier, layover, n_arrivals, n_departures,
       sum(n_in * n_out * (arr_delay + (25 - layover) > dep_delay)::INT) / sum(n_in * n_out) AS p_missed
FROM (SELECT *, unnest([30, 45, 60, 90, 120]) AS layover FROM inbound) JOIN onward USING (airport, op_carrier)
GROUP BY ALL
"""
