"""Cancellation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import cancellations, rebooking
from skytally.operators.marts import CANCELLATION_CAUSES, CANCELLATIONS_TIME
from skytally.queries.airports import VALID_DEPARTURE_TIME_SQL
from skytally.settings import DEFAULT_YEARS, YearRange
from skytally.sources.dataset import read_flights


def cancellations_by_month(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the cancellation rate by calendar month."""
    return cancellations.by_month(
        CANCELLATIONS_TIME.of(read_flights(spark, data_dir)), years
    )


CANCELLATIONS_BY_MONTH_SQL = """
SELECT month(fl_date)::INT AS month, strftime(fl_date, '%b') AS month_name, count(*) AS n_flights,
       coalesce(sum(cancelled), 0) AS n_cancelled, 100 * avg(coalesce(cancelled, 0)) AS pct_cancelled
FROM flights WHERE year BETWEEN 2009 AND 2018 AND fl_date IS NOT NULL GROUP BY ALL
"""


def cancellations_by_weekday(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the cancellation rate by day of week, with Monday first in display order."""
    return cancellations.by_weekday(
        CANCELLATIONS_TIME.of(read_flights(spark, data_dir)), years
    )


CANCELLATIONS_BY_WEEKDAY_SQL = """
WITH one_week AS (SELECT DATE '2018-01-01' + unnest(range(7))::INT AS day)
SELECT (dayofweek(day) + 1)::INT AS day_of_week, strftime(day, '%a') AS day_name, isodow(day)::INT AS display_order,
       count(fl_date) AS n_flights, coalesce(sum(cancelled), 0) AS n_cancelled,
       100 * coalesce(sum(cancelled), 0) / nullif(count(fl_date), 0) AS pct_cancelled
FROM one_week LEFT JOIN flights ON isodow(fl_date) = isodow(day) AND year BETWEEN 2009 AND 2018
GROUP BY day
"""


def cancellation_cause_shares(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the count and share of cancellations by cause."""
    return cancellations.cause_shares(
        CANCELLATION_CAUSES.of(read_flights(spark, data_dir)), years
    )


CANCELLATION_CAUSE_SHARES_SQL = """
SELECT cancellation_code,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'NAS (air traffic control)' WHEN 'D' THEN 'Security' END AS cause,
       count(*) AS n_cancelled, count(*) / sum(count(*)) OVER () AS cause_share
FROM flights WHERE year BETWEEN 2009 AND 2018 AND cancelled = 1 AND cancellation_code IS NOT NULL
GROUP BY cancellation_code
"""


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's streaks of consecutive high-cancellation days, with weather cancellation counts."""
    return cancellations.disruption_streaks(read_flights(spark, data_dir))


AIRPORT_DISRUPTION_SPELLS_SQL = """
WITH disrupted AS (
    SELECT origin, fl_date, count(*) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
           count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS n_weather
    FROM flights WHERE origin IS NOT NULL AND fl_date IS NOT NULL GROUP BY ALL HAVING 5 * n_cancelled >= n_flights),
openings AS (
    SELECT origin, fl_date AS first_date FROM disrupted EXCEPT SELECT origin, fl_date + 1 FROM disrupted)
SELECT disrupted.origin, first_date, max(fl_date) AS last_date, count(*)::INT AS n_days,
       sum(n_flights)::BIGINT AS n_flights, sum(n_cancelled)::BIGINT AS n_cancelled, sum(n_weather)::BIGINT AS n_weather
FROM disrupted ASOF JOIN openings ON disrupted.origin = openings.origin AND fl_date >= first_date
GROUP BY ALL
"""


def wait_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait from each cancelled flight to the route's next departure, on any carrier and on the same one."""
    return rebooking.compute_cancellation_waits(read_flights(spark, data_dir))


WAIT_AFTER_CANCELLATION_SQL = f"""
WITH scheduled AS (
    SELECT *, (fl_date - DATE '1970-01-01') * 1440 + floor(crs_dep_time / 100) * 60 + crs_dep_time % 100 AS due
    FROM flights
    WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND {VALID_DEPARTURE_TIME_SQL}),
own AS (
    SELECT DISTINCT origin, dest, op_carrier, due + dep_delay AS leaves
    FROM scheduled WHERE dep_delay IS NOT NULL AND cancelled IS DISTINCT FROM 1),
anyone AS (SELECT origin, dest, leaves, min(op_carrier) AS next_carrier FROM own GROUP BY ALL)
SELECT fl_date, c.op_carrier, op_carrier_fl_num, c.origin, c.dest,
       anyone.leaves - due AS wait_minutes, next_carrier, own.leaves - due AS own_wait_minutes
FROM (SELECT * FROM scheduled WHERE cancelled = 1) c
ASOF LEFT JOIN anyone ON anyone.origin = c.origin AND anyone.dest = c.dest AND due <= anyone.leaves
ASOF LEFT JOIN own ON own.origin = c.origin AND own.dest = c.dest AND own.op_carrier = c.op_carrier
                  AND due <= own.leaves
"""
