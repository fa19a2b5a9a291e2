"""Data quality checks for the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import flight_quality
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.sources.csv_format import NUMBER_FIELDS
from skytally.sources.dataset import read_flights
from skytally.sources.schemas import REPORTED_COLUMNS


def yearly_flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly control totals for reconciling loads or copies of the flight data."""
    return flight_quality.control_totals(read_flights(spark, data_dir))


YEARLY_FLIGHT_TOTALS_SQL = """
SELECT year, count(*) AS n_flights, count(arr_delay) AS n_with_delay_data, sum(arr_delay) AS sum_arr_delay
FROM flights GROUP BY ALL
"""


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count and value range of each flight column per year."""
    return flight_quality.column_profile(read_flights(spark, data_dir))


_ONE_COLUMN_PROFILE_SQL = """
SELECT year, '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS n_null,
       avg(({name} IS NULL)::INT) AS null_share, min({number})::DOUBLE AS min_value, max({number})::DOUBLE AS max_value
FROM flights GROUP BY year
"""
FLIGHT_COLUMN_PROFILE_SQL = "UNION ALL".join(
    _ONE_COLUMN_PROFILE_SQL.format(
        name=name, number=name if name in NUMBER_FIELDS else "NULL"
    )
    for name in REPORTED_COLUMNS
)


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that violate the data quality rules the marts rely on, with one row per violation."""
    return flight_quality.rule_violations(read_flights(spark, data_dir))


FLIGHT_RULE_VIOLATIONS_SQL = """
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, year, rule_name
FROM (SELECT *, 'missing_key' AS rule_name FROM flights
      WHERE fl_date IS NULL OR op_carrier IS NULL OR op_carrier_fl_num IS NULL OR origin IS NULL OR dest IS NULL
      UNION ALL SELECT *, 'year_mismatch' FROM flights WHERE year(fl_date) <> year
      UNION ALL SELECT *, 'delay_without_arrival' FROM flights
      WHERE 1 IN (cancelled, diverted) AND arr_delay IS NOT NULL
      UNION ALL SELECT *, 'missing_delay' FROM flights WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NULL
      UNION ALL SELECT *, 'bad_cancelled' FROM flights WHERE (cancelled IN (0, 1)) IS NOT TRUE
      UNION ALL SELECT *, 'bad_code' FROM flights
      WHERE cancelled = 1 AND (cancellation_code IN ('A', 'B', 'C', 'D')) IS NOT TRUE
      UNION ALL SELECT *, 'missing_distance' FROM flights WHERE distance IS NULL
      UNION ALL SELECT *, 'cause_sum' FROM flights
      WHERE abs(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay) > 0.5)
"""


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate flights, which the marts overcount, with the number of distinct versions of each."""
    return flight_quality.repeated_flights(read_flights(spark, data_dir))


REPEATED_FLIGHTS_SQL = f"""
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, count(*) AS n_rows,
       count(DISTINCT ({", ".join(REPORTED_COLUMNS)})) AS n_versions, min(year) AS first_year, max(year) AS last_year
FROM flights
WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case and whitespace variants of carrier and airport codes, which the marts treat as separate keys."""
    return flight_quality.code_variants(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))
    )


CODE_VARIANTS_SQL = """
WITH counted AS (
    SELECT column_name, code, upper(trim(code, ' ')) AS standard_code, count(*) AS n_flights
    FROM (SELECT unnest(['origin', 'dest', 'op_carrier']) AS column_name, unnest([origin, dest, op_carrier]) AS code
          FROM flights)
    GROUP BY ALL)
SELECT odd.*, coalesce(standard.n_flights, 0) AS n_standard_flights
FROM counted odd
LEFT JOIN counted standard ON standard.column_name = odd.column_name AND standard.code = odd.standard_code
WHERE odd.code <> odd.standard_code
"""
