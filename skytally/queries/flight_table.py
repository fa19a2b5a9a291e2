"""Queries that write, inspect and update the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import revisions
from skytally.plans import cleaning, maintenance
from skytally.sources.dataset import read_flights, read_table
from skytally.sources.flight_table import FlightTable
from skytally.sources.schemas import REPORTED_COLUMNS, STRING
from skytally.sources.scratch import ScratchFolder, materialize

_LATEST_REVISIONS_SQL = """
SELECT * EXCLUDE (revision) FROM flight_reloads QUALIFY revision = max(revision) OVER (PARTITION BY year)
"""

DEDUPLICATED_CORRECTIONS_SQL = """
SELECT * FROM flight_corrections
WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest
                           ORDER BY issued_at DESC, correction_id DESC) = 1
"""


def stored_flights(spark: SparkSession, data_dir: str) -> FlightTable:
    """Write the dataset's flights to a new flight table."""
    table = FlightTable(spark, ScratchFolder(spark, "flights").path)
    table.overwrite(read_flights(spark, data_dir))
    return table


def partition_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights partitioned by year and report row, file and byte counts per partition and in total."""
    return maintenance.build_size_report(spark, stored_flights(spark, data_dir).path)


def replace_reloaded_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights, overwrite each reloaded year's partition with its latest revision, and return the table."""
    table = stored_flights(spark, data_dir)
    maintenance.apply_reloads(read_table(spark, data_dir, "flight_reloads"), table.path)
    return table.read()


RELOADED_FLIGHTS_SQL = f"""
SELECT * FROM flights WHERE year NOT IN (SELECT year FROM flight_reloads)
UNION ALL ({_LATEST_REVISIONS_SQL})
"""


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the flights that the reloads would add, remove or change, without applying them."""
    return revisions.diff_reloads(
        read_flights(spark, data_dir), read_table(spark, data_dir, "flight_reloads")
    )


RELOAD_DIFFERENCES_SQL = f"""
WITH delivered AS ({_LATEST_REVISIONS_SQL}),
kept AS (SELECT * FROM flights WHERE year IN (SELECT year FROM delivered)),
sides AS (SELECT *, kept::VARCHAR AS content, false AS is_new FROM kept
          UNION ALL SELECT *, delivered::VARCHAR, true FROM delivered)
SELECT year, fl_date, op_carrier, op_carrier_fl_num, origin, dest,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END AS change_type,
       count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
FROM sides
GROUP BY year, fl_date, op_carrier, op_carrier_fl_num, origin, dest
HAVING list(content ORDER BY content) FILTER (is_new)
       IS DISTINCT FROM list(content ORDER BY content) FILTER (NOT is_new)
"""


def reload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reload's date coverage and the stored dates it is missing, to detect truncated reloads."""
    return revisions.reload_coverage(
        read_flights(spark, data_dir), read_table(spark, data_dir, "flight_reloads")
    )


RELOAD_COVERAGE_SQL = """
WITH deliveries AS (
    SELECT year, revision, count(*) AS n_flights, min(fl_date) AS first_date, max(fl_date) AS last_date,
           count(DISTINCT fl_date) AS n_days
    FROM flight_reloads GROUP BY year, revision),
lost AS (
    SELECT year, revision, fl_date
    FROM flights JOIN deliveries USING (year) ANTI JOIN flight_reloads USING (year, revision, fl_date))
SELECT deliveries.*, count(DISTINCT fl_date) AS n_days_lost, count(fl_date) AS n_flights_lost
FROM deliveries LEFT JOIN lost USING (year, revision) GROUP BY ALL
"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the corrections would change each carrier's yearly totals, without merging them."""
    latest_corrections = materialize(
        revisions.get_latest_corrections(
            read_table(spark, data_dir, "flight_corrections")
        ),
        "winners",
    )
    return revisions.correction_impact(
        read_flights(spark, data_dir), latest_corrections
    )


CORRECTION_IMPACT_SQL = f"""
WITH winners AS ({DEDUPLICATED_CORRECTIONS_SQL}),
moved AS (
    SELECT op_carrier, year, arr_delay, cancelled, -1 AS sign
    FROM flights SEMI JOIN winners USING (fl_date, op_carrier, op_carrier_fl_num, origin, dest)
    UNION ALL SELECT op_carrier, year, arr_delay, cancelled, 1 FROM winners WHERE NOT withdrawn)
SELECT op_carrier, year, count(*) FILTER (sign < 0) AS n_removed, count(*) FILTER (sign > 0) AS n_added,
       coalesce(sum(sign) FILTER (arr_delay >= 15), 0)::BIGINT AS delayed_change,
       coalesce(sum(sign * cancelled), 0) AS cancelled_change,
       coalesce(sum(sign * arr_delay), 0) AS delay_minutes_change
FROM moved GROUP BY op_carrier, year
"""


def upsert_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights, merge in the row-level corrections, and return the table."""
    table = stored_flights(spark, data_dir)
    rejected_dir = ScratchFolder(spark, "rejected-corrections").path
    maintenance.merge_corrections(
        read_table(spark, data_dir, "flight_corrections"), table.path, rejected_dir
    )
    return table.read()


CORRECTED_FLIGHTS_SQL = f"""
WITH winners AS ({DEDUPLICATED_CORRECTIONS_SQL})
SELECT flights.* FROM flights ANTI JOIN winners USING (fl_date, op_carrier, op_carrier_fl_num, origin, dest)
UNION ALL
SELECT * EXCLUDE (correction_id, issued_at, withdrawn) FROM winners WHERE NOT withdrawn
"""


def build_clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the flights with normalized codes, and return that table."""
    scratch = ScratchFolder(spark, "clean-flights")
    return cleaning.save_clean_flights(
        read_flights(spark, data_dir), scratch / "flights", scratch / "set_aside"
    )


# Spark follows Unicode and uppercases a sharp s to SS; DuckDB needs an explicit replace.
_NORMALIZED_CODES_SQL = ", ".join(
    f"nullif(upper(replace(trim({name}, ' '), 'ß', 'SS')), '') AS {name}"
    for name, data_type in REPORTED_COLUMNS.items()
    if data_type == STRING
)
CLEAN_FLIGHTS_SQL = f"""
SELECT *, count(*) OVER flight AS n_source_rows
FROM (SELECT * REPLACE ({_NORMALIZED_CODES_SQL}) FROM flights)
WHERE fl_date IS NOT NULL AND op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
WINDOW flight AS (PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin, dest)
QUALIFY row_number() OVER (
    flight ORDER BY year DESC, {", ".join(f"{name} DESC NULLS LAST" for name in REPORTED_COLUMNS)}) = 1
"""
