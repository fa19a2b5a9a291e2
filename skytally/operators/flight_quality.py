"""Data quality checks for loaded flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, trim, upper, when

from skytally.functions.flight import all_not_null, fingerprint
from skytally.functions.labels import CANCELLATION_CAUSES, DELAY_CAUSES
from skytally.sources.schemas import (
    DOUBLE,
    FLIGHT_KEY,
    INT,
    REPORTED_COLUMNS,
    ROUTE_CARRIER_KEY,
)

# Invariants the marts rely on. Each SQL predicate is true when a flight violates the rule.
RULES = {
    "missing_key": " OR ".join(f"{name} IS NULL" for name in FLIGHT_KEY),
    "year_mismatch": "year(fl_date) != year",
    "delay_without_arrival": "(cancelled = 1 OR diverted = 1) AND arr_delay IS NOT NULL",
    "missing_delay": "cancelled = 0 AND diverted = 0 AND arr_delay IS NULL",
    "bad_cancelled": "cancelled IS NULL OR cancelled NOT IN (0, 1)",
    "bad_code": f"cancelled = 1 AND coalesce(cancellation_code, '') NOT IN {tuple(CANCELLATION_CAUSES)}",
    "missing_distance": "distance IS NULL",
    "cause_sum": f"abs({' + '.join(DELAY_CAUSES)} - arr_delay) > 0.5",
}


def control_totals(flights: DataFrame) -> DataFrame:
    """Return the flight count, non-null arrival delay count and total arrival delay per year."""
    return flights.groupBy("year").agg(
        count("*").alias("n_flights"),
        count("arr_delay").alias("n_with_delay_data"),
        F.sum("arr_delay").alias("sum_arr_delay"),
    )


def rule_violations(flights: DataFrame) -> DataFrame:
    """Return one row per flight and violated rule in ``RULES``. Requires no shuffle."""
    checks_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in RULES.items()
    )
    return (
        flights.filter(" OR ".join(f"({predicate})" for predicate in RULES.values()))
        .selectExpr(*FLIGHT_KEY, "year", f"explode(array({checks_sql})) AS rule_name")
        .filter(all_not_null("rule_name"))
    )


def column_profile(flights: DataFrame) -> DataFrame:
    """Profile all columns per year in a single pass: null counts, plus min and max for numeric columns."""

    def stats_sql(name: str) -> str:
        is_numeric = REPORTED_COLUMNS[name] in (INT, DOUBLE)
        min_sql, max_sql = (
            (f"min({name})", f"max({name})") if is_numeric else ("NULL", "NULL")
        )
        fields_sql = f"count({name}) AS n_filled, double({min_sql}) AS low, double({max_sql}) AS high"
        return f"struct('{name}' AS column_name, {fields_sql})"

    return (
        flights.groupBy("year")
        .agg(
            count("*").alias("n_rows"),
            expr(f"array({', '.join(map(stats_sql, REPORTED_COLUMNS))}) AS profiles"),
        )
        .select("year", "n_rows", inline("profiles"))
        .selectExpr(
            "year",
            "column_name",
            "n_rows",
            "n_rows - n_filled AS n_null",
            "(n_rows - n_filled) / n_rows AS null_share",
            "low AS min_value",
            "high AS max_value",
        )
    )


def repeated_flights(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys, ignoring incomplete keys. ``n_versions`` is 1 for exact duplicates.

    Rows are counted per version and then per key, so no task has to hold all rows of a key. Only each
    version's fingerprint is shuffled, not the full row.
    """
    return (
        flights.filter(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY, *fingerprint())
        .agg(
            count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .filter("n_rows > 1")
    )


def code_variants(route_carrier_stats: DataFrame) -> DataFrame:
    """Find carrier and airport codes that are padded or not upper-case, with the flight count for each variant.

    The marts group a variant separately from its ``standard_code``, so it can appear in a ranking as a
    distinct carrier or airport.
    """
    is_standard = col("code") == col("standard_code")
    window = Window.partitionBy("column_name", "standard_code")
    return (
        route_carrier_stats.unpivot(
            "n_flights", ROUTE_CARRIER_KEY, "column_name", "code"
        )
        .groupBy("column_name", "code", upper(trim("code")).alias("standard_code"))
        .agg(F.sum("n_flights").alias("n_flights"))
        .withColumn(
            "n_standard_flights",
            F.sum(when(is_standard, col("n_flights")).otherwise(0)).over(window),
        )
        .filter(~is_standard)
    )
