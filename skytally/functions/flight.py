"""Predicates and derived columns for flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, unix_date, when

from skytally.settings import YearRange
from skytally.sources.schemas import REPORTED_COLUMNS

# The US Department of Transportation counts a flight as delayed if it arrives at least this many minutes late.
DELAY_THRESHOLD_MINUTES = 15

# Inclusive lower bounds of the medium- and long-haul categories in miles, and labels for all three categories.
MEDIUM_HAUL_FROM, LONG_HAUL_FROM = 500, 1500
HAUL_LABELS = {0: "short (<500 mi)", 1: "medium (500-1500 mi)", 2: "long (>1500 mi)"}

MINUTES_PER_DAY = 24 * 60
# Six-hour buckets, starting at midnight.
DAY_PARTS = {0: "night", 1: "morning", 2: "afternoon", 3: "evening"}


def in_years(years: YearRange | None) -> Column:
    """Check whether ``year`` is in the inclusive range. ``None`` matches all years."""
    return lit(True) if years is None else col("year").between(years.first, years.last)


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")


def delayed() -> Column:
    """Return 1 for a delayed arrival, 0 for an on-time arrival, or null if ``arr_delay`` is null."""
    return (col("arr_delay") >= DELAY_THRESHOLD_MINUTES).cast("int")


def is_cancelled() -> Column:
    return col("cancelled") == 1


def haul() -> Column:
    """Return the haul category as a ``HAUL_LABELS`` key. A null distance is treated as long haul."""
    miles = col("distance")
    return (
        when(miles < MEDIUM_HAUL_FROM, 0).when(miles < LONG_HAUL_FROM, 1).otherwise(2)
    )


def hhmm_to_minute_of_day(hhmm: str) -> Column:
    """Convert a local hhmm time to minutes since midnight (2400 maps to 1440), or null if invalid."""
    minute = f"IF({hhmm} = int({hhmm}) AND int({hhmm}) % 100 < 60, int({hhmm} / 100) * 60 + int({hhmm}) % 100, NULL)"
    # Check the range in a separate outer IF, because casting a very large value to int raises an overflow error.
    return expr(f"IF({hhmm} BETWEEN 0 AND 2400, {minute}, NULL)")


def scheduled_minute() -> Column:
    """Return the scheduled departure in local minutes since 1970, or null if the date or time is missing or invalid."""
    return unix_date("fl_date").cast(
        "double"
    ) * MINUTES_PER_DAY + hhmm_to_minute_of_day("crs_dep_time")


def hhmm_to_hour(hhmm: str) -> Column:
    """Extract the hour (0-23) from a local hhmm time (2400 maps to 0), or null if invalid."""
    return (hhmm_to_minute_of_day(hhmm) / 60).cast("int") % 24


def day_quarter() -> Column:
    """Return the six-hour bucket of the scheduled departure as a ``DAY_PARTS`` key."""
    return (hhmm_to_hour("crs_dep_time") / 6).cast("int")


def fingerprint() -> list[Column]:
    """Return a 128-bit hash (``high``, ``low``) of the reported columns plus a null mask, as xxhash64 skips nulls."""
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)"
        for bit, name in enumerate(REPORTED_COLUMNS)
    )
    hash_inputs = f"{null_mask}, {', '.join(REPORTED_COLUMNS)}"
    return [
        expr(f"xxhash64({seed}, {hash_inputs}) AS {name}")
        for seed, name in enumerate(["high", "low"], 1)
    ]
