"""Standardize codes and deduplicate flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif, struct, trim, upper, xxhash64

from skytally.operators.bloom import bloom_filter_predicate
from skytally.sources.schemas import (
    CLEAN_FLIGHTS_SCHEMA,
    FLIGHT_KEY,
    REPORTED_COLUMNS,
    ROUTE_CARRIER_KEY,
)

_CODE_COLUMNS = [*ROUTE_CARRIER_KEY, "cancellation_code"]


def _has_key() -> Column:
    """Check that a row has a complete flight key. Blank codes are treated as null."""
    key_exprs = (
        f"nullif(trim({name}), '')" if name in _CODE_COLUMNS else name
        for name in FLIGHT_KEY
    )
    return F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs))


def _standardize_flights(flights: DataFrame) -> DataFrame:
    standardized_codes = {
        name: upper(nullif(trim(name), lit(""))) for name in _CODE_COLUMNS
    }
    return (
        flights.filter(_has_key())
        .withColumns(standardized_codes)
        .withColumn("key_hash", xxhash64(*FLIGHT_KEY))
    )


def flights_with_missing_key(flights: DataFrame) -> DataFrame:
    """Return, unmodified, the rows that :func:`clean_flights` drops for having an incomplete flight key."""
    return flights.filter(~_has_key())


def duplicate_key_hashes(flights: DataFrame) -> DataFrame:
    """Return the hashes of standardized flight keys that occur in more than one row."""
    return (
        _standardize_flights(flights)
        .groupBy("key_hash")
        .count()
        .filter("count > 1")
        .select("key_hash")
    )


def clean_flights(flights: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Deduplicate flights by key, with codes trimmed and upper-cased and a count of source rows added.

    Among duplicates, the row with the latest year is kept. Ties are broken by the larger value in the
    first column that differs, with nulls ordered lowest.

    ``duplicate_hashes`` is the materialized output of :func:`duplicate_key_hashes`. Only rows matching its Bloom
    filter are shuffled, after map-side aggregation. All other rows keep their partition and order.
    """
    standardized = _standardize_flights(flights)
    maybe_duplicate = bloom_filter_predicate(duplicate_hashes, ["key_hash"])
    precedence = struct(
        "year", *(name for name in REPORTED_COLUMNS if name not in FLIGHT_KEY)
    )
    deduplicated = (
        standardized.filter(maybe_duplicate)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max(precedence).alias("kept"), count("*").alias("n_source_rows"))
        .select(*FLIGHT_KEY, "kept.*", "n_source_rows")
        .repartitionByRange("year", *FLIGHT_KEY)
        .sortWithinPartitions("year", "fl_date")
    )
    unique_flights = standardized.filter(~maybe_duplicate).withColumn(
        "n_source_rows", lit(1).cast("long")
    )
    return unique_flights.select(*CLEAN_FLIGHTS_SCHEMA.names).unionByName(deduplicated)
