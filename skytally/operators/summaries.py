"""Mergeable yearly sketches for non-additive metrics over a range of years.

Sketches are bounded in size, and each task builds its own before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from skytally.functions.flight import all_not_null, in_years
from skytally.settings import DEFAULT_YEARS, YearRange

# A KLL sketch of this size has a rank error of about 0.3%.
QUANTILE_SKETCH_SIZE = 800
# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

SERVICE_KEY = ["op_carrier", "op_carrier_fl_num", "dest"]


def summarize_taxi_out(flights: DataFrame) -> DataFrame:
    """Build a quantile sketch of taxi-out times per origin and year."""
    return (
        flights.filter(all_not_null("origin", "taxi_out"))
        .groupBy("origin", "year")
        .agg(
            count("*").alias("n_values"),
            kll_sketch_agg_double("taxi_out", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def taxi_out_percentiles(
    summaries: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    percents: Sequence[int] = (50, 90, 95),
) -> DataFrame:
    """Estimate percentiles per origin over ``years`` from the output of :func:`summarize_taxi_out`."""
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p}")
        for p in percents
    )
    return (
        summaries.filter(in_years(years))
        .groupBy("origin")
        .agg(F.sum("n_values").alias("n_values"), merged_sketch.alias("sketch"))
        .select("origin", "n_values", *estimates)
    )


def summarize_services(flights: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of services (carrier, flight number, destination) per origin and year."""
    sketch = hll_sketch_agg(xxhash64(*SERVICE_KEY), DISTINCT_SKETCH_BITS)
    return (
        flights.filter(all_not_null("origin", *SERVICE_KEY))
        .groupBy("origin", "year")
        .agg(count("*").alias("n_flights"), sketch.alias("sketch"))
    )


def distinct_services(
    summaries: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Estimate the distinct service count per origin over ``years`` from the output of :func:`summarize_services`."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        summaries.filter(in_years(years))
        .groupBy("origin")
        .agg(F.sum("n_flights").alias("n_flights"), estimate.alias("n_services"))
    )
