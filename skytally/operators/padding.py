"""The effect of schedule padding on each carrier's on-time performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skytally.functions.flight import DELAY_THRESHOLD_MINUTES, all_not_null, delayed
from skytally.functions.numeric import percentage
from skytally.operators.skew import with_running_total
from skytally.sources.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY
from skytally.sources.scratch import broadcast_if_small, materialize

_ROUTE_YEAR_KEY = [*ROUTE_KEY, "year"]


def compute_schedule_padding(flights: DataFrame) -> DataFrame:
    """Compute mean padding and the percentage of delayed flights with and without it, per carrier and year.

    Padding is a flight's scheduled duration minus the median actual duration for its route and year. Only
    flights with a carrier, route, arrival delay and positive scheduled and actual durations are included. They
    are pre-aggregated by minute before the join with the medians, so a busy route does not become a hot key.
    """
    valid_flights = flights.filter(all_not_null(*ROUTE_CARRIER_KEY, "arr_delay"))
    valid_flights = valid_flights.filter(
        "crs_elapsed_time > 0 AND actual_elapsed_time > 0"
    )
    medians = broadcast_if_small(
        materialize(_median_durations(valid_flights), "usual-times")
    )
    # The time from scheduled departure to actual arrival is unaffected by padding.
    until_arrival = expr("crs_elapsed_time + arr_delay AS until_arrival")
    is_delayed_unpadded = (
        col("until_arrival") - col("usual_time") >= DELAY_THRESHOLD_MINUTES
    )
    return (
        valid_flights.groupBy(*ROUTE_CARRIER_KEY, "year", until_arrival)
        .agg(
            count("*").alias("n"),
            F.sum(delayed()).alias("n_delayed"),
            F.sum("crs_elapsed_time").alias("scheduled"),
        )
        .join(medians, _ROUTE_YEAR_KEY)
        .groupBy("op_carrier", "year")
        .agg(
            F.sum("n").alias("n_flights"),
            expr("sum(scheduled - n * usual_time) / sum(n) AS avg_padding"),
            percentage(F.sum("n_delayed"), F.sum("n")).alias("pct_delayed"),
            percentage(
                F.sum(col("n") * is_delayed_unpadded.cast("int")), F.sum("n")
            ).alias("pct_delayed_unpadded"),
        )
    )


def _median_durations(flights: DataFrame) -> DataFrame:
    """Compute the exact median duration per route and year, using the lower middle value for even counts."""
    histogram = flights.groupBy(*_ROUTE_YEAR_KEY, "actual_elapsed_time").agg(
        count("*").alias("n")
    )
    return (
        with_running_total(histogram, _ROUTE_YEAR_KEY, "actual_elapsed_time", "n")
        .filter("2 * running_total >= group_total")
        .groupBy(*_ROUTE_YEAR_KEY)
        .agg(F.min("actual_elapsed_time").alias("usual_time"))
    )
