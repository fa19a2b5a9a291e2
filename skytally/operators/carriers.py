"""Carrier on-time performance. Each function's first parameter is named after the mart it expects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    rank,
    row_number,
    sequence,
    try_divide,
    when,
)

from skytally.functions.flight import all_not_null, in_years
from skytally.functions.labels import with_carrier_label
from skytally.functions.numeric import rounded_sort_key, percentage
from skytally.operators.marts import CARRIER_DELAYS, DISTANCE_CARRIERS
from skytally.settings import DEFAULT_YEARS, MIN_CARRIER_FLIGHTS, YearRange
from skytally.sources.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY


def _pct_delayed() -> Column:
    """Return the percentage of delayed flights among those with a known arrival delay."""
    return percentage("n_delayed", "n_with_delay_data").alias("pct_delayed")


def _rank_worst_first(measure: str, *partition_by: str) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(
        rounded_sort_key(measure).desc_nulls_last(), "op_carrier"
    )
    return row_number().over(window)


def carrier_ranking(
    carrier_delays: DataFrame,
    carriers: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_CARRIER_FLIGHTS,
) -> DataFrame:
    """Rank carriers with at least ``min_flights`` flights by mean arrival delay and by delay rate, worst first."""
    merged = CARRIER_DELAYS.merge_years(carrier_delays, ["op_carrier"], years)
    return (
        with_carrier_label(merged.filter(col("n_flights") >= min_flights), carriers)
        .select(
            "op_carrier",
            "carrier",
            "n_flights",
            "avg_dep_delay",
            "avg_arr_delay",
            _pct_delayed(),
            "n_cancelled",
        )
        .withColumns(
            {
                "delay_rank": _rank_worst_first("avg_arr_delay"),
                "pct_rank": _rank_worst_first("pct_delayed"),
            }
        )
        .orderBy("delay_rank")
    )


def carrier_trend(
    carrier_delays: DataFrame, codes: Iterable[str], years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the mean arrival delay of the given carriers for each year they flew, with no minimum flight count."""
    filtered = carrier_delays.filter(in_years(years) & col("op_carrier").isin(*codes))
    return filtered.select("op_carrier", "year", "avg_arr_delay").orderBy(
        "year", "op_carrier"
    )


def haul_mix(
    distance_carriers: DataFrame,
    carriers: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_CARRIER_FLIGHTS,
) -> DataFrame:
    """Return flight count and mean delay per distance bucket for carriers with at least ``min_flights`` in total."""
    eligible = (
        DISTANCE_CARRIERS.merge_years(
            distance_carriers, ["op_carrier", "distance_bucket"], years
        )
        .withColumn(
            "carrier_flights", F.sum("n_flights").over(Window.partitionBy("op_carrier"))
        )
        .filter(col("carrier_flights") >= min_flights)
    )
    return (
        with_carrier_label(eligible, carriers)
        .select(
            "op_carrier", "carrier", "distance_bucket", "n_flights", "avg_arr_delay"
        )
        .orderBy("op_carrier", "distance_bucket")
    )


def rankings_for_all_year_ranges(
    carrier_delays: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_CARRIER_FLIGHTS,
) -> DataFrame:
    """Precompute the mean delay ranking for every subrange of ``years``, so a year slider only needs a lookup."""
    range_columns = ["year_from", "year_to"]
    return (
        carrier_delays.filter(in_years(years) & all_not_null("op_carrier"))
        .withColumn("year_from", explode(sequence(lit(years.first), "year")))
        .withColumn("year_to", explode(sequence("year", lit(years.last))))
        .groupBy(*range_columns, "op_carrier")
        .agg(*CARRIER_DELAYS.merged_measures())
        .filter(col("n_flights") >= min_flights)
        .select(
            *range_columns, "op_carrier", "n_flights", "avg_arr_delay", _pct_delayed()
        )
        .withColumn("delay_rank", _rank_worst_first("avg_arr_delay", *range_columns))
    )


def year_over_year(carrier_delays: DataFrame) -> DataFrame:
    """Rank carriers by delay rate within each year, best first, and compute the year-over-year changes.

    Ties share a rank. The changes are null if the carrier had no arrivals in the previous year.
    """
    carrier_window = Window.partitionBy("op_carrier").orderBy("year")

    def yoy_change(measure: str) -> Column:
        is_consecutive = col("year") - lag("year").over(carrier_window) == 1
        return when(is_consecutive, col(measure) - lag(measure).over(carrier_window))

    return (
        carrier_delays.filter(all_not_null("op_carrier", "avg_arr_delay"))
        .select("op_carrier", "year", "n_with_delay_data", _pct_delayed())
        .withColumn(
            "year_rank",
            rank().over(
                Window.partitionBy("year").orderBy(rounded_sort_key("pct_delayed"))
            ),
        )
        .withColumns(
            {
                "pct_change": yoy_change("pct_delayed"),
                "rank_change": yoy_change("year_rank"),
            }
        )
    )


def route_adjusted_delay(route_carrier_stats: DataFrame) -> DataFrame:
    """Compare each carrier's mean delay with that of its competitors on the same routes in the same years.

    Competitor totals are the route totals minus the carrier's own, which avoids a self-join.
    Flights with no competitor are excluded.
    """
    window = Window.partitionBy(*ROUTE_KEY, "year")
    n_arrivals = col("n_with_delay_data")
    minutes = col("avg_arr_delay") * n_arrivals
    competitor_delay = try_divide(
        F.sum(minutes).over(window) - minutes,
        F.sum(n_arrivals).over(window) - n_arrivals,
    )
    return (
        route_carrier_stats.filter(all_not_null(*ROUTE_CARRIER_KEY, "avg_arr_delay"))
        .withColumn("rival_delay", competitor_delay)
        .filter(all_not_null("rival_delay"))
        .groupBy("op_carrier")
        .agg(
            F.sum(n_arrivals).alias("n_compared"),
            (F.sum(minutes) / F.sum(n_arrivals)).alias("avg_arr_delay"),
            (F.sum(col("rival_delay") * n_arrivals) / F.sum(n_arrivals)).alias(
                "avg_rival_delay"
            ),
        )
        .withColumn("excess_delay", col("avg_arr_delay") - col("avg_rival_delay"))
    )


def decompose_delay_change(route_carrier_stats: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each carrier's mean arrival delay into rate and mix effects.

    ``same_routes_change`` is the change on routes flown in both years, weighted by current-year traffic.
    ``network_change`` is the remainder: the effect of opening, closing, growing and shrinking routes.
    """
    # Emit each row twice: as the current values for its own year and as the prior-year values for the next.
    stack_sql = """stack(2, year, n_with_delay_data, avg_arr_delay, NULL, NULL,
                             year + 1, NULL, NULL, n_with_delay_data, avg_arr_delay)"""
    measures = ["n_now", "delay_now", "n_before", "delay_before"]
    return (
        route_carrier_stats.filter(all_not_null("op_carrier", "avg_arr_delay"))
        .selectExpr(*ROUTE_CARRIER_KEY, f"{stack_sql} AS (year, {', '.join(measures)})")
        .groupBy(*ROUTE_CARRIER_KEY, "year")
        .agg(*(F.max(measure).alias(measure) for measure in measures))
        .groupBy("op_carrier", "year")
        .agg(
            expr("sum(n_now * delay_now) / sum(n_now) AS avg_arr_delay"),
            expr("sum(n_before * delay_before) / sum(n_before) AS avg_before"),
            expr(
                "coalesce(sum(n_now * (delay_now - delay_before)), 0) / sum(n_now) AS same_routes_change"
            ),
        )
        .filter(all_not_null("avg_arr_delay", "avg_before"))
        .withColumn("delay_change", col("avg_arr_delay") - col("avg_before"))
        .withColumn("network_change", col("delay_change") - col("same_routes_change"))
        .select(
            "op_carrier",
            "year",
            "avg_arr_delay",
            "delay_change",
            "same_routes_change",
            "network_change",
        )
    )
