"""Airport metrics: taxi times, delay causes and on-time performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    unix_date,
    when,
)

from skytally.functions.flight import all_not_null, hhmm_to_hour, delayed, in_years
from skytally.functions.labels import DELAY_CAUSES
from skytally.functions.numeric import rounded_sort_key, percentage, sum_or_zero
from skytally.operators.marts import AIRPORT_DELAY_CAUSES, AIRPORT_TAXI_OUT
from skytally.operators.ranking import rank_top_n
from skytally.settings import (
    DEFAULT_YEARS,
    MIN_AIRPORT_FLIGHTS,
    TOP_AIRPORTS,
    YearRange,
)
from skytally.sources.schemas import ROUTE_CARRIER_KEY


def longest_taxi_out(
    airport_taxi_out: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_AIRPORT_FLIGHTS,
    top_n: int = TOP_AIRPORTS,
) -> DataFrame:
    """Return the ``top_n`` airports by mean taxi-out time, among those with at least ``min_flights`` departures."""
    eligible = AIRPORT_TAXI_OUT.merge_years(airport_taxi_out, ["origin"], years).filter(
        col("n_flights") >= min_flights
    )
    return rank_top_n(
        eligible, "taxi_rank", top_n, rounded_sort_key("avg_taxi_out").desc(), "origin"
    )


def _unpivot_causes(cause_totals: DataFrame, *id_columns: Column | str) -> DataFrame:
    value_columns = [
        col(f"sum_{column}").alias(label) for column, label in DELAY_CAUSES.items()
    ]
    return cause_totals.unpivot(
        list(id_columns), value_columns, "cause", "delay_minutes"
    )


def filter_by_airport(df: DataFrame, preferred_origin: str) -> DataFrame:
    """Filter flights or mart rows to ``preferred_origin``, falling back to the first origin by code if none match.

    The airport is resolved eagerly so that the filter can be pushed down to the scan as a literal.
    """
    matched = df.filter(col("origin") == preferred_origin)
    return (
        df.filter(col("origin") == df.agg(F.min("origin")).first()[0])
        if matched.isEmpty()
        else matched
    )


def cause_shares(
    airport_delay_causes: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the delay minutes and share of each of the five delay causes per airport."""
    merged = AIRPORT_DELAY_CAUSES.merge_years(airport_delay_causes, ["origin"], years)
    total_minutes = expr(" + ".join(f"sum_{column}" for column in DELAY_CAUSES)).alias(
        "all_minutes"
    )
    return _unpivot_causes(merged, "origin", total_minutes).select(
        "origin",
        "cause",
        "delay_minutes",
        try_divide("delay_minutes", "all_minutes").alias("cause_share"),
    )


def causes_by_year(
    airport_delay_causes: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return delay minutes per airport, year and cause, or null where none were reported that year."""
    return _unpivot_causes(
        airport_delay_causes.filter(in_years(years)), "origin", "year"
    )


def scorecard(flights: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Return one row per airport with its departure and arrival metrics.

    Unlike in the marts, taxi-in time and late arrivals are attributed to the destination airport.
    """
    route_carrier_totals = (
        flights.filter(in_years(years))
        .groupBy(*ROUTE_CARRIER_KEY)
        .agg(
            count("*").alias("n_flights"),
            F.sum(delayed()).alias("n_delayed"),
            *(
                count(column).alias(f"n_{column}")
                for column in ["taxi_out", "taxi_in", "arr_delay"]
            ),
            *(
                sum_or_zero(column).alias(column)
                for column in ["taxi_out", "taxi_in", "cancelled", *DELAY_CAUSES]
            ),
        )
    )

    def sum_departures(column: str) -> Column:
        return expr(f"sum({column}) FILTER (WHERE leaves)")

    def sum_arrivals(column: str) -> Column:
        return expr(f"sum({column}) FILTER (WHERE NOT leaves)")

    max_cause_minutes = greatest(*map(sum_departures, DELAY_CAUSES))
    main_cause = coalesce(
        *(
            when(sum_departures(cause) == max_cause_minutes, cause)
            for cause in DELAY_CAUSES
        )
    )
    # Pre-aggregating means stack() and the distinct counts expand route totals rather than individual flights.
    return (
        route_carrier_totals.selectExpr(
            "*", "stack(2, origin, true, dest, false) AS (airport, leaves)"
        )
        .filter(all_not_null("airport"))
        .groupBy("airport")
        .agg(
            coalesce(sum_departures("n_flights"), lit(0)).alias("n_departures"),
            expr("count(DISTINCT dest) FILTER (WHERE leaves) AS n_destinations"),
            expr("count(DISTINCT op_carrier) FILTER (WHERE leaves) AS n_carriers"),
            try_divide(sum_departures("taxi_out"), sum_departures("n_taxi_out")).alias(
                "avg_taxi_out"
            ),
            percentage(sum_departures("cancelled"), sum_departures("n_flights")).alias(
                "pct_cancelled"
            ),
            when(max_cause_minutes > 0, main_cause).alias("main_cause"),
            coalesce(sum_arrivals("n_flights"), lit(0)).alias("n_arrivals"),
            try_divide(sum_arrivals("taxi_in"), sum_arrivals("n_taxi_in")).alias(
                "avg_taxi_in"
            ),
            percentage(sum_arrivals("n_delayed"), sum_arrivals("n_arr_delay")).alias(
                "pct_arrivals_delayed"
            ),
        )
    )


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Aggregate delays and taxi-out time per airport and scheduled departure hour. Invalid times get a null hour."""
    return (
        flights.filter(all_not_null("origin"))
        .groupBy("origin", hhmm_to_hour("crs_dep_time").alias("dep_hour"))
        .agg(
            count("*").alias("n_flights"),
            avg("dep_delay").alias("avg_dep_delay"),
            avg("taxi_out").alias("avg_taxi_out"),
            percentage(F.sum(delayed()), count("arr_delay")).alias("pct_delayed"),
        )
    )


def rolling_punctuality(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling delay and cancellation rates over ``days`` calendar days, per airport and day with departures.

    Flights are aggregated by day first, so the window holds at most one row per calendar day.
    """
    trailing_window = (
        Window.partitionBy("origin").orderBy("day").rangeBetween(1 - days, 0)
    )

    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(trailing_window)

    return (
        flights.filter(all_not_null("origin", "fl_date"))
        .groupBy("origin", "fl_date")
        .agg(
            count("*").alias("n_flights"),
            count("arr_delay").alias("n_with_delay_data"),
            F.sum(delayed()).alias("n_delayed"),
            sum_or_zero("cancelled").alias("n_cancelled"),
        )
        .withColumn("day", unix_date("fl_date"))
        .select(
            "origin",
            "fl_date",
            "n_flights",
            rolling_sum("n_flights").alias(f"n_flights_{days}d"),
            percentage(
                rolling_sum("n_delayed"), rolling_sum("n_with_delay_data")
            ).alias(f"pct_delayed_{days}d"),
            percentage(rolling_sum("n_cancelled"), rolling_sum("n_flights")).alias(
                f"pct_cancelled_{days}d"
            ),
        )
    )
