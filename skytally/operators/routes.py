"""Traffic, competition and delay metrics for directed routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from skytally.functions.flight import all_not_null
from skytally.functions.labels import route_label
from skytally.functions.numeric import percentage
from skytally.operators.marts import ROUTES
from skytally.operators.ranking import rank_top_n
from skytally.operators.skew import with_running_total
from skytally.settings import DEFAULT_YEARS, TOP_ROUTES, YearRange
from skytally.sources.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY

EXACT_ROUTES = ROUTES.with_exact_means()


def _pct_delayed() -> Column:
    """Return the delayed percentage of all flights, including cancellations, as the mart has no arrival count."""
    return percentage("n_delayed", "n_flights").alias("pct_delayed")


def busiest_routes(
    routes: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    origin_text: str = "",
    top_n: int = TOP_ROUTES,
) -> DataFrame:
    """Return the ``top_n`` routes by flight count, filtered by the user-entered origin unless it is blank."""
    if origin := origin_text.strip().upper():
        routes = routes.filter(col("origin") == origin)
    route_totals = ROUTES.merge_years(routes, ROUTE_KEY, years).select(
        *ROUTE_KEY,
        route_label().alias("route"),
        "n_flights",
        "avg_arr_delay",
        _pct_delayed(),
        "n_cancelled",
        "avg_distance",
    )
    return rank_top_n(route_totals, "route_rank", top_n, desc("n_flights"), *ROUTE_KEY)


def rank_routes_per_origin(
    routes: DataFrame, years: YearRange = DEFAULT_YEARS, top_n: int = TOP_ROUTES
) -> DataFrame:
    """Return the ``top_n`` routes per origin, each with its share of that origin's total departures."""
    origin_window = Window.partitionBy("origin")
    return (
        ROUTES.merge_years(routes, ROUTE_KEY, years)
        .select(
            *ROUTE_KEY,
            row_number()
            .over(origin_window.orderBy(desc("n_flights"), "dest"))
            .alias("route_rank"),
            "n_flights",
            try_divide("n_flights", F.sum("n_flights").over(origin_window)).alias(
                "origin_share"
            ),
            _pct_delayed(),
        )
        .filter(col("route_rank") <= top_n)
    )


def dominant_routes(routes: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of each year's flights.

    Counts are exact: route cardinality is low enough that a full count is cheaper than a sketch.
    """
    valid_routes = routes.filter(all_not_null(*ROUTE_KEY))
    # Aggregate and join, because a window would put all routes of a year into one task.
    yearly_totals = valid_routes.groupBy("year").agg(
        F.sum("n_flights").alias("year_flights")
    )
    return (
        valid_routes.join(yearly_totals, "year")
        .select("year", *ROUTE_KEY, "year_flights", "n_flights")
        .filter(try_divide("n_flights", "year_flights") >= min_share)
    )


def compare_exact_and_weighted_means(
    exact_routes: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compare each route's exact means over ``years`` with the flight-weighted means in the route views.

    The two differ when null rates vary between years. Expects the ``EXACT_ROUTES`` mart.
    """
    return EXACT_ROUTES.merge_years(exact_routes, ROUTE_KEY, years).selectExpr(
        *ROUTE_KEY,
        "n_flights",
        "n_with_arr_delay AS n_with_delay_data",
        "exact_arr_delay",
        "avg_arr_delay AS weighted_arr_delay",
        "exact_distance",
        "avg_distance AS weighted_distance",
    )


def compute_competition(route_carrier_stats: DataFrame) -> DataFrame:
    """Compute the carrier count, top carrier and Herfindahl index of carrier shares per route and year."""
    carrier_flights = col("n_flights").cast("double")
    route_flights = F.sum(carrier_flights)
    return (
        route_carrier_stats.filter(all_not_null(*ROUTE_CARRIER_KEY))
        .groupBy(*ROUTE_KEY, "year")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            count("*").alias("n_carriers"),
            min_by("op_carrier", struct(-carrier_flights, "op_carrier")).alias(
                "top_carrier"
            ),
            (F.max(carrier_flights) / route_flights).alias("top_share"),
            (F.sum(carrier_flights**2) / route_flights**2).alias("concentration"),
            percentage(F.sum("n_delayed"), F.sum("n_with_delay_data")).alias(
                "pct_delayed"
            ),
        )
    )


def detect_network_changes(route_carrier_stats: DataFrame) -> DataFrame:
    """Return the routes that each carrier opened or closed between consecutive years with data."""
    # Each year of service emits a candidate opening that year and a closure the next; continuous service cancels both.
    candidate_changes = (
        route_carrier_stats.filter(all_not_null(*ROUTE_CARRIER_KEY))
        .selectExpr(
            *ROUTE_CARRIER_KEY,
            "stack(2, year, n_flights, 0L, year + 1, 0L, n_flights) AS (year, now, before)",
        )
        .groupBy(*ROUTE_CARRIER_KEY, "year")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    comparable_years = candidate_changes.groupBy("year").agg(
        expr("max(now) > 0 AND max(before) > 0 AS comparable")
    )
    # Filtering before the join would give the two sides different plans, so Spark would compute the mart twice.
    has_changed = expr("IF(comparable, now = 0 OR before = 0, false)")
    return (
        candidate_changes.join(comparable_years, "year")
        .filter(has_changed)
        .selectExpr(
            "year",
            "op_carrier",
            *ROUTE_KEY,
            "IF(now > 0, 'opened', 'closed') AS change_type",
            "now + before AS n_flights",
        )
    )


def compute_delay_percentiles(
    flights: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles per route and carrier, without interpolation.

    Flights are pre-aggregated by delay value, which leaves few rows when delays are whole minutes.
    With fractional delays, a busy route's many distinct values are distributed across tasks.
    """

    def percentile(percent: int) -> Column:
        reaches_percentile = col("running_total") * 100 >= col("group_total") * percent
        return F.min(when(reaches_percentile, col("arr_delay"))).alias(f"p{percent}")

    delay_counts = (
        flights.filter(all_not_null(*ROUTE_CARRIER_KEY, "arr_delay"))
        .groupBy(*ROUTE_CARRIER_KEY, "arr_delay")
        .count()
    )
    return (
        with_running_total(delay_counts, ROUTE_CARRIER_KEY, "arr_delay", "count")
        .groupBy(*ROUTE_CARRIER_KEY)
        .agg(
            F.sum("count").alias("n_with_delay_data"),
            *map(percentile, percents),
            F.max("arr_delay").alias("worst_delay"),
        )
    )
