"""Forecast monthly flight counts per route one year ahead.

The model is an ensemble of four base forecasts. Three multiply the network-wide seasonal factor for the
month by an exponentially weighted average of the route's traffic, with a short, medium or long half-life.
The fourth is a seasonal naive forecast: the same month of the previous year. Low-volume routes favor a long
half-life, changing routes a short one, and routes with their own seasonality the seasonal naive forecast.
The ensemble weights are fitted by backtesting on recent years.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit

from skytally.functions.flight import all_not_null
from skytally.operators.least_squares import fit_least_squares, weighted_sum_sql
from skytally.sources.schemas import ROUTE_KEY
from skytally.sources.scratch import materialize

# Half-life, in months, of each exponentially weighted average.
HALF_LIVES = {"quick": 2, "steady": 8, "slow": 32}
BACKTEST_YEARS = 3

_BASE_FORECASTS = [*HALF_LIVES, "double(n_previous)"]
_MONTHS = range(1, 13)


def forecast_route_traffic(flights: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` for every route flown in the previous year, training only on earlier dates.

    ``n_previous`` and ``n_actual`` are the month's flight counts in the previous year and in ``year``.
    """
    monthly = materialize(
        flights.filter(all_not_null(*ROUTE_KEY) & (F.year("fl_date") <= year))
        .groupBy(
            *ROUTE_KEY,
            F.year("fl_date").alias("year"),
            F.month("fl_date").alias("month"),
        )
        .agg(count("*").alias("n")),
        "monthly-traffic",
    )
    seasonality = _NetworkSeasonality(monthly.filter(col("year") < year))
    # Fit the ensemble as a correction to the "steady" forecast, which is the fallback when there is no backtest data.
    backtest = _compute_base_forecasts(
        monthly, range(year - BACKTEST_YEARS, year), seasonality
    )
    correction = weighted_sum_sql(
        _BASE_FORECASTS,
        fit_least_squares(backtest, _BASE_FORECASTS, "n_actual - steady"),
    )
    return _compute_base_forecasts(monthly, [year], seasonality).selectExpr(
        *ROUTE_KEY,
        "month",
        "n_previous",
        "n_actual",
        f"greatest(steady + {correction}, 0) AS n_forecast",
    )


class _NetworkSeasonality:
    """Data coverage and monthly seasonal factors derived from network-wide monthly totals."""

    def __init__(self, monthly: DataFrame):
        self._totals = {
            (year, month): n
            for year, month, n in monthly.groupBy("year", "month").sum("n").collect()
        }
        counts = {
            month: [n for (_, m), n in self._totals.items() if m == month]
            for month in _MONTHS
        }
        medians = {month: median(values) for month, values in counts.items() if values}
        self.season = {
            m: medians[m] / fmean(medians.values()) if m in medians else 1.0
            for m in _MONTHS
        }

    def exposure(self, target_year: int, half_life: int) -> float:
        """Return the decay-weighted flight count before ``target_year`` for a route averaging one flight a month."""
        periods = ((year, month) for year, month in self._totals if year < target_year)
        return sum(
            self.season[m] * 0.5 ** (((target_year - y) * 12 - m) / half_life)
            for y, m in periods
        )


def _compute_base_forecasts(
    monthly: DataFrame, years: Sequence[int], seasonality: _NetworkSeasonality
) -> DataFrame:
    """Compute monthly base forecasts and ``n_actual`` for each target year and route flown in the year before it."""

    def level_sql(half_life: int) -> str:
        exposure_cases = " ".join(
            f"WHEN {year} THEN {seasonality.exposure(year, half_life)!r}D"
            for year in years
        )
        weighted_count = f"sum(IF(year < target, n * pow(0.5D, ((target - year) * 12 - month) / {half_life}), 0))"
        return f"try_divide({weighted_count}, CASE target {exposure_cases} END)"

    def flight_count_sql(month: int, years_back: int) -> str:
        return f"sum(IF(year = target - {years_back} AND month = {month}, n, 0))"

    month_structs = ", ".join(
        f"struct({month} AS month, {seasonality.season[month]!r}D AS season, "
        f"{flight_count_sql(month, 1)} AS n_previous, {flight_count_sql(month, 0)} AS n_actual)"
        for month in _MONTHS
    )
    return (
        monthly.withColumn("target", explode(lit(list(years))))
        .groupBy(*ROUTE_KEY, "target")
        .agg(
            expr("bool_or(year = target - 1) AS is_active"),
            expr(f"array({month_structs}) AS months"),
            *(
                expr(level_sql(half_life)).alias(name)
                for name, half_life in HALF_LIVES.items()
            ),
        )
        .filter("is_active")
        .select(*ROUTE_KEY, *HALF_LIVES, inline("months"))
        .withColumns({name: col(name) * col("season") for name in HALF_LIVES})
    )
