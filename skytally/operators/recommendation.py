"""Carrier recommendations per route, derived from the ``route_carrier_stats`` mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
)

from skytally.functions import risk
from skytally.functions.flight import all_not_null
from skytally.functions.labels import route_label, with_carrier_label
from skytally.functions.numeric import round_half_even
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.settings import (
    DEFAULT_WEIGHTS,
    DEFAULT_YEARS,
    MIN_ROUTE_CARRIER_FLIGHTS,
    RiskWeights,
    YearRange,
)
from skytally.sources.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY

_METRIC_COLUMNS = [
    "n_flights",
    "p_delayed",
    "p_cancelled",
    "avg_arr_delay",
    "risk_score",
]

# User-facing message. Placeholders: route, years, carrier, then the carrier's four metrics.
_MESSAGE_TEMPLATE = (
    "Recommendation for %s (%s): %s - %.1f%% of flights delayed, %.2f%% cancelled, "
    "avg delay %.1f min (%d flights in sample)"
)


def candidates(
    stats: DataFrame,
    years: YearRange | None = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return carriers with at least ``min_flights`` on a route in ``years``, with their risk score and its components."""
    return (
        ROUTE_CARRIER_STATS.merge_years(stats, ROUTE_CARRIER_KEY, years)
        .filter(col("n_flights") >= min_flights)
        .withColumns(
            {
                "p_delayed": risk.p_delayed(),
                "p_cancelled": risk.p_cancelled(),
                "risk_score": risk.risk_score(weights),
            }
        )
        .select(*ROUTE_CARRIER_KEY, *_METRIC_COLUMNS, "n_with_delay_data")
    )


def filter_by_route(stats: DataFrame, origin: str, dest: str) -> DataFrame:
    return stats.filter((col("origin") == origin) & (col("dest") == dest))


def risk_rank() -> Column:
    """Return a candidate's rank within its route, lowest risk first."""
    return row_number().over(
        Window.partitionBy(*ROUTE_KEY).orderBy(
            risk.risk_sort_key("risk_score", "op_carrier")
        )
    )


def rank_carriers(route_candidates: DataFrame, carriers: DataFrame) -> DataFrame:
    """Label the :func:`candidates` and rank them within each route, lowest risk first."""
    labelled = with_carrier_label(route_candidates, carriers)
    return labelled.select(
        *ROUTE_KEY,
        risk_rank().alias("risk_rank"),
        "op_carrier",
        "carrier",
        *_METRIC_COLUMNS,
    )


def select_safest_per_route(route_candidates: DataFrame) -> DataFrame:
    """Return the safest of each route's :func:`candidates`, along with the candidate count."""
    safest = min_by(
        struct("op_carrier", *_METRIC_COLUMNS),
        risk.risk_sort_key("risk_score", "op_carrier"),
    )
    return (
        route_candidates.groupBy(*ROUTE_KEY)
        .agg(count("*").alias("n_candidates"), safest.alias("safest"))
        .select(*ROUTE_KEY, "n_candidates", "safest.*")
    )


def get_best_carriers(route_candidates: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the result of :func:`select_safest_per_route` with carrier labels."""
    labelled = with_carrier_label(select_safest_per_route(route_candidates), carriers)
    return labelled.select(
        *ROUTE_KEY, "n_candidates", "op_carrier", "carrier", *_METRIC_COLUMNS
    )


def compare_recommendations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of :func:`select_safest_per_route`. A route present in only one counts as changed."""
    old = before.selectExpr(
        *ROUTE_KEY, "op_carrier AS old_carrier", "risk_score AS old_risk"
    )
    new = after.selectExpr(
        *ROUTE_KEY, "op_carrier AS new_carrier", "risk_score AS new_risk"
    )
    return old.join(new, ROUTE_KEY, "full").withColumn(
        "pick_changed", expr("NOT old_carrier <=> new_carrier")
    )


def compute_margins(route_candidates: DataFrame) -> DataFrame:
    """Compute the safest carrier's margin over the runner-up on routes with at least two scored :func:`candidates`.

    ``delay_z`` is the two-proportion z-statistic for the difference in delay rates. Below about 2, the
    difference is not statistically significant. It is null if all or none of the flights were delayed.
    """
    risk_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        risk.risk_sort_key("risk_score", "op_carrier")
    )
    metrics = expr(
        "struct(op_carrier, risk_score, p_delayed AS p, n_with_delay_data AS n)"
    )
    return (
        route_candidates.filter(all_not_null("risk_score"))
        .withColumns(
            {
                "place": row_number().over(risk_window),
                "best": metrics,
                "next": lead(metrics).over(risk_window),
            }
        )
        .filter("place = 1 AND next IS NOT NULL")
        .withColumn(
            "pooled", expr("(best.p * best.n + next.p * next.n) / (best.n + next.n)")
        )
        .selectExpr(
            *ROUTE_CARRIER_KEY,
            "next.op_carrier AS runner_up",
            "next.risk_score - best.risk_score AS risk_lead",
            "try_divide(next.p - best.p, sqrt(pooled * (1 - pooled) * (1 / best.n + 1 / next.n))) AS delay_z",
        )
    )


def _display_percentages() -> list[Column]:
    return [
        round_half_even(col("p_delayed") * 100, 1).alias("pct_delayed"),
        round_half_even(col("p_cancelled") * 100, 2).alias("pct_cancelled"),
    ]


def build_comparison_tables(
    route_candidates: DataFrame, carriers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Format :func:`candidates` for display with labels, percentages and rounding. ``extra_columns`` come first."""
    return with_carrier_label(route_candidates, carriers).select(
        *extra_columns,
        *ROUTE_CARRIER_KEY,
        "carrier",
        "n_flights",
        *_display_percentages(),
        round_half_even("avg_arr_delay", 3).alias("avg_delay_min"),
        round_half_even("risk_score", 3).alias("risk_score"),
    )


def messages(
    route_candidates: DataFrame, carriers: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Build one message per route with a scored candidate. ``years`` must match the candidates' year range."""
    message = format_string(
        _MESSAGE_TEMPLATE,
        route_label(),
        lit(years.label),
        "carrier",
        *_display_percentages(),
        round_half_even("avg_arr_delay", 1),
        "n_flights",
    )
    best_carriers = get_best_carriers(
        route_candidates.filter(all_not_null("risk_score")), carriers
    )
    return best_carriers.select(*ROUTE_CARRIER_KEY, message.alias("message"))


def backtest(
    stats: DataFrame,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """For each route and year, recommend a carrier from all prior years and report its actual performance.

    ``actual_risk`` is the recommended carrier's risk in that year, or null if it did not fly. ``route_risk``
    is the risk across all the route's flights, the baseline that a useful recommendation should beat.
    """
    stats = stats.filter(all_not_null(*ROUTE_CARRIER_KEY, "year"))
    score = risk.risk_score(weights)
    history_window = Window.partitionBy(*ROUTE_CARRIER_KEY).orderBy("year")

    def cumulative_sum(value: Column | str) -> Column:
        return F.sum(value).over(history_window)

    # A carrier's cumulative stats for a year stay valid through the next year in which it flies.
    cumulative_stats = (
        stats.select(
            *ROUTE_CARRIER_KEY,
            col("year").alias("last_year"),
            lead("year").over(history_window).alias("next_year"),
            lead(score).over(history_window).alias("next_risk"),
            *(
                cumulative_sum(name).alias(name)
                for name in [
                    "n_flights",
                    "n_with_delay_data",
                    "n_delayed",
                    "n_cancelled",
                ]
            ),
            cumulative_sum(col("avg_arr_delay") * col("n_with_delay_data")).alias(
                "delay_minutes"
            ),
        )
        .withColumn("avg_arr_delay", try_divide("delay_minutes", "n_with_delay_data"))
        .withColumn("past_risk", score)
        .filter((col("n_flights") >= min_flights) & all_not_null("past_risk"))
    )
    route_years = ROUTE_CARRIER_STATS.merge_years(
        stats, [*ROUTE_KEY, "year"], None
    ).select(*ROUTE_KEY, "year", score.alias("route_risk"))
    outcome = struct(
        "op_carrier",
        "past_risk",
        expr("IF(next_year = year, next_risk, NULL) AS actual_risk"),
    )
    return (
        route_years.join(cumulative_stats, ROUTE_KEY)
        .filter("last_year < year AND (next_year IS NULL OR year <= next_year)")
        .groupBy(*ROUTE_KEY, "year")
        .agg(
            min_by(outcome, risk.risk_sort_key("past_risk", "op_carrier")).alias(
                "pick"
            ),
            F.max("route_risk").alias("route_risk"),
        )
        .select(*ROUTE_KEY, "year", "pick.*", "route_risk")
    )
