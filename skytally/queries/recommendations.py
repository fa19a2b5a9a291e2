"""Carrier recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import (
    departure_times,
    itineraries,
    recommendation,
    requests,
    sensitivity,
)
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.plans import end_to_end
from skytally.plans.export import export_marts
from skytally.plans.marts import compute_marts
from skytally.queries.airports import VALID_DEPARTURE_TIME_SQL
from skytally.queries.carriers import CARRIER_LABEL_SQL
from skytally.queries.flight_table import CORRECTED_FLIGHTS_SQL
from skytally.settings import (
    DEFAULT_WEIGHTS,
    DEFAULT_YEARS,
    MIN_ROUTE_CARRIER_FLIGHTS,
    RiskWeights,
    YearRange,
)
from skytally.sources.dataset import read_flights, read_table
from skytally.sources.flight_table import FlightTable
from skytally.sources.schemas import ROUTE_KEY
from skytally.sources.scratch import ScratchFolder

MIN_LEG_FLIGHTS = 10

# Spark follows Unicode and uppercases a sharp s to SS; DuckDB needs an explicit replace.
_NORMALIZED_CODE_SQL = "upper(replace(trim({}, ' '), 'ß', 'SS'))"
RISK_SQL = "avg((arr_delay >= 15)::INT) + 2 * avg(coalesce(cancelled, 0)) + 0.5 * greatest(avg(arr_delay), 0) / 30"
ROUTE_CARRIER_RISKS_SQL = f"""
SELECT origin, dest, op_carrier, count(*) AS n_flights, avg((arr_delay >= 15)::INT) AS p_delayed,
       avg(coalesce(cancelled, 0)) AS p_cancelled, avg(arr_delay) AS avg_arr_delay, {RISK_SQL} AS risk_score
FROM flights
WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL
GROUP BY origin, dest, op_carrier
"""
_RANKED_CANDIDATES_SQL = f"""
SELECT *, {CARRIER_LABEL_SQL} AS carrier, count(*) OVER (PARTITION BY origin, dest) AS n_candidates,
       (row_number() OVER (PARTITION BY origin, dest
                           ORDER BY round(risk_score, 9) NULLS LAST, op_carrier))::INT AS risk_rank
FROM ({ROUTE_CARRIER_RISKS_SQL}) LEFT JOIN carriers USING (op_carrier) WHERE n_flights >= 50
"""


def _build_route_carrier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))


def route_carrier_ranking(
    spark: SparkSession,
    data_dir: str,
    origin: str = "QAV",
    dest: str = "XLO",
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank the carriers on a route by delay and cancellation risk, lowest first."""
    stats = recommendation.filter_by_route(
        _build_route_carrier_stats(spark, data_dir), origin, dest
    )
    candidates = recommendation.candidates(stats, years, min_flights, weights)
    return recommendation.rank_carriers(
        candidates, read_table(spark, data_dir, "carriers")
    ).drop(*ROUTE_KEY)


ROUTE_CARRIER_RANKING_SQL = f"""
SELECT risk_rank, op_carrier, carrier, n_flights, p_delayed, p_cancelled, avg_arr_delay, risk_score
FROM ({_RANKED_CANDIDATES_SQL}) WHERE origin = 'QAV' AND dest = 'XLO'
"""


def best_carrier_per_route(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the lowest-risk carrier for each route."""
    candidates = recommendation.candidates(
        _build_route_carrier_stats(spark, data_dir), years, min_flights, weights
    )
    return recommendation.get_best_carriers(
        candidates, read_table(spark, data_dir, "carriers")
    )


BEST_CARRIER_PER_ROUTE_SQL = f"""
SELECT origin, dest, n_candidates, op_carrier, carrier, n_flights, p_delayed, p_cancelled, avg_arr_delay, risk_score
FROM ({_RANKED_CANDIDATES_SQL}) WHERE risk_rank = 1
"""


def recommendation_tables(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Build the carrier comparison table for each route, rounded for display."""
    candidates = recommendation.candidates(
        _build_route_carrier_stats(spark, data_dir), years, min_flights, weights
    )
    return recommendation.build_comparison_tables(
        candidates, read_table(spark, data_dir, "carriers")
    )


RECOMMENDATION_TABLES_SQL = f"""
SELECT origin, dest, op_carrier, carrier, n_flights,
       round_even(round(1000 * p_delayed, 8), 0) / 10 AS pct_delayed,
       round_even(round(10000 * p_cancelled, 8), 0) / 100 AS pct_cancelled,
       round_even(round(1000 * avg_arr_delay, 8), 0) / 1000 AS avg_delay_min,
       round_even(round(1000 * risk_score, 8), 0) / 1000 AS risk_score
FROM ({_RANKED_CANDIDATES_SQL})
"""


def recommendation_messages(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Format each route's recommendation as a user-facing message."""
    candidates = recommendation.candidates(
        _build_route_carrier_stats(spark, data_dir), years, min_flights, weights
    )
    return recommendation.messages(
        candidates, read_table(spark, data_dir, "carriers"), years
    )


RECOMMENDATION_MESSAGES_SQL = f"""
SELECT origin, dest, op_carrier,
       printf('Recommendation for %s -> %s (2009-2018): %s - %.1f%% of flights delayed, %.2f%% cancelled, '
              || 'avg delay %.1f min (%d flights in sample)',
              origin, dest, carrier,
              round_even(round(1000 * p_delayed, 8), 0)::BIGINT / 10,
              round_even(round(10000 * p_cancelled, 8), 0)::BIGINT / 100,
              round_even(round(10 * avg_arr_delay, 8), 0)::BIGINT / 10, n_flights) AS message
FROM ({_RANKED_CANDIDATES_SQL}) WHERE risk_rank = 1 AND risk_score IS NOT NULL
"""


def answer_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged request once, using its own settings. Retries are exact duplicate rows and are dropped."""
    return requests.answer_requests(
        read_table(spark, data_dir, "route_requests").distinct(),
        _build_route_carrier_stats(spark, data_dir),
    )


REQUEST_ANSWERS_SQL = f"""
WITH asked AS (SELECT DISTINCT * FROM route_requests),
scored AS (
    SELECT request_id, op_carrier,
           coalesce(w_delay, 1) * avg((arr_delay >= 15)::INT) + coalesce(w_cancel, 2) * avg(coalesce(cancelled, 0))
           + coalesce(w_avg, 0.5) * greatest(avg(arr_delay), 0) / 30 AS risk_score
    FROM asked JOIN flights
      ON flights.origin = {_NORMALIZED_CODE_SQL.format("asked.origin")}
     AND flights.dest = {_NORMALIZED_CODE_SQL.format("asked.dest")}
     AND year BETWEEN coalesce(year_from, 2009) AND coalesce(year_to, 2018)
    WHERE op_carrier IS NOT NULL
    GROUP BY request_id, op_carrier, min_flights, w_delay, w_cancel, w_avg
    HAVING count(*) >= coalesce(min_flights, 50))
SELECT request_id, count(op_carrier) OVER (PARTITION BY request_id) AS n_candidates, op_carrier, risk_score
FROM asked LEFT JOIN scored USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(risk_score, 9) NULLS LAST, op_carrier) = 1
"""


def unanswered_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that received no recommendation, by route and reason."""
    route_requests = read_table(spark, data_dir, "route_requests").distinct()
    return requests.count_unanswered_requests(
        route_requests, _build_route_carrier_stats(spark, data_dir)
    )


UNANSWERED_REQUESTS_SQL = f"""
WITH unanswered AS (
    SELECT DISTINCT request_id, {_NORMALIZED_CODE_SQL.format("origin")} AS origin, {_NORMALIZED_CODE_SQL.format("dest")} AS dest,
           coalesce(year_from, 2009) AS first_year, coalesce(year_to, 2018) AS last_year
    FROM route_requests JOIN ({REQUEST_ANSWERS_SQL}) USING (request_id) WHERE n_candidates = 0),
flown AS (
    SELECT request_id FROM unanswered JOIN flights USING (origin, dest)
    WHERE year BETWEEN first_year AND last_year AND op_carrier IS NOT NULL)
SELECT origin, dest, reason, count(*) AS n_requests
FROM (SELECT *, CASE WHEN (origin <> '' AND dest <> '') IS NOT TRUE THEN 'airport_missing'
                     WHEN last_year < first_year THEN 'years_reversed'
                     WHEN request_id IN (FROM flown) THEN 'too_few_flights' ELSE 'not_flown' END AS reason
      FROM unanswered)
GROUP BY ALL
"""


def recommendation_margins(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compute the risk margin between each route's top two carriers and the z-score of their delay rate difference."""
    return recommendation.compute_margins(
        recommendation.candidates(_build_route_carrier_stats(spark, data_dir), years)
    )


RECOMMENDATION_MARGINS_SQL = f"""
WITH two_safest AS (
    SELECT origin, dest, arg_min(op_carrier, risk_rank) AS best, arg_max(op_carrier, risk_rank) AS runner_up,
           arg_max(risk_score, risk_rank) - arg_min(risk_score, risk_rank) AS risk_lead,
           arg_max(p_delayed, risk_rank) - arg_min(p_delayed, risk_rank) AS delay_lead,
           var_pop((arr_delay >= 15)::INT) AS spread,
           count(arr_delay) FILTER (risk_rank = 1) AS n_best, count(arr_delay) FILTER (risk_rank = 2) AS n_next
    FROM ({_RANKED_CANDIDATES_SQL}) JOIN flights USING (origin, dest, op_carrier)
    WHERE risk_rank <= 2 AND year BETWEEN 2009 AND 2018 GROUP BY origin, dest)
SELECT origin, dest, best AS op_carrier, runner_up, risk_lead,
       delay_lead / nullif(sqrt(spread / n_best + spread / n_next), 0) AS delay_z
FROM two_safest WHERE n_next > 0
"""


def recommendation_weight_sensitivity(
    spark: SparkSession, data_dir: str, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Count the weight combinations for which each candidate ranks first on its route."""
    return sensitivity.compute_weight_sensitivity(
        recommendation.candidates(_build_route_carrier_stats(spark, data_dir), years)
    )


RECOMMENDATION_WEIGHT_SENSITIVITY_SQL = f"""
WITH rivals AS (SELECT * FROM ({ROUTE_CARRIER_RISKS_SQL}) WHERE n_flights >= 50 AND risk_score IS NOT NULL),
tried AS (
    SELECT origin, dest, op_carrier,
           row_number() OVER (
               PARTITION BY origin, dest, setting
               ORDER BY round((setting % 21) / 10 * p_delayed + (setting // 441) / 10 * p_cancelled
                              + (setting // 21 % 21) / 10 * greatest(avg_arr_delay, 0) / 30, 9), op_carrier) AS place
    FROM (SELECT *, unnest(range(18081)) AS setting FROM rivals))
SELECT origin, dest, op_carrier, count(*) FILTER (place = 1) AS n_wins, n_wins / 18081 AS win_share
FROM tried GROUP BY origin, dest, op_carrier
"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations based on prior years against the following year's actual performance."""
    return recommendation.backtest(_build_route_carrier_stats(spark, data_dir))


RECOMMENDATION_BACKTEST_SQL = f"""
WITH flown AS (SELECT * FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL),
route_years AS (SELECT origin, dest, year, {RISK_SQL} AS route_risk FROM flown GROUP BY origin, dest, year),
outcomes AS (
    SELECT origin, dest, year, op_carrier, {RISK_SQL} AS actual_risk FROM flown
    GROUP BY origin, dest, year, op_carrier),
past AS (
    SELECT origin, dest, route_years.year, op_carrier, route_risk, {RISK_SQL} AS past_risk
    FROM route_years JOIN flown USING (origin, dest) WHERE flown.year < route_years.year
    GROUP BY origin, dest, route_years.year, op_carrier, route_risk HAVING count(*) >= 50 AND count(arr_delay) > 0)
SELECT origin, dest, year, op_carrier, past_risk, actual_risk, route_risk
FROM past LEFT JOIN outcomes USING (origin, dest, year, op_carrier)
QUALIFY row_number() OVER (PARTITION BY origin, dest, year ORDER BY round(past_risk, 9), op_carrier) = 1
"""


def one_stop_recommendations(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_LEG_FLIGHTS,
) -> DataFrame:
    """Return the lowest-risk one-stop, single-carrier itinerary for airport pairs with no direct recommendation."""
    return itineraries.one_stop_trips(
        recommendation.candidates(
            _build_route_carrier_stats(spark, data_dir), years, min_flights
        )
    )


ONE_STOP_RECOMMENDATIONS_SQL = f"""
WITH legs AS (
    SELECT * FROM ({ROUTE_CARRIER_RISKS_SQL}) WHERE n_flights >= 10 AND risk_score IS NOT NULL AND origin <> dest),
trips AS (
    SELECT a.origin, b.dest, a.dest AS via, a.op_carrier, a.risk_score + b.risk_score AS total_risk
    FROM legs a JOIN legs b ON a.dest = b.origin AND a.op_carrier = b.op_carrier AND a.origin <> b.dest)
SELECT origin, dest, count(*) OVER (PARTITION BY origin, dest) AS n_trips, via, op_carrier, total_risk
FROM trips ANTI JOIN legs USING (origin, dest)
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY round(total_risk, 9), via, op_carrier) = 1
"""


def least_risk_itineraries(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_LEG_FLIGHTS,
) -> DataFrame:
    """Return the minimum leg count and the itinerary with the lowest total risk for each connected airport pair."""
    return itineraries.least_risk_itineraries(
        recommendation.candidates(
            _build_route_carrier_stats(spark, data_dir), years, min_flights
        )
    )


def best_departure_time_per_route(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_LEG_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the time-of-day bucket with the lowest delay and cancellation risk for each route."""
    yearly_stats = departure_times.ROUTE_DAY_PARTS.of(read_flights(spark, data_dir))
    return departure_times.safest_day_parts(yearly_stats, years, min_flights, weights)


BEST_DEPARTURE_TIME_PER_ROUTE_SQL = f"""
WITH parts AS (
    SELECT origin, dest, count(*) AS n_flights, {RISK_SQL} AS risk_score,
           CASE WHEN crs_dep_time % 2400 < 600 THEN 'night' WHEN crs_dep_time < 1200 THEN 'morning'
                WHEN crs_dep_time < 1800 THEN 'afternoon' ELSE 'evening' END AS day_part
    FROM flights
    WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND dest IS NOT NULL AND {VALID_DEPARTURE_TIME_SQL}
    GROUP BY origin, dest, day_part HAVING count(*) >= 10 AND count(arr_delay) > 0)
SELECT origin, dest, count(*) OVER route AS n_candidates, day_part, n_flights, risk_score,
       max(risk_score) OVER route - risk_score AS risk_saved
FROM parts WINDOW route AS (PARTITION BY origin, dest)
QUALIFY row_number() OVER (route ORDER BY round(risk_score, 9), day_part) = 1
"""


def corrections_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write the flights, marts and export, propagate corrections, and compare old and new recommendations per route."""
    work_dir = ScratchFolder(spark, "corrected-chain").path
    table_dir, results_dir, export_dir = end_to_end.get_stage_dirs(work_dir)
    FlightTable(spark, table_dir).overwrite(read_flights(spark, data_dir))
    compute_marts(spark, table_dir, results_dir)
    export_marts(spark, results_dir, export_dir)
    corrections = read_table(spark, data_dir, "flight_corrections")
    return end_to_end.corrections_to_recommendations(
        corrections, work_dir, years, min_flights, weights
    )


PICKS_BEFORE_AND_AFTER_CORRECTIONS_SQL = f"""
WITH versions AS (SELECT *, false AS corrected FROM flights UNION ALL SELECT *, true FROM ({CORRECTED_FLIGHTS_SQL})),
risks AS (
    SELECT corrected, origin, dest, op_carrier, {RISK_SQL} AS risk FROM versions
    WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL
    GROUP BY corrected, origin, dest, op_carrier HAVING count(*) >= 50),
picks AS (
    SELECT * FROM risks
    QUALIFY row_number() OVER (PARTITION BY corrected, origin, dest ORDER BY round(risk, 9) NULLS LAST, op_carrier) = 1)
SELECT origin, dest,
       max(op_carrier) FILTER (NOT corrected) AS old_carrier, max(risk) FILTER (NOT corrected) AS old_risk,
       max(op_carrier) FILTER (corrected) AS new_carrier, max(risk) FILTER (corrected) AS new_risk,
       old_carrier IS DISTINCT FROM new_carrier AS pick_changed
FROM picks GROUP BY origin, dest
"""
