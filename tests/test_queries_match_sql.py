"""Test every query that has a SQL equivalent against DuckDB on the same tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.queries import (
    airports,
    cancellations,
    carriers,
    flight_table,
    ingest,
    marts,
    network,
    quality,
    recommendations,
    routes,
    streams,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.ingest_one_year: ingest.LOADED_YEAR_SQL,
    ingest.ingest_all_years: ingest.LOADED_FLIGHTS_SQL,
    ingest.ingest_quality_report: ingest.INGEST_QUALITY_REPORT_SQL,
    ingest.ingest_quarantine: ingest.QUARANTINED_LINES_SQL,
    ingest.csv_to_busiest_routes: ingest.BUSIEST_LOADED_ROUTES_SQL,
    flight_table.replace_reloaded_years: flight_table.RELOADED_FLIGHTS_SQL,
    flight_table.reload_differences: flight_table.RELOAD_DIFFERENCES_SQL,
    flight_table.reload_coverage: flight_table.RELOAD_COVERAGE_SQL,
    flight_table.correction_impact: flight_table.CORRECTION_IMPACT_SQL,
    flight_table.upsert_flight_corrections: flight_table.CORRECTED_FLIGHTS_SQL,
    flight_table.build_clean_flight_table: flight_table.CLEAN_FLIGHTS_SQL,
    quality.yearly_flight_totals: quality.YEARLY_FLIGHT_TOTALS_SQL,
    quality.flight_column_profile: quality.FLIGHT_COLUMN_PROFILE_SQL,
    quality.flight_rule_violations: quality.FLIGHT_RULE_VIOLATIONS_SQL,
    quality.repeated_flights: quality.REPEATED_FLIGHTS_SQL,
    quality.code_variants: quality.CODE_VARIANTS_SQL,
    marts.mart_carrier_delays: marts.MART_CARRIER_DELAYS_SQL,
    marts.mart_cancellations_time: marts.MART_CANCELLATIONS_TIME_SQL,
    marts.mart_cancellation_causes: marts.MART_CANCELLATION_CAUSES_SQL,
    marts.mart_airport_taxi_out: marts.MART_AIRPORT_TAXI_OUT_SQL,
    marts.mart_airport_delay_causes: marts.MART_AIRPORT_DELAY_CAUSES_SQL,
    marts.mart_distance_carriers: marts.MART_DISTANCE_CARRIERS_SQL,
    marts.mart_routes: marts.MART_ROUTES_SQL,
    marts.mart_route_carrier_stats: marts.MART_ROUTE_CARRIER_STATS_SQL,
    marts.compute_all_marts: marts.MART_INVENTORY_SQL,
    marts.refresh_marts_changed_years: marts.REFRESHED_ROUTE_CARRIER_STATS_SQL,
    marts.merge_route_carrier_years: marts.MERGED_ROUTE_CARRIER_YEARS_SQL,
    marts.merge_route_years_exact: marts.EXACT_AND_WEIGHTED_ROUTE_MEANS_SQL,
    marts.merge_carrier_years_exact: marts.EXACT_AND_WEIGHTED_DEPARTURE_DELAYS_SQL,
    marts.merge_airport_years_exact: marts.EXACT_AND_WEIGHTED_TAXI_TIMES_SQL,
    marts.stale_mart_years: marts.STALE_MART_YEARS_SQL,
    carriers.carrier_options: carriers.CARRIER_OPTIONS_SQL,
    carriers.carrier_ranking: carriers.CARRIER_RANKING_SQL,
    carriers.carrier_trend: carriers.CARRIER_TREND_SQL,
    carriers.haul_mix: carriers.HAUL_MIX_SQL,
    carriers.carrier_ranking_all_year_ranges: carriers.CARRIER_RANKING_ALL_YEAR_RANGES_SQL,
    carriers.carrier_year_over_year: carriers.CARRIER_YEAR_OVER_YEAR_SQL,
    carriers.carrier_delay_change_split: carriers.CARRIER_DELAY_CHANGE_SPLIT_SQL,
    carriers.carrier_route_adjusted_delay: carriers.CARRIER_ROUTE_ADJUSTED_DELAY_SQL,
    carriers.punctuality_subtotals: carriers.PUNCTUALITY_SUBTOTALS_SQL,
    carriers.carrier_schedule_padding: carriers.CARRIER_SCHEDULE_PADDING_SQL,
    cancellations.cancellations_by_month: cancellations.CANCELLATIONS_BY_MONTH_SQL,
    cancellations.cancellations_by_weekday: cancellations.CANCELLATIONS_BY_WEEKDAY_SQL,
    cancellations.cancellation_cause_shares: cancellations.CANCELLATION_CAUSE_SHARES_SQL,
    cancellations.airport_disruption_spells: cancellations.AIRPORT_DISRUPTION_SPELLS_SQL,
    cancellations.wait_after_cancellation: cancellations.WAIT_AFTER_CANCELLATION_SQL,
    airports.airport_options: airports.AIRPORT_OPTIONS_SQL,
    airports.longest_taxi_out: airports.LONGEST_TAXI_OUT_SQL,
    airports.airport_cause_shares: airports.AIRPORT_CAUSE_SHARES_SQL,
    airports.airport_causes_by_year: airports.AIRPORT_CAUSES_BY_YEAR_SQL,
    airports.cause_shares_all_airports: airports.CAUSE_SHARES_ALL_AIRPORTS_SQL,
    airports.airport_scorecard: airports.AIRPORT_SCORECARD_SQL,
    airports.delay_by_departure_hour: airports.DELAY_BY_DEPARTURE_HOUR_SQL,
    airports.airport_rolling_punctuality: airports.AIRPORT_ROLLING_PUNCTUALITY_SQL,
    airports.taxi_out_by_queue_length: airports.TAXI_OUT_BY_QUEUE_LENGTH_SQL,
    airports.missed_connection_risk: airports.MISSED_CONNECTION_RISK_SQL,
    routes.route_options: routes.ROUTE_OPTIONS_SQL,
    routes.busiest_routes: routes.BUSIEST_ROUTES_SQL,
    routes.busiest_routes_from_origin: routes.BUSIEST_ROUTES_FROM_ORIGIN_SQL,
    routes.busiest_routes_per_origin: routes.BUSIEST_ROUTES_PER_ORIGIN_SQL,
    routes.dominant_routes: routes.DOMINANT_ROUTES_SQL,
    routes.route_competition: routes.ROUTE_COMPETITION_SQL,
    routes.route_network_changes: routes.ROUTE_NETWORK_CHANGES_SQL,
    routes.route_delay_percentiles: routes.ROUTE_DELAY_PERCENTILES_SQL,
    recommendations.route_carrier_ranking: recommendations.ROUTE_CARRIER_RANKING_SQL,
    recommendations.best_carrier_per_route: recommendations.BEST_CARRIER_PER_ROUTE_SQL,
    recommendations.recommendation_tables: recommendations.RECOMMENDATION_TABLES_SQL,
    recommendations.recommendation_messages: recommendations.RECOMMENDATION_MESSAGES_SQL,
    recommendations.answer_route_requests: recommendations.REQUEST_ANSWERS_SQL,
    recommendations.unanswered_route_requests: recommendations.UNANSWERED_REQUESTS_SQL,
    recommendations.recommendation_margins: recommendations.RECOMMENDATION_MARGINS_SQL,
    recommendations.recommendation_weight_sensitivity: recommendations.RECOMMENDATION_WEIGHT_SENSITIVITY_SQL,
    recommendations.recommendation_backtest: recommendations.RECOMMENDATION_BACKTEST_SQL,
    recommendations.best_departure_time_per_route: recommendations.BEST_DEPARTURE_TIME_PER_ROUTE_SQL,
    recommendations.one_stop_recommendations: recommendations.ONE_STOP_RECOMMENDATIONS_SQL,
    recommendations.corrections_to_recommendations: recommendations.PICKS_BEFORE_AND_AFTER_CORRECTIONS_SQL,
    network.daily_network_components: network.DAILY_NETWORK_COMPONENTS_SQL,
    streams.stream_ingest_files: ingest.LOADED_FLIGHTS_WITH_FILE_SQL,
    streams.stream_carrier_delays: marts.MART_CARRIER_DELAYS_SQL,
    streams.stream_best_carrier: streams.ALL_TIME_BEST_CARRIERS_SQL,
    streams.stream_weekly_cancellations: streams.WEEKLY_CANCELLATIONS_SQL,
    streams.stream_latest_corrections: streams.LATEST_CORRECTIONS_SQL,
    streams.stream_answer_requests: recommendations.REQUEST_ANSWERS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["dataset"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("dataset", ["odd_dir", "sample_dir"])
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
