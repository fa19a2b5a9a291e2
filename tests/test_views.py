"""Tests for dashboard view logic, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from skytally.operators import (
    airports,
    cancellations,
    carriers,
    marts,
    options,
    recommendation,
    routes,
)
from skytally.plans.dashboard import VIEWS, DashboardParams, Dashboard
from skytally.plans.marts import save_mart
from skytally.queries.catalog import discover_queries
from skytally.queries.dashboard import DASHBOARD_PARAMS, publish_dashboard_views
from skytally.settings import RiskWeights, YearRange
from skytally.sources import schemas
from skytally.sources.dataset import read_table
from skytally.sources.mart_store import marts_in_memory, read_mart
from tests.compare import assert_same_rows
from tests.rows import CARRIER_NAMES, make_flight, create_df


@pytest.fixture(scope="module")
def dashboard(spark, odd_dir, odd_marts_dir) -> Dashboard:
    return Dashboard(
        spark, odd_marts_dir, read_table(spark, odd_dir, "carriers"), DASHBOARD_PARAMS
    )


@pytest.fixture(scope="module")
def published(spark, dashboard, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("views")
    dashboard.publish(str(output_dir))
    return lambda view: spark.read.parquet(str(output_dir / VIEWS[view] / view))


def names(spark):
    return create_df(spark, CARRIER_NAMES, schemas.CARRIERS_SCHEMA)


def candidates(spark, rows, **settings):
    return recommendation.candidates(
        marts.ROUTE_CARRIER_STATS.of(create_df(spark, rows)), min_flights=1, **settings
    )


def test_risk_score_clamps_negative_delay_and_ranks_nulls_last(spark):
    rows = [
        make_flight(op_carrier="AA", arr_delay=None),
        make_flight(op_carrier="DL", arr_delay=60.0),
        make_flight(op_carrier="DL", arr_delay=None, cancelled=1.0),
        make_flight(op_carrier="ZZ", arr_delay=-90.0),
        make_flight(op_carrier="UA"),
    ]
    ranked_df = recommendation.rank_carriers(
        candidates(spark, rows, weights=RiskWeights(1, 4, 2)), names(spark)
    )
    assert sorted(ranked_df.select("risk_rank", "carrier", "risk_score").collect()) == [
        (1, "UA - Upland Aero", 0.0),
        (2, "ZZ - other carrier", 0.0),
        (3, "DL - Dune Lark", 1 * 1.0 + 4 * 0.5 + 2 * 60 / 30),
        (4, "AA - Amber Arrow", None),
    ]


def test_display_values_round_half_to_even_without_negative_zero(spark):
    rows = (
        [make_flight(arr_delay=15.0)] * 13
        + [make_flight(arr_delay=-196.0, cancelled=1.0)]
        + [make_flight()] * 66
    )
    comparison_df = recommendation.build_comparison_tables(
        candidates(spark, rows), names(spark)
    )
    assert comparison_df.select(
        "pct_delayed", "avg_delay_min", "risk_score"
    ).collect() == [(16.2, -0.012, 0.188)]
    assert recommendation.messages(
        candidates(spark, rows), names(spark)
    ).first().message == (
        "Recommendation for QAV -> XLO (2009-2018): QV - other carrier - 16.2% of flights delayed, "
        "1.25% cancelled, avg delay 0.0 min (80 flights in sample)"
    )


def test_empty_selection_returns_no_rows(spark):
    empty_df = candidates(spark, [make_flight(2013)], years=YearRange(2014, 2018))
    assert recommendation.rank_carriers(empty_df, names(spark)).collect() == []
    assert (
        carriers.carrier_trend(
            marts.CARRIER_DELAYS.of(create_df(spark, [make_flight()])), []
        ).collect()
        == []
    )


def test_by_weekday_returns_all_days_starting_from_monday(spark):
    sunday_flights = [
        make_flight(fl_date=date(2013, 6, 2), cancelled=cancelled)
        for cancelled in (1.0, None)
    ]
    weekday_df = cancellations.by_weekday(
        marts.CANCELLATIONS_TIME.of(create_df(spark, sunday_flights))
    )
    empty_days = [(day, 0, None) for day in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat")]
    assert weekday_df.select("day_name", "n_flights", "pct_cancelled").collect() == [
        *empty_days,
        ("Sun", 2, 50.0),
    ]


@pytest.mark.parametrize(
    ("typed", "origins"),
    [("\tqav ", ["QAV"]), ("  ", ["BBB", "QAV", "qav"]), ("none", [])],
)
def test_origin_filter_normalizes_user_input_but_not_stored_codes(
    spark, typed, origins
):
    routes_df = marts.ROUTES.of(
        create_df(
            spark, [make_flight(origin=origin) for origin in ("qav", "QAV", "BBB")]
        )
    )
    assert [
        row.origin
        for row in routes.busiest_routes(routes_df, origin_text=typed).collect()
    ] == origins


def test_unknown_airport_falls_back_to_first_available(spark):
    route_pairs = [
        (None, "AAA"),
        ("BBB", "DDD"),
        ("BBB", "CCC"),
        ("CCC", "LAX"),
        ("CCC", "BBB"),
    ]
    flights_df = create_df(
        spark, [make_flight(origin=origin, dest=dest) for origin, dest in route_pairs]
    )
    causes_df = marts.AIRPORT_DELAY_CAUSES.of(flights_df)
    stats_df = marts.ROUTE_CARRIER_STATS.of(flights_df)
    assert airports.filter_by_airport(causes_df, "JFK").select(
        "origin", "n_flights"
    ).collect() == [("BBB", 2)]
    for preferred_origin, expected_route in [
        ("JFK", ("BBB", "CCC")),
        ("CCC", ("CCC", "LAX")),
    ]:
        assert (
            options.get_default_route(stats_df, preferred_origin, "LAX")
            == expected_route
        )
        default_route_df = options.route_options(
            stats_df, preferred_origin, "LAX"
        ).filter("default_origin AND default_dest")
        assert default_route_df.select("origin", "dest").collect() == [expected_route]


@pytest.mark.parametrize(
    ("view", "query"),
    [
        ("carrier_options", "carrier_options"),
        ("carrier_ranking", "carrier_ranking"),
        ("carrier_trend", "carrier_trend"),
        ("cancellations_by_month", "cancellations_by_month"),
        ("cancellations_by_weekday", "cancellations_by_weekday"),
        ("cancellation_causes", "cancellation_cause_shares"),
        ("longest_taxi_out", "longest_taxi_out"),
        ("airport_options", "airport_options"),
        ("airport_causes", "airport_cause_shares"),
        ("airport_causes_by_year", "airport_causes_by_year"),
        ("haul_mix", "haul_mix"),
        ("busiest_routes", "busiest_routes"),
        ("route_options", "route_options"),
        ("route_ranking", "route_carrier_ranking"),
    ],
)
def test_view_published_from_marts_matches_query_on_flights(
    spark, odd_dir, published, view, query
):
    expected_df = discover_queries()[query](spark, odd_dir)
    assert_same_rows(published(view).select(expected_df.columns), expected_df)


def test_display_tables_round_to_two_decimals(published):
    displayed_averages = dict(
        published("taxi_out_table").select("origin", "avg_taxi_out").collect()
    )
    assert displayed_averages == {
        row.origin: round(row.avg_taxi_out, 2)
        for row in published("longest_taxi_out").collect()
    }


def test_recommendation_message_and_table_match_carrier_ranking(dashboard, published):
    ranked_carriers = [
        row.op_carrier
        for row in published("route_ranking").orderBy("risk_rank").collect()
    ]
    assert [
        row.op_carrier for row in dashboard.recommendation_table().collect()
    ] == ranked_carriers
    assert published("recommendation_message").select("op_carrier").collect() == [
        (ranked_carriers[0],)
    ]


def test_table_lists_recommended_carrier_first_when_rounded_scores_tie(spark, tmp_path):
    rows = (
        [make_flight(op_carrier="ZZ")] * 50
        + [make_flight(op_carrier="AA")] * 49
        + [make_flight(op_carrier="AA", arr_delay=1.0)]
    )
    save_mart(marts.ROUTE_CARRIER_STATS, create_df(spark, rows), str(tmp_path))
    near_tie_dashboard = Dashboard(
        spark, str(tmp_path), names(spark), DashboardParams()
    )
    table_rows = near_tie_dashboard.recommendation_table().collect()
    assert [(row.risk_rank, row.op_carrier, row.risk_score) for row in table_rows] == [
        (1, "ZZ", 0.0),
        (2, "AA", 0.0),
    ]
    assert near_tie_dashboard.recommendation_message().first().op_carrier == "ZZ"


def test_publish_returns_row_count_for_every_view(spark, odd_dir, published):
    expected = [
        (analysis, view, published(view).count()) for view, analysis in VIEWS.items()
    ]
    assert all(n_rows for _, _, n_rows in expected)
    assert_same_rows(publish_dashboard_views(spark, odd_dir), expected)


def test_unknown_view_raises_value_error(dashboard):
    with pytest.raises(ValueError, match="unknown view"):
        dashboard.view("publish")


def test_marts_are_cached_only_inside_context_manager(spark, odd_marts_dir):
    with marts_in_memory(spark, odd_marts_dir):
        assert read_mart(spark, odd_marts_dir, marts.ROUTES).storageLevel.useMemory
    assert not read_mart(spark, odd_marts_dir, marts.ROUTES).storageLevel.useMemory
