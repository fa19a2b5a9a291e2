"""Query tests on small datasets with hand-calculated expected rows, covering ties, nulls and gaps between years."""

from __future__ import annotations

import math
from datetime import date

import pytest

from skytally.functions.labels import DELAY_CAUSES
from skytally.queries.catalog import discover_queries
from skytally.settings import RiskWeights
from skytally.sources import schemas
from tests.compare import assert_same_rows
from tests.rows import CARRIER_NAMES, make_flight, route_request, write_parquet


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, flights: list[dict], **parameters):
        write_parquet(tmp_path / "flights.parquet", flights)
        write_parquet(
            tmp_path / "carriers.parquet", CARRIER_NAMES, schemas.CARRIERS_SCHEMA
        )
        return discover_queries()[query_name](spark, str(tmp_path), **parameters)

    return run_query


def test_yearly_totals_include_null_delays_only_in_flight_count(answer):
    flights = [
        make_flight(2010, arr_delay=delay) for delay in (5.0, 5.0, -2.0, None)
    ] + [make_flight(2012, arr_delay=None)]
    assert_same_rows(
        answer("yearly_flight_totals", flights), [(2010, 4, 3, 8.0), (2012, 1, 0, None)]
    )


def test_code_variants_include_flight_count_of_normalized_code(answer):
    flights = [
        make_flight(),
        make_flight(2015),
        make_flight(origin="qav"),
        make_flight(origin="QAV ", op_carrier="zk"),
        make_flight(dest=None),
    ]
    assert_same_rows(
        answer("code_variants", flights),
        [
            ("origin", "qav", "QAV", 1, 3),
            ("origin", "QAV ", "QAV", 1, 3),
            ("op_carrier", "zk", "ZK", 1, 0),
        ],
    )


def test_each_rule_violation_produces_one_row(answer):
    cause_delays = dict.fromkeys(DELAY_CAUSES, 4.0)
    cases = [
        ({}, []),
        ({"dest": None, "distance": None}, ["missing_key", "missing_distance"]),
        ({"fl_date": date(2012, 12, 31)}, ["year_mismatch"]),
        (
            {"cancelled": 1.0, "cancellation_code": "b"},
            ["delay_without_arrival", "bad_code"],
        ),
        ({"arr_delay": None}, ["missing_delay"]),
        ({"arr_delay": None, "cancelled": None}, ["bad_cancelled"]),
        ({"arr_delay": 20.5, **cause_delays}, []),
        ({"arr_delay": 21.0, **cause_delays}, ["cause_sum"]),
    ]
    flights = [
        make_flight(op_carrier_fl_num=flight_num, **overrides)
        for flight_num, (overrides, _) in enumerate(cases)
    ]
    assert_same_rows(
        answer("flight_rule_violations", flights).select(
            "op_carrier_fl_num", "rule_name"
        ),
        [
            (flight_num, rule)
            for flight_num, (_, rules) in enumerate(cases)
            for rule in rules
        ],
    )


def test_year_over_year_ties_share_rank_and_change_is_null_after_gap(answer):
    delays = {
        ("A", 2010): [0],
        ("B", 2010): [14],
        ("C", 2010): [15],
        ("A", 2011): [0, 30],
        ("C", 2011): [0],
    }
    flights = [
        make_flight(year, op_carrier=code, arr_delay=delay)
        for (code, year), values in delays.items()
        for delay in values
    ]
    flights += [
        make_flight(2011, op_carrier="B", arr_delay=None),
        make_flight(2012, op_carrier="B"),
    ]
    assert_same_rows(
        answer("carrier_year_over_year", flights),
        [
            ("A", 2010, 1, 0, 1, None, None),
            ("B", 2010, 1, 0, 1, None, None),
            ("C", 2010, 1, 100, 3, None, None),
            ("A", 2011, 2, 50, 2, 50, 1),
            ("C", 2011, 1, 0, 1, -100, -2),
            ("B", 2012, 1, 0, 1, None, None),
        ],
    )


def test_delay_change_decomposes_into_retained_route_and_network_effects(answer):
    flights = [
        make_flight(2010, dest="KEPT", arr_delay=10.0),
        make_flight(2010, dest="CLOSED", arr_delay=30.0),
        *[make_flight(2011, dest="KEPT", arr_delay=14.0)] * 3,
        make_flight(2011, dest="OPENED", arr_delay=2.0),
        make_flight(2011, dest="UNKNOWN", arr_delay=None),
        make_flight(2013, dest="KEPT"),
    ]
    assert_same_rows(
        answer("carrier_delay_change_split", flights), [("QV", 2011, 11, -9, 3, -12)]
    )


def test_route_changes_compare_only_consecutive_years_with_data(answer):
    year_dest_pairs = [
        (2010, "OLD"),
        (2010, "OLD"),
        (2010, "KEPT"),
        (2011, "KEPT"),
        (2011, "NEW"),
        (2011, None),
        (2013, "LATE"),
    ]
    assert_same_rows(
        answer(
            "route_network_changes",
            [make_flight(year, dest=dest) for year, dest in year_dest_pairs],
        ),
        [
            (2011, "QV", "QAV", "OLD", "closed", 2),
            (2011, "QV", "QAV", "NEW", "opened", 1),
        ],
    )


def test_delay_percentiles_are_not_interpolated(answer):
    delays = [-5.0, 0.0, 0.0, 0.0, 0.0, 7.0, 7.0, 8.0, 20.0, 300.0, None]
    flights = [make_flight(arr_delay=delay) for delay in delays] + [
        make_flight(dest="ONE", arr_delay=-3.0),
        make_flight(dest=None),
    ]
    assert_same_rows(
        answer("route_delay_percentiles", flights),
        [
            ("QAV", "XLO", "QV", 10, 0, 20, 300, 300),
            ("QAV", "ONE", "QV", 1, -3, -3, -3, -3),
        ],
    )


def test_scorecard_groups_arrivals_by_destination_and_breaks_delay_cause_ties(answer):
    flights = [
        make_flight(arr_delay=15.0, nas_delay=7.0, weather_delay=7.0),
        make_flight(op_carrier="XT", taxi_out=20.0, taxi_in=None),
        make_flight(op_carrier=None, dest=None, cancelled=1.0, taxi_out=None),
        make_flight(cancelled=None, arr_delay=None, taxi_out=None, taxi_in=7.0),
        make_flight(2008, origin="EARLY"),
    ]
    assert_same_rows(
        answer("airport_scorecard", flights),
        [
            ("QAV", 4, 1, 2, 15, 25, "weather_delay", 0, None, None),
            ("XLO", 0, 0, 0, None, None, None, 3, 6, 50),
        ],
    )


def test_rolling_window_spans_28_calendar_days_across_year_boundary(answer):
    window_start = date(2012, 12, 20)
    window_end = date(2013, 1, 16)
    after_window = date(2013, 1, 17)
    flights = [
        make_flight(fl_date=window_start, arr_delay=15.0),
        make_flight(fl_date=window_end, arr_delay=None, cancelled=1.0),
        make_flight(fl_date=after_window, arr_delay=None, cancelled=None),
        make_flight(fl_date=None),
    ]
    assert_same_rows(
        answer("airport_rolling_punctuality", flights),
        [
            ("QAV", window_start, 1, 1, 100, 0),
            ("QAV", window_end, 1, 2, 100, 50),
            ("QAV", after_window, 1, 2, None, 50),
        ],
    )


def test_disruption_streak_spans_year_boundary_but_not_day_without_flights(answer):
    def make_daily_flights(fl_date: date, n_flown: int, code: str | None) -> list[dict]:
        return [
            make_flight(fl_date=fl_date, cancelled=1.0, cancellation_code=code),
            *[make_flight(fl_date=fl_date)] * n_flown,
        ]

    dec_31 = date(2012, 12, 31)
    jan_1 = date(2013, 1, 1)
    jan_3 = date(2013, 1, 3)
    jan_4 = date(2013, 1, 4)
    flights = (
        make_daily_flights(dec_31, 4, "B")
        + make_daily_flights(jan_1, 0, "b")
        + make_daily_flights(jan_3, 1, None)
        + make_daily_flights(jan_4, 5, "B")
    )
    assert_same_rows(
        answer("airport_disruption_spells", flights),
        [("QAV", dec_31, jan_1, 2, 6, 2, 1), ("QAV", jan_3, jan_3, 1, 2, 1, 0)],
    )


def test_margins_require_two_candidates_with_non_null_risk(answer):
    flights = [
        *[make_flight(op_carrier="A")] * 50,
        *[make_flight(op_carrier="B", arr_delay=delay) for delay in (0.0, 30.0)] * 25,
        *[make_flight(dest="TIE", op_carrier=code) for code in "BA"] * 50,
        *[
            make_flight(dest="ALONE"),
            make_flight(dest="ALONE", op_carrier="X", arr_delay=None),
        ]
        * 50,
    ]
    delay_z = 0.5 / math.sqrt(0.25 * 0.75 * 2 / 50)
    assert_same_rows(
        answer("recommendation_margins", flights),
        [
            ("QAV", "XLO", "A", "B", 0.5 + 0.5 * 15 / 30, delay_z),
            ("QAV", "TIE", "A", "B", 0, None),
        ],
    )


def test_backtest_selects_carrier_using_only_prior_years(answer):
    flights = [
        *[make_flight(2010, op_carrier=code, arr_delay=6.0) for code in "BA"] * 50,
        make_flight(2012, op_carrier="A", arr_delay=60.0),
        make_flight(2012, op_carrier="C"),
        make_flight(2013, op_carrier="C", arr_delay=None),
    ]
    assert_same_rows(
        answer("recommendation_backtest", flights),
        [
            ("QAV", "XLO", 2012, "A", 0.1, 2.0, 1.0),
            ("QAV", "XLO", 2013, "B", 0.1, None, None),
        ],
    )


def test_carrier_with_only_cancellations_ranks_first_when_cancellation_weight_is_zero(
    answer,
):
    flights = [
        make_flight(op_carrier="A", cancelled=1.0),
        make_flight(op_carrier="B"),
        make_flight(op_carrier="C", arr_delay=None),
    ]
    assert_same_rows(
        answer("recommendation_weight_sensitivity", flights * 50),
        [
            ("QAV", "XLO", "A", 21 * 21, 1 / 41),
            ("QAV", "XLO", "B", 21 * 40 * 21, 40 / 41),
        ],
    )


def test_one_stop_trips_use_single_carrier_and_exclude_routes_with_direct_flights(
    answer,
):
    legs = ["QAB", "QBD", "QAC", "QCD", "QBA", "XCE", "XBC"]
    flights = [
        make_flight(op_carrier=code, origin=origin, dest=dest, arr_delay=6.0)
        for code, origin, dest in legs
    ]
    assert_same_rows(
        answer("one_stop_recommendations", flights, min_flights=1),
        [("A", "D", 2, "B", "Q", 0.2), ("B", "E", 1, "C", "X", 0.2)],
    )


def test_best_departure_time_ignores_invalid_times_and_null_risk(answer):
    delays = {
        559.0: 30.0,
        600.0: 6.0,
        1200.0: 6.0,
        1800.0: None,
        1875.0: 0.0,
        None: 0.0,
    }
    flights = [
        make_flight(crs_dep_time=dep_time, arr_delay=delay)
        for dep_time, delay in delays.items()
    ]
    assert_same_rows(
        answer("best_departure_time_per_route", flights, min_flights=1),
        [("QAV", "XLO", 3, "afternoon", 1, 0.1, 1.4)],
    )


def test_unanswered_requests_report_first_matching_reason(answer, tmp_path):
    requests = [
        route_request(1, min_flights=10),
        route_request(2),
        route_request(3, origin=" qav"),
        route_request(4, year_from=2014),
        route_request(5, year_from=2014, year_to=2012),
        route_request(6, dest=" ", year_from=2020),
        route_request(7, dest=None),
    ]
    write_parquet(
        tmp_path / "route_requests.parquet", requests, schemas.ROUTE_REQUESTS_SCHEMA
    )
    assert_same_rows(
        answer("unanswered_route_requests", [make_flight()] * 10),
        [
            ("QAV", "XLO", "too_few_flights", 2),
            ("QAV", "XLO", "not_flown", 1),
            ("QAV", "XLO", "years_reversed", 1),
            ("QAV", "", "airport_missing", 1),
            ("QAV", None, "airport_missing", 1),
        ],
    )


def test_recommendation_tables_and_messages_respect_min_flights_and_weights(answer):
    flights = [
        make_flight(op_carrier="AA", arr_delay=30.0),
        make_flight(op_carrier="DL", cancelled=1.0),
    ]
    settings = {"min_flights": 1, "weights": RiskWeights(1, 0, 0)}
    assert_same_rows(
        answer("recommendation_messages", flights, **settings).select("op_carrier"),
        [("DL",)],
    )
    assert_same_rows(
        answer("recommendation_tables", flights, **settings).select(
            "carrier", "risk_score"
        ),
        [("AA - Amber Arrow", 1), ("DL - Dune Lark", 0)],
    )
