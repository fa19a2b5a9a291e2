"""Test wait times after a cancellation against hand-computed values."""

from __future__ import annotations

from datetime import date

from skytally.operators.rebooking import compute_cancellation_waits
from tests.compare import assert_same_rows
from tests.rows import make_flight, create_df


def compute_rebooking_waits(spark, flights):
    waits_df = compute_cancellation_waits(create_df(spark, flights))
    return waits_df.select("origin", "wait_minutes", "next_carrier", "own_wait_minutes")


def test_finds_next_departure_at_same_time_across_midnight_and_across_years(spark):
    flights = [
        *[make_flight(origin="TIE", cancelled=1.0)] * 2,
        make_flight(origin="TIE", op_carrier="DL", cancelled=None),
        make_flight(origin="TIE", op_carrier="AA", crs_dep_time=830.0, dep_delay=30.0),
        make_flight(origin="TIE", dep_delay=-1.0),
        make_flight(origin="TIE", dep_delay=0.5),
        make_flight(origin="NIGHT", cancelled=1.0, crs_dep_time=2400.0),
        make_flight(
            origin="NIGHT", op_carrier="DL", crs_dep_time=2350.0, dep_delay=15.0
        ),
        make_flight(
            origin="NIGHT", fl_date=date(2013, 6, 2), crs_dep_time=5.0, dep_delay=-6.0
        ),
        make_flight(origin="RARE", cancelled=1.0, op_carrier_fl_num=None),
        make_flight(origin="RARE", op_carrier="AA", crs_dep_time=800.0),
        make_flight(origin="RARE", op_carrier="UA", fl_date=date(2013, 6, 3)),
        make_flight(origin="RARE", op_carrier="DL", fl_date=date(2013, 6, 3)),
        make_flight(2014, origin="RARE"),
    ]
    assert_same_rows(
        compute_rebooking_waits(spark, flights),
        [
            *[("TIE", 0.0, "AA", 0.5)] * 2,
            ("NIGHT", 5.0, "DL", None),
            ("RARE", 2880.0, "DL", 365 * 1440.0),
        ],
    )


def test_considers_only_valid_times_and_departed_flights_on_same_route(spark):
    flights = [
        make_flight(cancelled=1.0),
        *(
            make_flight(cancelled=1.0, crs_dep_time=time)
            for time in (None, 960.0, 900.5, 2401.0)
        ),
        make_flight(cancelled=1.0, op_carrier=None),
        make_flight(dep_delay=None),
        make_flight(crs_dep_time=975.0),
        make_flight(origin="XLO", dest="QAV"),
        make_flight(origin="qav", dep_delay=1e300),
    ]
    assert_same_rows(
        compute_rebooking_waits(spark, flights), [("QAV", None, None, None)]
    )
