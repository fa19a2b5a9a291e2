"""Test taxi queue length and missed connection risk on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from skytally.operators import ground_times
from tests.compare import assert_same_rows
from tests.rows import make_flight, create_df


def test_queue_spans_midnight_and_counts_only_taxiing_aircraft(spark):
    new_years_eve = date(2012, 12, 31)
    new_year = date(2013, 1, 1)
    flights = [
        *[make_flight(2012, fl_date=new_years_eve, crs_dep_time=2350.0, taxi_out=20.0)]
        * 2,
        make_flight(2012, fl_date=new_years_eve, crs_dep_time=2400.0, taxi_out=30.0),
        make_flight(fl_date=new_year, crs_dep_time=15.0, dep_delay=-5.0, taxi_out=12.0),
        make_flight(fl_date=new_year, crs_dep_time=5.0, origin="BBB"),
        *(
            make_flight(fl_date=new_year, crs_dep_time=5.0, taxi_out=taxi_out)
            for taxi_out in (None, 0.0, -3.0)
        ),
        make_flight(dep_delay=1e300),
    ]
    assert_same_rows(
        ground_times.taxi_out_by_queue_length(create_df(spark, flights)),
        [
            ("QAV", 0, 2, 20.0),
            ("QAV", 2, 1, 30.0),
            ("QAV", 1, 1, 12.0),
            ("BBB", 0, 1, 10.0),
        ],
    )


def test_connection_succeeds_at_minimum_transfer_time_or_when_outbound_is_also_delayed(
    spark,
):
    inbound = [make_flight(arr_delay=delay) for delay in (5.0, 40.0, None)]
    outbound = [
        make_flight(origin="XLO", dest="BBB", dep_delay=delay)
        for delay in (0.0, 0.0, 0.0, 35.0)
    ]
    assert_same_rows(
        ground_times.missed_connection_risk(
            create_df(spark, inbound + outbound), layovers=[30, 65, 30]
        ),
        [("XLO", "QV", 30, 2, 4, 3 / 8), ("XLO", "QV", 65, 2, 4, 0.0)],
    )
