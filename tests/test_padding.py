"""Test schedule padding against hand-computed values."""

from __future__ import annotations

from skytally.operators.padding import compute_schedule_padding
from tests.compare import assert_same_rows
from tests.rows import make_flight, create_df


def make_flight_with_durations(carrier, scheduled, actual, arr_delay, year=2013):
    return make_flight(
        year,
        op_carrier=carrier,
        crs_elapsed_time=scheduled,
        actual_elapsed_time=actual,
        arr_delay=arr_delay,
    )


def test_padding_uses_yearly_lower_median_across_carriers(spark):
    flights = [
        *[make_flight_with_durations("AA", 120.0, 110.0, -5.0)] * 2,
        make_flight_with_durations("DL", 90.0, 100.0, 20.0),
        make_flight_with_durations("DL", 100.0, 80.0, 14.0),
        make_flight_with_durations("DL", 60.0, 50.0, 4.0, year=2014),
        make_flight_with_durations("DL", 0.0, 500.0, 0.0),
        make_flight_with_durations("DL", 100.0, 500.0, None),
        make_flight_with_durations(None, 100.0, 500.0, 0.0),
        make_flight_with_durations("UA", 100.0, -1.0, 0.0),
    ]
    assert_same_rows(
        compute_schedule_padding(create_df(spark, flights)),
        [
            ("AA", 2013, 2, 20.0, 0.0, 100.0),
            ("DL", 2013, 2, -5.0, 50.0, 0.0),
            ("DL", 2014, 1, 10.0, 0.0, 0.0),
        ],
    )
