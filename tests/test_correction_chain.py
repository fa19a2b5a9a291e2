"""Test that corrections propagate through the flight table, marts and export."""

from __future__ import annotations

import pytest

from skytally.plans import end_to_end
from skytally.plans.export import export_marts
from skytally.plans.marts import audit_marts, compute_marts
from skytally.sources import schemas
from skytally.sources.flight_table import FlightTable
from tests.compare import assert_same_rows
from tests.rows import make_correction, make_flight, create_df, get_parquet_mtimes
from tests.stops import stopped_at

STORED_FLIGHTS = [
    make_flight(2011, origin="SAME"),
    make_flight(2012, origin="GONE"),
    make_flight(2013, op_carrier="AA"),
    make_flight(2013, op_carrier="DL", arr_delay=6.0),
]
CORRECTIONS = [
    make_correction(1, year=2012, origin="GONE", withdrawn=True),
    make_correction(2, year=2013, op_carrier="AA", arr_delay=30.0),
    make_correction(3, year=2014, origin="NEW", arr_delay=None),
]


@pytest.fixture
def work_dir(spark, tmp_path) -> str:
    table_dir, results_dir, export_dir = end_to_end.get_stage_dirs(str(tmp_path))
    FlightTable(spark, table_dir).overwrite(create_df(spark, STORED_FLIGHTS))
    compute_marts(spark, table_dir, results_dir)
    export_marts(spark, results_dir, export_dir)
    return str(tmp_path)


def test_pipeline_interrupted_after_each_stage_matches_full_rebuild(spark, work_dir):
    table_dir, results_dir, export_dir = end_to_end.get_stage_dirs(work_dir)
    unaffected_mtimes = get_parquet_mtimes(f"{results_dir}/routes/year=2011")
    corrections_df = create_df(spark, CORRECTIONS, schemas.CORRECTIONS_SCHEMA)
    for next_stage in ("compute_marts", "export_marts", "materialize"):
        with stopped_at(end_to_end, next_stage):
            end_to_end.corrections_to_recommendations(
                corrections_df, work_dir, min_flights=1
            )

    assert_same_rows(
        end_to_end.corrections_to_recommendations(
            corrections_df, work_dir, min_flights=1
        ),
        [
            ("SAME", "XLO", "QV", 0.0, "QV", 0.0, False),
            ("GONE", "XLO", "QV", 0.0, None, None, True),
            ("QAV", "XLO", "AA", 0.0, "DL", 0.1, True),
            ("NEW", "XLO", None, None, "QV", None, True),
        ],
    )
    for marts_dir in (results_dir, export_dir):
        assert (
            audit_marts(FlightTable(spark, table_dir).read_settled(), marts_dir)
            .filter("NOT is_current")
            .isEmpty()
        )
    assert get_parquet_mtimes(f"{results_dir}/routes/year=2011") == unaffected_mtimes
