"""Tests for building the cleaned copy of the flight table. The malformed codes are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from skytally.operators.marts import CARRIER_DELAYS
from skytally.plans.cleaning import clean_table, save_clean_flights
from skytally.sources import schemas
from skytally.sources.flight_table import FlightTable
from skytally.sources.year_table import read_parquet_table
from tests.compare import assert_same_rows
from tests.rows import make_flight, create_df, get_parquet_mtimes, values

JUNE = date(2013, 6, 1)
FLIGHTS_WITH_MISSING_KEYS = [
    make_flight(origin="  ", op_carrier="qv"),
    *[make_flight(fl_date=None)] * 2,
    make_flight(op_carrier_fl_num=None),
]
FLIGHTS = [
    *FLIGHTS_WITH_MISSING_KEYS,
    *[make_flight(2013, crs_dep_time=2300.0)] * 2,
    make_flight(
        2014, fl_date=JUNE, op_carrier=" qv ", crs_dep_time=None, cancellation_code=" "
    ),
    make_flight(dest="xß", dep_time=None, arr_delay=99.0),
    make_flight(dest="XSS", dep_time=-1.0, arr_delay=None),
    make_flight(dest="\tx", cancellation_code="a"),
    make_flight(dest="\tX", cancellation_code="B"),
    make_flight(origin="one"),
]
EXPECTED_CLEAN_FLIGHTS = [
    make_flight(2014, fl_date=JUNE, crs_dep_time=None, n_source_rows=3),
    make_flight(dest="XSS", dep_time=-1.0, arr_delay=None, n_source_rows=2),
    make_flight(dest="\tX", cancellation_code="B", n_source_rows=2),
    make_flight(origin="ONE", n_source_rows=1),
]


def test_deduplicates_flights_without_modifying_source(spark, tmp_path):
    source_path, clean_path, quarantine_path = (
        str(tmp_path / name) for name in ("source", "clean", "aside")
    )
    FlightTable(spark, source_path).overwrite(create_df(spark, FLIGHTS))
    original_mtimes = get_parquet_mtimes(source_path)
    assert_same_rows(
        clean_table(spark, source_path, clean_path, quarantine_path),
        values(EXPECTED_CLEAN_FLIGHTS, schemas.CLEAN_FLIGHTS_SCHEMA),
    )
    assert_same_rows(
        read_parquet_table(spark, quarantine_path, schemas.FLIGHTS_SCHEMA),
        values(FLIGHTS_WITH_MISSING_KEYS),
    )
    assert get_parquet_mtimes(source_path) == original_mtimes
    mart = CARRIER_DELAYS.of(FlightTable(spark, clean_path).read_settled())
    assert_same_rows(
        mart.select("op_carrier", "year", "n_flights"),
        [("QV", 2013, 3), ("QV", 2014, 1)],
    )


def test_rerun_overwrites_both_outputs_and_leaves_clean_flights_unchanged(
    spark, tmp_path
):
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "aside")
    first_result = save_clean_flights(
        create_df(spark, reversed(FLIGHTS)), clean_path, quarantine_path
    )
    assert_same_rows(
        first_result, values(EXPECTED_CLEAN_FLIGHTS, schemas.CLEAN_FLIGHTS_SCHEMA)
    )
    assert_same_rows(
        save_clean_flights(
            create_df(spark, EXPECTED_CLEAN_FLIGHTS[1:]), clean_path, quarantine_path
        ).drop("n_source_rows"),
        values(EXPECTED_CLEAN_FLIGHTS[1:]),
    )
    assert (
        read_parquet_table(spark, quarantine_path, schemas.FLIGHTS_SCHEMA).count() == 0
    )


@pytest.mark.parametrize(
    "outputs",
    [("a/source/", "b"), ("b", "a"), ("a/source/clean", "b"), ("b", "b/aside")],
)
def test_rejects_output_paths_overlapping_source_or_each_other(
    spark, tmp_path, outputs
):
    with pytest.raises(ValueError, match="overlap"):
        clean_table(
            spark,
            f"file:{tmp_path}/a/source",
            *(f"{tmp_path}/{name}" for name in outputs),
        )
