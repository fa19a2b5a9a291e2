"""Tests for building, merging, refreshing, auditing and exporting the marts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from skytally.operators import marts
from skytally.plans.export import export_inventory, export_marts
from skytally.plans.marts import audit_marts, mart_inventory, save_mart, save_marts
from skytally.queries import marts as mart_queries
from skytally.settings import YearRange
from skytally.sources.dataset import read_flights
from skytally.sources.mart_store import read_mart
from tests.compare import assert_same_rows, connect
from tests.rows import make_flight, create_df, get_parquet_mtimes, values

parametrize_marts = pytest.mark.parametrize(
    "mart", marts.ALL_MARTS, ids=lambda mart: mart.name
)


@pytest.fixture(scope="module")
def export_dir(spark, odd_marts_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("export")
    export_marts(spark, odd_marts_dir, str(output_dir))
    return output_dir


@parametrize_marts
def test_stored_and_exported_marts_match_standalone_build(
    spark, odd_dir, odd_marts_dir, export_dir, mart
):
    standalone_df = mart.of(read_flights(spark, odd_dir))
    stored_df = read_mart(spark, odd_marts_dir, mart)
    exported = pq.read_table(export_dir / f"{mart.name}.parquet")
    assert (
        stored_df.dtypes == standalone_df.dtypes
        and exported.column_names == standalone_df.columns
    )
    expected = standalone_df.collect()
    assert_same_rows(stored_df, expected)
    assert_same_rows(values(exported.to_pylist(), mart.schema), expected)


def test_year_without_arrivals_has_null_counts_that_merge_to_zero(spark):
    mart = marts.CARRIER_DELAYS
    yearly_df = mart.of(
        create_df(
            spark,
            [
                make_flight(arr_delay=None, cancelled=None),
                make_flight(op_carrier=None, arr_delay=15.0),
            ],
        )
    )
    columns = [
        "op_carrier",
        "n_with_delay_data",
        "avg_arr_delay",
        "n_delayed",
        "n_cancelled",
    ]
    assert_same_rows(
        yearly_df.select(columns),
        [("QV", 0, None, None, None), (None, 1, 15.0, 1, 0.0)],
    )
    assert mart.merge_years(yearly_df, ["op_carrier"], None).select(
        columns
    ).collect() == [("QV", 0, None, 0, 0.0)]


def test_flight_weighted_mean_treats_all_null_year_as_zero(spark):
    rows = [
        make_flight(2008),
        make_flight(2009, taxi_out=30.0),
        make_flight(2009, taxi_out=None),
        make_flight(2018, taxi_out=None),
    ]
    mart = marts.AIRPORT_TAXI_OUT.with_exact_means()
    merged_df = mart.merge_years(
        mart.of(create_df(spark, rows)), ["origin"], YearRange(2009, 2018)
    )
    assert merged_df.select(
        "n_flights", "avg_taxi_out", "exact_taxi_out"
    ).collect() == [(3, 20.0, 30.0)]


def test_merge_years_returns_empty_for_reversed_range_and_rejects_unknown_key(spark):
    yearly_df = marts.ROUTES.of(create_df(spark, [make_flight()]))
    assert marts.ROUTES.merge_years(
        yearly_df, ["dest"], YearRange(2014, 2012)
    ).isEmpty()
    with pytest.raises(ValueError, match="op_carrier"):
        marts.ROUTES.merge_years(yearly_df, ["op_carrier"], None)


def test_audit_detects_stale_years_and_refresh_rewrites_only_those_partitions(
    spark, tmp_path
):
    marts_dir = str(tmp_path)
    cancelled_flight = make_flight(2012, cancelled=1.0)
    save_marts(
        create_df(
            spark,
            [
                cancelled_flight,
                make_flight(2013, dest="OLD", cancelled=1.0),
                make_flight(2013),
            ],
        ),
        marts_dir,
    )
    mtimes_before = [
        get_parquet_mtimes(tmp_path / mart.name / "year=2012")
        for mart in marts.ALL_MARTS
    ]
    updated_df = create_df(
        spark, [cancelled_flight, make_flight(2013, arr_delay=None), make_flight(2014)]
    )

    assert_same_rows(
        audit_marts(updated_df, marts_dir).filter("mart = 'routes'").drop("mart"),
        [(2012, 0, 0, 0, True), (2013, 0, 1, 1, False), (2014, 1, 0, 0, False)],
    )
    for _ in range(2):
        save_marts(updated_df, marts_dir, [2013, 2014])
    assert audit_marts(updated_df, marts_dir).filter("NOT is_current").collect() == []
    assert read_mart(spark, marts_dir, marts.CANCELLATION_CAUSES).collect() == [
        (2012, None, 1)
    ]
    assert [
        get_parquet_mtimes(tmp_path / mart.name / "year=2012")
        for mart in marts.ALL_MARTS
    ] == mtimes_before


def test_refresh_adds_first_partition_to_empty_mart(spark, tmp_path):
    save_marts(create_df(spark, [make_flight(2012)]), str(tmp_path))
    save_marts(
        create_df(spark, [make_flight(2013, cancelled=1.0)]), str(tmp_path), [2013]
    )
    assert read_mart(spark, str(tmp_path), marts.CANCELLATION_CAUSES).collect() == [
        (2013, None, 1)
    ]


def test_full_rebuild_and_export_overwrite_previous_output(spark, tmp_path):
    marts_dir = str(tmp_path / "results")
    output_dir = str(tmp_path / "export")
    for row in (make_flight(2012, cancelled=1.0), make_flight(2013)):
        save_marts(create_df(spark, [row]), marts_dir)
        export_marts(spark, marts_dir, output_dir)
    expected = [
        (mart.name, 2013, 1, 1)
        for mart in marts.ALL_MARTS
        if mart != marts.CANCELLATION_CAUSES
    ]
    assert_same_rows(mart_inventory(spark, output_dir), expected)
    visible_entries = {
        path.name: path.is_file() for path in (tmp_path / "export").glob("[!.]*")
    }
    assert visible_entries == {f"{mart.name}.parquet": True for mart in marts.ALL_MARTS}


def test_export_reports_missing_mart_and_preserves_previous_export(
    spark, export_dir, tmp_path
):
    save_mart(marts.CARRIER_DELAYS, create_df(spark, [make_flight()]), str(tmp_path))
    mtimes_before = get_parquet_mtimes(export_dir)
    with pytest.raises(FileNotFoundError, match="mart airport_taxi_out"):
        export_marts(spark, str(tmp_path), str(export_dir))
    assert get_parquet_mtimes(export_dir) == mtimes_before


def test_export_rejects_directory_with_unrelated_files(spark, odd_marts_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_marts(spark, odd_marts_dir, str(tmp_path))


def test_export_with_raw_header_names_is_readable(spark, odd_marts_dir, tmp_path):
    export_marts(spark, odd_marts_dir, str(tmp_path), header_names=True)
    mart = marts.ROUTE_CARRIER_STATS
    column_names = pq.read_schema(tmp_path / f"{mart.name}.parquet").names
    assert column_names[:5] == ["ORIGIN", "DEST", "OP_CARRIER", "year", "n_flights"]
    assert_same_rows(
        *(
            read_mart(spark, str(path), mart).filter("origin = 'QAV'")
            for path in (tmp_path, odd_marts_dir)
        )
    )


def test_export_inventory_matches_files(spark, export_dir):
    expected = [
        (path.name, pq.read_metadata(path).num_rows, path.stat().st_size)
        for path in get_parquet_mtimes(export_dir)
    ]
    assert_same_rows(export_inventory(spark, str(export_dir)), expected)


def test_export_includes_all_rows_of_multi_file_mart(with_settings, odd_dir):
    inventory_df = mart_queries.export_marts(
        with_settings({"spark.sql.files.maxRecordsPerFile": "100"}), odd_dir
    )
    sql = f"SELECT mart || '.parquet', sum(n_rows) FROM ({mart_queries.MART_INVENTORY_SQL}) GROUP BY ALL"
    assert_same_rows(
        inventory_df.select("file_name", "n_rows"), connect(odd_dir).sql(sql).fetchall()
    )
