"""Test table reloads, merges and size reports, including recovery from interrupted writes."""

from __future__ import annotations

import itertools
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from skytally.plans import maintenance
from skytally.plans.ingest import ingest_pending_years
from skytally.plans.marts import audit_marts, compute_marts
from skytally.queries.flight_table import partition_size_report
from skytally.sources import files, schemas
from skytally.sources.dataset import read_flights
from skytally.sources.flight_table import (
    SUPERSEDED_FOLDER,
    FlightTable,
    VerificationError,
)
from skytally.sources.year_table import YearTable
from tests.compare import assert_same_rows
from tests.rows import (
    make_correction,
    make_csv_line,
    make_flight,
    create_df,
    get_parquet_mtimes,
    values,
    write_csv,
)
from tests.stops import SimulatedCrash

STORED_FLIGHTS = [
    make_flight(2011, origin="KEPT"),
    make_flight(2012, origin="GONE"),
    make_flight(2013, origin="MOVED"),
    make_flight(2013, origin="MOVED", arr_delay=3.0),
    make_flight(2013, origin=None),
    make_flight(2013, origin=None),
]
MOVED = {"origin": "MOVED", "fl_date": date(2013, 6, 1)}
CORRECTIONS = [
    make_correction(9, hour=1, year=2012, origin="GONE"),
    make_correction(1, hour=2, year=2012, origin="GONE", withdrawn=True),
    make_correction(2, year=2013, arr_delay=1.0, **MOVED),
    *[make_correction(3, year=2014, arr_delay=None, **MOVED)] * 2,
    make_correction(4, year=2011, origin="NEW"),
    make_correction(5, origin=None),
]
CORRECTED_FLIGHTS = [
    STORED_FLIGHTS[0],
    *STORED_FLIGHTS[4:],
    make_flight(2014, arr_delay=None, **MOVED),
    make_flight(2011, origin="NEW"),
]


@pytest.fixture
def table(spark, tmp_path) -> FlightTable:
    flight_table = FlightTable(spark, str(tmp_path / "flights"))
    flight_table.overwrite(create_df(spark, STORED_FLIGHTS).coalesce(1))
    return flight_table


@pytest.fixture
def merge(spark, table, tmp_path):
    corrections_df = create_df(spark, CORRECTIONS, schemas.CORRECTIONS_SCHEMA)
    return lambda: maintenance.merge_corrections(
        corrections_df, table.path, str(tmp_path / "rejected")
    )


def test_reload_exceeding_max_days_lost_is_rejected_before_any_overwrite(spark, table):
    complete_revision = make_flight(2012, revision=1)
    partial_revision = make_flight(2012, revision=2, fl_date=date(2012, 1, 1))
    reloads_df = create_df(
        spark,
        [complete_revision, partial_revision, make_flight(2020, revision=1)],
        schemas.RELOADS_SCHEMA,
    )
    mtimes_before = get_parquet_mtimes(table.path)
    with pytest.raises(VerificationError, match="1 of 2012$"):
        maintenance.apply_reloads(reloads_df, table.path, max_days_lost=0)
    assert get_parquet_mtimes(table.path) == mtimes_before
    assert maintenance.apply_reloads(reloads_df, table.path, max_days_lost=1) == [
        2012,
        2020,
    ]


def test_reloads_overwrite_partitions_with_latest_revision(spark, table):
    reloads = [
        make_flight(2013, origin="DRAFT", revision=1),
        make_flight(2013, origin="FINAL", revision=2),
        make_flight(2019, revision=1),
    ]
    unaffected_mtimes = get_parquet_mtimes(table.year_folder(2012))
    for _ in range(2):
        assert maintenance.apply_reloads(
            create_df(spark, reloads, schemas.RELOADS_SCHEMA), table.path
        ) == [2013, 2019]
        assert_same_rows(table.read(), values([*STORED_FLIGHTS[:2], *reloads[1:]]))
    assert get_parquet_mtimes(table.year_folder(2012)) == unaffected_mtimes


def test_corrections_update_insert_and_delete_flights(spark, table, merge, tmp_path):
    assert merge() == [2011, 2012, 2013, 2014]
    assert_same_rows(table.read(), values(CORRECTED_FLIGHTS))
    assert (table.finished_years(), table.unfinished_years()) == (
        {2011, 2012, 2013},
        set(),
    )
    merge()
    assert_same_rows(table.read(), values(CORRECTED_FLIGHTS))
    assert spark.read.parquet(str(tmp_path / "rejected")).select(
        "correction_id"
    ).collect() == [(5,)]


def test_replayed_withdrawal_returns_affected_year_until_marts_are_refreshed(
    spark, table, tmp_path
):
    def merge_withdrawal() -> list[int]:
        withdrawal_df = create_df(spark, CORRECTIONS[1:2], schemas.CORRECTIONS_SCHEMA)
        return maintenance.merge_corrections(
            withdrawal_df, table.path, str(tmp_path / "rejected")
        )

    results_dir = str(tmp_path / "results")
    compute_marts(spark, table.path, results_dir)
    assert merge_withdrawal() == [2012]
    compute_marts(spark, table.path, results_dir, merge_withdrawal())
    assert (
        audit_marts(table.read_settled(), results_dir)
        .filter("NOT is_current")
        .isEmpty()
    )
    assert table.unrefreshed_years() == []


def test_partition_created_by_correction_is_ingested_when_source_file_arrives(
    spark, table, merge, tmp_path
):
    merge()
    write_csv(tmp_path / "raw/2013.csv", make_csv_line())
    assert (
        ingest_pending_years(
            spark, str(tmp_path / "raw"), table.path, discard_leftovers=True
        ).loaded
        == []
    )
    assert_same_rows(table.read(), values(CORRECTED_FLIGHTS))
    write_csv(tmp_path / "raw/2014.csv", make_csv_line(year=2014))
    assert ingest_pending_years(spark, str(tmp_path / "raw"), table.path).loaded == [
        2014
    ]
    merge()
    assert_same_rows(table.read(), values([*CORRECTED_FLIGHTS, make_flight(2014)]))


def test_compute_marts_rejects_unverified_partition(spark, table, tmp_path):
    table.empty_year(2016)
    create_df(spark, [make_flight(2015)]).write.mode("append").partitionBy(
        "year"
    ).parquet(table.path)
    with pytest.raises(VerificationError, match=r"\[2015\]"):
        compute_marts(spark, table.path, str(tmp_path / "results"))
    table.adopt_years([2015])
    assert table.read_settled().count() == len(STORED_FLIGHTS) + 1


def test_unmatched_corrections_are_inserted_into_new_table(spark, tmp_path):
    table = FlightTable(spark, str(tmp_path / "new"))
    for index, dest in enumerate(["BBB", "CCC"]):
        corrections_df = create_df(
            spark,
            [make_correction(index, dest=dest), make_correction(10 + index, dest=None)],
            schemas.CORRECTIONS_SCHEMA,
        )
        assert maintenance.merge_corrections(
            corrections_df, table.path, str(tmp_path / "rejected")
        ) == [2013]
    assert_same_rows(
        table.read(), values([make_flight(dest="BBB"), make_flight(dest="CCC")])
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected")).select("correction_id"),
        [(10,), (11,)],
    )


def test_merge_rewrites_only_affected_files_and_retains_superseded_files(table, merge):
    mtimes_before = get_parquet_mtimes(table.path)
    unaffected_mtimes = get_parquet_mtimes(table.year_folder(2011))
    merge()
    assert (
        unaffected_mtimes.items() <= get_parquet_mtimes(table.year_folder(2011)).items()
    )
    superseded_mtimes = get_parquet_mtimes(Path(table.path, SUPERSEDED_FOLDER))
    assert {path.parts[-2:] for path in superseded_mtimes} == {
        path.parts[-2:] for path in mtimes_before.keys() - unaffected_mtimes.keys()
    }


@pytest.mark.parametrize("moves_done", [0, 2, 4, 5])
def test_merge_interrupted_during_commit_completes_on_rerun(
    spark, table, merge, tmp_path, monkeypatch, moves_done
):
    original_move = files.move
    call_counter = itertools.count()

    def move_or_crash(*args):
        if next(call_counter) >= moves_done:
            raise SimulatedCrash
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", move_or_crash)
        merge()
    with pytest.raises(RuntimeError, match="was stopped"):
        compute_marts(spark, table.path, str(tmp_path / "results"))
    merge()
    assert_same_rows(table.read_settled(), values(CORRECTED_FLIGHTS))


def test_merge_interrupted_during_staging_leaves_table_unchanged(
    table, merge, monkeypatch
):
    def simulate_crash(*args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_lines", simulate_crash)
        merge()
    assert_same_rows(table.read_settled(), values(STORED_FLIGHTS))
    merge()
    assert_same_rows(table.read(), values(CORRECTED_FLIGHTS))


def test_recovers_partition_deleted_by_interrupted_rewrite(
    spark, tmp_path, monkeypatch
):
    table = YearTable(spark, str(tmp_path / "table"), schemas.FLIGHTS_SCHEMA)
    table.overwrite(create_df(spark, [make_flight(2012), make_flight(2013)]))

    def delete_partition_and_crash(self, staging_dir):
        self.empty_year(2013)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(YearTable, "_publish_years", delete_partition_and_crash)
        updated_df = table.read([2013]).withColumn("dest", lit("NEW"))
        YearTable(spark, table.path, table.schema).rewrite_years(updated_df, [2013])
    table.open_for_change()
    assert_same_rows(
        table.read(), values([make_flight(2012), make_flight(2013, dest="NEW")])
    )


def test_size_report_matches_current_files(spark, table, merge):
    merge()
    expected = []
    for year, n_rows in [(2011, 2), (2013, 2), (2014, 1)]:
        sizes = [
            path.stat().st_size for path in get_parquet_mtimes(table.year_folder(year))
        ]
        expected.append((str(year), n_rows, len(sizes), sum(sizes)))
    total = ("total", *(sum(row[column] for row in expected) for column in (1, 2, 3)))
    assert_same_rows(
        maintenance.build_size_report(spark, table.path), [*expected, total]
    )


def test_partition_size_report_counts_all_flights(spark, odd_dir):
    flights_df = read_flights(spark, odd_dir)
    expected = [
        *flights_df.groupBy(col("year").cast("string")).count().collect(),
        ("total", flights_df.count()),
    ]
    assert_same_rows(
        partition_size_report(spark, odd_dir).select("year_label", "n_rows"), expected
    )
