"""Test ingestion of raw CSV files into the flight table. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from skytally.operators.csv_quality import quality_report
from skytally.plans import ingest
from skytally.plans.end_to_end import run_busiest_routes_pipeline
from skytally.sources import raw_folder, schemas
from skytally.sources.csv_format import HEADER
from skytally.sources.flight_table import FlightTable, VerificationError
from skytally.sources.line_archive import StagedFiles
from skytally.sources.scratch import ScratchFolder
from skytally.streaming.ingest import append_flights
from tests.compare import assert_same_rows
from tests.odd_dataset import EDGE_CASE_LINES
from tests.rows import (
    make_archive_rows,
    make_csv_line,
    make_flight,
    create_df,
    get_parquet_mtimes,
    values,
    write_csv,
    write_parquet,
)


@pytest.fixture
def raw(tmp_path) -> Path:
    return tmp_path / "raw"


@pytest.fixture
def table(spark, tmp_path) -> FlightTable:
    return FlightTable(spark, str(tmp_path / "flights"))


@pytest.fixture
def lossy_storage(monkeypatch):
    """Simulate data loss by making flight tables report zero rows during verification."""
    monkeypatch.setattr(
        FlightTable, "row_counts", lambda self, years: dict.fromkeys(years, 0)
    )


def write_uncommitted_file(table: FlightTable, year: int) -> None:
    uncommitted_path = Path(table.year_folder(year), "leftover.parquet")
    write_parquet(
        uncommitted_path,
        [make_flight(year)],
        schemas.build_schema(schemas.REPORTED_COLUMNS),
    )


def test_invalid_values_become_null_without_dropping_rows(spark, raw, table):
    write_csv(
        raw / "2013.csv",
        make_csv_line(
            fl_date="2013-02-30",
            op_carrier_fl_num="99999999999",
            arr_delay="NaN",
            distance="Inf",
        ),
        "",
        "  ",
        make_csv_line(origin='"Q,V"', dest=" ü ", fl_date=date(1999, 1, 1))
        + "extra,fields",
        "2013-06-01,QV",
        header="any,header,at,all",
    )
    ingest.ingest_year(spark, 2013, str(raw), table.path)
    truncated_row = dict.fromkeys(schemas.FLIGHT_COLUMNS) | {
        "fl_date": date(2013, 6, 1),
        "op_carrier": "QV",
        "year": 2013,
    }
    expected = [
        make_flight(
            fl_date=None, op_carrier_fl_num=None, arr_delay=None, distance=None
        ),
        make_flight(origin="Q,V", dest=" ü ", fl_date=date(1999, 1, 1)),
        truncated_row,
    ]
    assert table.read().schema == schemas.FLIGHTS_SCHEMA
    assert_same_rows(table.read(), values(expected))


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_batch_stream_and_report_agree_on_empty_headers_tabs_and_java_literals(
    with_settings, raw, table, tmp_path, split_bytes
):
    spark = with_settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    java_literals_line = make_csv_line(
        dep_delay="12d", taxi_out="7F", distance="0x1p3", arr_delay="1e1"
    )
    write_csv(
        raw / "a/2013.csv", make_csv_line(), "\t\t", java_literals_line, header=""
    )
    write_csv(raw / "b/2013.csv", *[make_csv_line()] * 20, header=make_csv_line())
    tabs_only_row = dict.fromkeys(schemas.FLIGHT_COLUMNS) | {"year": 2013}
    expected = values(
        [
            *[make_flight()] * 21,
            tabs_only_row,
            make_flight(dep_delay=None, taxi_out=None, distance=None, arr_delay=10.0),
        ]
    )

    ingest.ingest_pending_years(spark, str(raw), table.path)
    assert_same_rows(table.read(), expected)
    sink_table = FlightTable(spark, str(tmp_path / "streamed"))
    stream_df = raw_folder.RawFolder(spark, str(raw)).stream_years()
    append_flights(
        stream_df, sink_table.path, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(sink_table.read(), expected)
    report_df = quality_report(
        raw_folder.read_lines(str(raw), ScratchFolder(spark, "test"))
    )
    assert_same_rows(report_df.select("n_rows", "n_bad_number"), [(3, 1), (20, 0)])


def test_invalid_utf8_bytes_do_not_drop_rows(spark, raw, table):
    raw.mkdir()
    (raw / "2013.csv").write_bytes(
        f"{HEADER}\r\n{make_csv_line(origin='MÜC')}\r\n{make_csv_line()}".encode(
            "latin-1"
        )
    )
    ingest.ingest_year(spark, 2013, str(raw), table.path)
    assert_same_rows(
        table.read(), values([make_flight(origin="M\ufffdC"), make_flight()])
    )


def test_reingesting_archive_stages_no_files(spark, table, monkeypatch):
    lines_df = create_df(
        spark,
        make_archive_rows("2013.csv", HEADER, make_csv_line()),
        schemas.CSV_LINES_SCHEMA,
    )
    staged_years = []
    monkeypatch.setattr(
        StagedFiles,
        "clear",
        lambda self, year: staged_years.append(list(self.bytes_per_year())),
    )
    assert ingest.ingest_archived_lines(lines_df, table.path) == ([], [2013])
    assert ingest.ingest_archived_lines(lines_df, table.path) == ([2013], [])
    assert staged_years == [[2013], []]


def test_ingest_year_overwrites_only_target_partition(spark, raw, table):
    table.overwrite(
        create_df(spark, [make_flight(2012), make_flight(2013, origin="OLD")])
    )
    unaffected_mtimes = get_parquet_mtimes(table.year_folder(2012))
    for name in [
        "a/2013.csv",
        "b/deep/2013.csv",
        "a/2013.csv.tmp",
        "a/12013.csv",
        "a/2012.csv",
    ]:
        write_csv(raw / name, make_csv_line(origin="NEW"))
    for _ in range(2):
        ingest.ingest_year(spark, 2013, str(raw), table.path)
        assert_same_rows(
            table.read(),
            values(
                [
                    make_flight(2012),
                    make_flight(origin="NEW"),
                    make_flight(origin="NEW"),
                ]
            ),
        )
    assert get_parquet_mtimes(table.year_folder(2012)) == unaffected_mtimes


def test_missing_file_raises_and_header_only_file_empties_partition(spark, raw, table):
    table.overwrite(create_df(spark, [make_flight(2012), make_flight(2013)]))
    write_csv(raw / "2013.csv")
    with pytest.raises(FileNotFoundError, match="2012.csv"):
        ingest.ingest_year(spark, 2012, str(raw), table.path)
    ingest.ingest_year(spark, 2013, str(raw), table.path)
    assert_same_rows(table.read(), values([make_flight(2012)]))
    assert table.finished_years() == {2012, 2013}


def test_restart_skips_completed_years_and_reloads_incomplete_year(spark, raw, table):
    table.overwrite(create_df(spark, [make_flight(2011, origin="KEPT")]))
    mtimes_before = get_parquet_mtimes(table.path)
    write_uncommitted_file(table, 2012)
    for year in (2011, 2012, 2013):
        write_csv(raw / f"{year}.csv", make_csv_line(year=year))

    assert ingest.ingest_pending_years(spark, str(raw), table.path) == (
        [2011],
        [2012, 2013],
    )
    assert_same_rows(
        table.read(),
        values(
            [make_flight(2011, origin="KEPT"), make_flight(2012), make_flight(2013)]
        ),
    )
    mtimes_after = get_parquet_mtimes(table.path)
    assert mtimes_before.items() <= mtimes_after.items()

    assert ingest.ingest_pending_years(spark, str(raw), table.path) == (
        [2011, 2012, 2013],
        [],
    )
    assert get_parquet_mtimes(table.path) == mtimes_after
    assert len(list(raw.iterdir())) == 3


def test_uncommitted_data_without_source_files_is_discarded_only_on_request(
    spark, raw, table
):
    write_uncommitted_file(table, 2012)
    write_csv(raw / "2013.csv", make_csv_line())
    with pytest.raises(RuntimeError, match=r"unfinished years \[2012\]"):
        ingest.ingest_pending_years(spark, str(raw), table.path)
    ingest.ingest_pending_years(spark, str(raw), table.path, discard_leftovers=True)
    assert_same_rows(table.read(), values([make_flight()]))


def test_raw_dir_without_year_files_produces_empty_table(spark, raw, table):
    write_csv(raw / "2013.csv.tmp", make_csv_line())
    assert ingest.ingest_pending_years(spark, str(raw), table.path) == ([], [])
    assert table.read().isEmpty()


def test_large_years_are_committed_separately(spark, raw, table):
    for year in (2011, 2012):
        write_csv(raw / f"{year}.csv", make_csv_line())
    progress = []
    ingest.ingest_pending_years(
        spark,
        str(raw),
        table.path,
        on_verified=lambda year: progress.append(table.stored_years()),
        bytes_per_commit=1,
    )
    assert progress == [{2011}, {2011, 2012}]


def test_task_retry_after_write_does_not_duplicate_or_lose_rows(spark, table):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    rows = [
        make_flight(year, op_carrier_fl_num=flight_num)
        for year in (2012, 2013)
        for flight_num in range(50)
    ]
    table.replace_years(
        create_df(spark, rows)
        .coalesce(2)
        .mapInArrow(fail_once, schemas.FLIGHTS_SCHEMA),
        [2012, 2013],
    )
    assert_same_rows(table.read(), values(rows))
    assert table.finished_years() == {2012, 2013}


def test_staged_files_are_deleted_after_verification(spark, table):
    staged = StagedFiles(
        create_df(
            spark,
            make_archive_rows("2013.csv", HEADER, make_csv_line()),
            schemas.CSV_LINES_SCHEMA,
        )
    )
    ingest.ingest_pending_years(spark, staged, table.path, on_verified=staged.clear)
    assert not list(Path(staged.path).rglob("part-*"))


def test_failed_verification_leaves_year_incomplete_and_retains_staged_files(
    spark, table, lossy_storage
):
    staged = StagedFiles(
        create_df(
            spark,
            make_archive_rows("2013.csv", HEADER, make_csv_line()),
            schemas.CSV_LINES_SCHEMA,
        )
    )
    with pytest.raises(VerificationError, match="2013"):
        ingest.ingest_pending_years(spark, staged, table.path, on_verified=staged.clear)
    assert not table.finished_years()
    assert list(Path(staged.path).rglob("part-*"))


def test_large_archived_file_is_staged_in_chunks_without_data_loss(spark):
    flights = [make_flight(op_carrier_fl_num=flight_num) for flight_num in range(20)]
    lines = make_archive_rows(
        "2013.csv", HEADER, "", "", "", "", *(make_csv_line(**row) for row in flights)
    )
    with StagedFiles(
        create_df(spark, lines, schemas.CSV_LINES_SCHEMA).coalesce(1), lines_per_piece=5
    ) as staged:
        assert staged.n_files() == 5
        assert_same_rows(staged.read_year(2013), values(flights))


def test_strict_ingest_is_idempotent_and_row_counts_reconcile(spark, table, tmp_path):
    lines_df = create_df(
        spark,
        make_archive_rows("2013.csv", HEADER, make_csv_line(), *EDGE_CASE_LINES),
        schemas.CSV_LINES_SCHEMA,
    )
    report = quality_report(lines_df).first()
    assert (report.n_blank, report.n_rows) == (2, len(EDGE_CASE_LINES) - 1)
    for _ in range(2):
        quarantine_df = ingest.ingest_with_quarantine(
            lines_df, table.path, str(tmp_path / "quarantine")
        )
        assert (table.read().count(), quarantine_df.count()) == (9, report.n_rows - 9)


def test_ingesting_corrected_file_clears_quarantine_for_its_year(
    spark, table, tmp_path
):
    def ingest_line(line: str) -> list:
        lines_df = create_df(
            spark, make_archive_rows("2013.csv", HEADER, line), schemas.CSV_LINES_SCHEMA
        )
        return (
            ingest.ingest_with_quarantine(lines_df, table.path, str(tmp_path / "bad"))
            .select("reason", "bad_column")
            .collect()
        )

    assert ingest_line(make_csv_line(taxi_out="n/a", distance="far")) == [
        ("bad_number", "taxi_out")
    ]
    assert ingest_line(make_csv_line()) == []
    assert_same_rows(table.read(), values([make_flight()]))


def test_line_numbers_are_preserved_across_input_splits(with_settings, raw):
    lines = [
        make_csv_line(op_carrier_fl_num=flight_num) if flight_num % 7 else ""
        for flight_num in range(200)
    ]
    file_names = ["a b/ü+%41/2013.csv", "2014.csv"]
    for name in file_names:
        write_csv(raw / name, *lines)
    with ScratchFolder(
        with_settings({"spark.sql.files.maxPartitionBytes": "2000"}), "test"
    ) as scratch:
        expected = [
            row
            for name in file_names
            for row in make_archive_rows(name, HEADER, *lines)
        ]
        assert_same_rows(
            raw_folder.read_lines(str(raw), scratch),
            values(expected, schemas.CSV_LINES_SCHEMA),
        )


def test_pipeline_skips_loaded_years_on_rerun(spark, raw, tmp_path):
    def run_pipeline() -> list:
        return (
            run_busiest_routes_pipeline(spark, str(raw), str(tmp_path / "work"))
            .select("route", "n_flights")
            .collect()
        )

    write_csv(raw / "2012.csv", make_csv_line())
    assert run_pipeline() == [("QAV -> XLO", 1)]
    mtimes_before = get_parquet_mtimes(tmp_path / "work/flights/year=2012")
    write_csv(raw / "2013.csv", make_csv_line(dest="BBB"), make_csv_line(dest="BBB"))
    assert run_pipeline() == [("QAV -> BBB", 2), ("QAV -> XLO", 1)]
    assert get_parquet_mtimes(tmp_path / "work/flights/year=2012") == mtimes_before


def test_pipeline_stops_at_first_failed_stage(spark, raw, tmp_path, lossy_storage):
    write_csv(raw / "2012.csv", make_csv_line())
    with pytest.raises(VerificationError):
        run_busiest_routes_pipeline(spark, str(raw), str(tmp_path / "work"))
    assert not (tmp_path / "work/results").exists()
