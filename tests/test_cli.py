"""Test the CLI commands in the order a user would run them. The malformed CSV line is synthetic."""

from __future__ import annotations

import pytest

from skytally.cli import main
from skytally.queries import models, routes
from skytally.queries.catalog import discover_queries
from skytally.sources import schemas
from skytally.sources.flight_table import VerificationError
from tests.rows import (
    CARRIER_NAMES,
    make_archive_rows,
    make_correction,
    make_csv_line,
    make_flight,
    create_df,
    route_request,
    write_csv,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the printed rows."""

    def run_command(command: str) -> list[list[str]]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        output_rows = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [
            [cell.strip() for cell in row.split("|")[1:-1]] for row in output_rows[1:]
        ]

    return run_command


def test_workflow_from_ingest_to_recommendations_with_corrections_and_reloads(
    run, tmp_path
):
    route = {"origin": "JFK", "dest": "LAX"}
    delayed_flight = make_flight(op_carrier="AA", arr_delay=30.0, **route)
    write_csv(
        tmp_path / "raw/2013.csv",
        make_csv_line(**delayed_flight),
        make_csv_line(op_carrier="DL", cancelled=1.0, **route),
    )
    write_csv(tmp_path / "raw/2014.csv", make_csv_line())
    run("ingest @raw @table --year 2013")
    run("ingest @raw @table")
    assert [row[:2] for row in run("sizes @table")] == [
        ["2013", "2"],
        ["2014", "1"],
        ["total", "3"],
    ]
    run("marts @table @results")
    assert len(run("export @results @export")) == 8

    def get_recommendations(
        options: str, carriers_option: str = "--carriers @names"
    ) -> list[str]:
        return [
            row[4]
            for row in run(
                f"view {options} route_ranking --min-route-flights 1 {carriers_option}"
            )
        ]

    write_parquet(tmp_path / "names/1.parquet", CARRIER_NAMES, schemas.CARRIERS_SCHEMA)
    assert get_recommendations("@export", carriers_option="") == [
        "AA - other carrier",
        "DL - other carrier",
    ]
    assert get_recommendations("@export") == ["AA - Amber Arrow", "DL - Dune Lark"]
    assert get_recommendations("--weights 1 0 0 @export")[0] == "DL - Dune Lark"
    assert get_recommendations("--years 2014 2018 @export") == []

    write_parquet(
        tmp_path / "fixes/1.parquet",
        [make_correction(1, withdrawn=True, **delayed_flight)],
        schemas.CORRECTIONS_SCHEMA,
    )
    assert run("check-corrections @fixes @table") == [
        ["AA", "2013", "1", "0", "-1", "0.0", "-30.0"]
    ]
    run("correct @fixes @table @rejected --refresh @results")
    assert get_recommendations("@results") == ["DL - Dune Lark"]

    write_parquet(
        tmp_path / "reloads/1.parquet",
        [make_flight(2015, revision=1)],
        schemas.RELOADS_SCHEMA,
    )
    assert [row[6] for row in run("compare-reload @reloads @table")] == ["added"]
    assert run("check-reload @reloads @table") == [
        ["2015", "1", "1", "2015-06-01", "2015-06-01", "1", "0", "0"]
    ]
    run("reload @reloads @table")
    assert {row[1] for row in run("audit @table @results")} == {"2015"}
    run("marts @table @results --only-years 2015")

    write_parquet(
        tmp_path / "requests/1.parquet",
        [route_request(1, min_flights=2)] * 2,
        schemas.ROUTE_REQUESTS_SCHEMA,
    )
    assert run("answer @requests @results") == [["1", "1", "QV", "0.0"]]


def test_run_all_then_publish_builds_dashboard_views(run, tmp_path):
    write_csv(tmp_path / "raw/2013.csv", make_csv_line())
    assert run("run-all @raw @work")[0][3] == "QAV -> XLO"
    assert ["cancellations", "cancellations_by_weekday", "7"] in run(
        "publish @work/export @views"
    )


def test_check_raw_reports_and_ingest_strict_quarantines_malformed_lines(
    spark, run, tmp_path
):
    write_csv(
        tmp_path / "raw/a/2013.csv", make_csv_line(), "", make_csv_line(fl_date="never")
    )
    assert run("check-raw @raw") == [
        ["a/2013.csv", "2013", "true", "1", "2", "0", "1", "0", "0"]
    ]
    assert run("ingest-strict @raw @table @quarantine") == [["2013", "bad_date", "1"]]
    assert spark.read.parquet(str(tmp_path / "quarantine")).first().line_no == 4


def test_adopt_accepts_external_table_with_uppercase_columns(spark, run, tmp_path):
    external_df = (
        create_df(spark, [make_flight(2012)])
        .drop("year")
        .toDF(*map(str.upper, schemas.REPORTED_COLUMNS))
    )
    external_df.write.parquet(str(tmp_path / "data/flights.parquet/year=2012"))
    write_csv(tmp_path / "raw/2013.csv", make_csv_line())
    with pytest.raises(VerificationError, match="2011"):
        run("adopt @data/flights.parquet 2011 2012")
    run("adopt @data/flights.parquet 2012")
    run("ingest @raw @data/flights.parquet")
    assert run("query @data busiest_routes")[0][3:5] == ["QAV -> XLO", "2"]


def test_ingest_archive_loads_archived_lines(spark, run, tmp_path):
    write_parquet(
        tmp_path / "lines/1.parquet",
        make_archive_rows("a/2015.csv", "header", make_csv_line()),
        schemas.CSV_LINES_SCHEMA,
    )
    run("ingest-archive @lines @table")
    assert spark.read.parquet(str(tmp_path / "table")).select(
        "origin", "year"
    ).collect() == [("QAV", 2015)]


def test_estimate_uses_stored_sketches_for_any_year_range(run, tmp_path):
    flights = [
        make_flight(year, taxi_out=year - 2000.0, op_carrier_fl_num=year)
        for year in (2011, 2012, 2013)
    ]
    write_parquet(tmp_path / "table/1.parquet", flights)
    run("summarize @table @summaries")
    write_parquet(tmp_path / "table/1.parquet", [make_flight(2013, taxi_out=99.0)])
    assert run("estimate @summaries taxi_out --years 2011 2011") == [
        ["QAV", "1", "11.0", "11.0", "11.0"]
    ]
    assert run("estimate @summaries services --years 2012 2013") == [["QAV", "2", "2"]]
    run("summarize @table @summaries --only-years 2013")
    assert run("estimate @summaries taxi_out") == [["QAV", "3", "12.0", "99.0", "99.0"]]


def test_train_predict_on_schedule_only_data_and_evaluate(run, tmp_path):
    flights = [
        make_flight(taxi_out=10.0),
        make_flight(taxi_out=20.0),
        make_flight(2017, taxi_out=99.0),
    ]
    write_parquet(tmp_path / "table/1.parquet", flights)
    schedule_columns = {
        name: schemas.FLIGHT_COLUMNS[name]
        for name in [*schemas.FLIGHT_KEY, "crs_dep_time"]
    }
    write_parquet(
        tmp_path / "timetable/1.parquet",
        [make_flight(2020)],
        schemas.build_schema(schedule_columns),
    )
    run("train @table @model taxi-out --until 2016")
    assert run("predict @timetable @model taxi-out")[0][-1] == "15.0"
    assert run("evaluate @table @model taxi-out") == [
        ["2013", "2", "15.0", "15.0", "5.0", "5.0"],
        ["2017", "1", "99.0", "15.0", "84.0", "0.0"],
    ]


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("stream-ingest @raw @table @checkpoint", "table"),
        ("stream-mart @flights @results @checkpoint routes", "results/routes"),
        ("stream-best-carriers @flights @table @checkpoint", "table"),
        (
            "stream-cancellations @flights @table @checkpoint --files-per-batch 1",
            "table",
        ),
        ("stream-corrections @corrections @table @checkpoint", "table"),
        ("stream-answers @requests {marts} @table @checkpoint", "table"),
    ],
)
def test_stream_command_processes_available_data_and_terminates(
    spark, run, tmp_path, odd_marts_dir, line, table
):
    write_csv(tmp_path / "raw/2013.csv", make_csv_line())
    write_parquet(tmp_path / "flights/1.parquet", [make_flight()] * 50)
    write_parquet(
        tmp_path / "corrections/1.parquet",
        [make_correction(1)],
        schemas.CORRECTIONS_SCHEMA,
    )
    write_parquet(
        tmp_path / "requests/1.parquet",
        [route_request(1)],
        schemas.ROUTE_REQUESTS_SCHEMA,
    )
    run(line.format(marts=odd_marts_dir))
    assert spark.read.parquet(str(tmp_path / table)).count() == 1


def test_query_prints_or_writes_results(spark, run, odd_dir, tmp_path):
    assert len(run(f"query {odd_dir} busiest_routes --rows 3")) == 3
    assert run(f"query {odd_dir} busiest_routes --out @out") == []
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_query_accepts_only_supported_parameters(run, odd_dir):
    trend = run(
        f"query {odd_dir} carrier_trend --set codes=QV,ZK --set years=2013,2015"
    )
    assert [row[:2] for row in trend] == [["QV", "2013"], ["ZK", "2013"]]
    with pytest.raises(ValueError, match=r"it takes \['codes', 'years'\]"):
        run(f"query {odd_dir} carrier_trend --set top_n=3")


def test_catalog_lists_queries_and_excludes_helpers():
    queries = discover_queries()
    assert (
        queries["busiest_routes"] is routes.busiest_routes
        and queries["predict_taxi_out"] is models.predict_taxi_out
    )
    assert not {"stored_marts", "stored_flights", "read_flights"} & queries.keys()


def test_correct_compact_and_clean_after_run_all(run, tmp_path):
    write_csv(tmp_path / "raw/a/2013.csv", *[make_csv_line()] * 49)
    write_csv(tmp_path / "raw/b/2013.csv", make_csv_line(op_carrier="qv"))
    write_parquet(
        tmp_path / "fixes/1.parquet",
        [make_correction(1, op_carrier_fl_num=2)],
        schemas.CORRECTIONS_SCHEMA,
    )
    run("run-all @raw @work")
    assert run("correct-all @fixes @work") == [
        ["QAV", "XLO", "NULL", "NULL", "QV", "0.0", "true"]
    ]
    assert [
        (row[1], row[6]) for row in run("compact @work/flights --target-mib 1")
    ] == [("51", "1")]
    run("clean @work/flights @clean @aside")
    assert run("sizes @clean")[-1][:2] == ["total", "2"]
