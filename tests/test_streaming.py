"""Tests for streaming jobs, covering restarts after each input file and micro-batch replay after a crash."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from skytally.operators import marts
from skytally.plans.ingest import ingest_year
from skytally.plans.marts import save_mart
from skytally.sources import schemas
from skytally.sources.flight_table import FlightTable
from skytally.sources.mart_store import read_mart
from skytally.sources.raw_folder import RawFolder
from skytally.sources.year_table import read_parquet_table
from skytally.streaming import corrections, feeds, flights, ingest, requests
from skytally.streaming.runner import create_aggregation_session
from tests.compare import assert_same_rows
from tests.rows import (
    make_correction,
    make_csv_line,
    make_flight,
    create_df,
    route_request,
    get_parquet_mtimes,
    write_csv,
    write_parquet,
)


class StreamHarness:
    """Runs a streaming job with its own source, output table and checkpoint directories."""

    def __init__(self, spark, base_dir: Path, schema, start_job):
        self.spark = spark
        self.feed = base_dir / "feed"
        self.schema = schema
        self.start_job = start_job
        self.table = str(base_dir / "table")
        self.checkpoint = str(base_dir / "checkpoint")
        self.n_files = 0

    def deliver(self, rows: list[dict], crash: bool = False) -> None:
        """Write an input file and process it. With ``crash``, fail between the write and the commit, then restart."""
        self.n_files += 1
        write_parquet(self.feed / f"{self.n_files}.parquet", rows, self.schema)
        if crash:
            self._crash_after_writing()
        self._catch_up()

    def _catch_up(self) -> None:
        stream_df = feeds.read_file_stream(self.spark, str(self.feed), self.schema)
        self.start_job(stream_df, self.table, self.checkpoint).awaitTermination()

    def _crash_after_writing(self) -> None:
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, write_batch):
            def write_then_crash(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise OSError("crashed on purpose")

            return original_foreach_batch(writer, write_then_crash)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self._catch_up()


@pytest.mark.parametrize(
    "mart",
    [marts.CARRIER_DELAYS, marts.DISTANCE_CARRIERS, *marts.CALENDAR_MARTS],
    ids=lambda mart: mart.name,
)
def test_streaming_mart_matches_batch_and_rewrites_only_changed_partitions(
    spark, tmp_path, mart
):
    def start_job(stream_df, *paths):
        return flights.maintain_mart(stream_df, mart, *paths)

    stream = StreamHarness(spark, tmp_path, schemas.FLIGHTS_SCHEMA, start_job)
    first_batch = [
        make_flight(2012, cancelled=1.0),
        make_flight(op_carrier=None, cancelled=1.0),
        make_flight(cancelled=1.0, cancellation_code="A"),
    ]
    second_batch = [
        make_flight(op_carrier=None, cancelled=1.0, arr_delay=40.0),
        make_flight(2014, arr_delay=None),
    ]
    stream.deliver(first_batch)
    mtimes_2012 = get_parquet_mtimes(f"{stream.table}/{mart.name}/year=2012")
    stream.deliver(second_batch, crash=True)
    assert_same_rows(
        read_mart(spark, stream.table, mart),
        mart.of(create_df(spark, first_batch + second_batch)),
    )
    assert get_parquet_mtimes(f"{stream.table}/{mart.name}/year=2012") == mtimes_2012


def test_best_carrier_can_change_to_carrier_without_new_flights(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, schemas.FLIGHTS_SCHEMA, flights.maintain_best_carriers
    )
    stream.deliver(
        [make_flight(), make_flight(2008, op_carrier="XT", arr_delay=6.0)] * 50
        + [make_flight(dest="BBB")] * 49
    )
    assert read_parquet_table(
        spark, stream.table, flights.BEST_CARRIERS_SCHEMA
    ).collect() == [("QAV", "XLO", "QV", 50, 0.0)]
    stream.deliver(
        [make_flight(arr_delay=900.0), make_flight(2019, dest="BBB")], crash=True
    )
    expected = [("QAV", "XLO", "XT", 50, 0.1), ("QAV", "BBB", "QV", 50, 0.0)]
    assert_same_rows(
        read_parquet_table(spark, stream.table, flights.BEST_CARRIERS_SCHEMA), expected
    )


def test_weekly_cancellations_include_late_rows_and_drop_duplicates(spark, tmp_path):
    monday = date(2012, 12, 31)
    sunday = date(2013, 1, 6)
    stream = StreamHarness(
        spark, tmp_path, schemas.FLIGHTS_SCHEMA, flights.maintain_weekly_cancellations
    )
    other_weeks = [date(2012, 1, 2), date(2018, 1, 1)]
    stream.deliver(
        [make_flight(fl_date=sunday, wheels_on=5.0)] * 3
        + [make_flight(fl_date=day) for day in other_weeks]
    )
    stream.deliver([make_flight(origin=None), make_flight(fl_date=None)])
    duplicate = make_flight(2014, fl_date=sunday, wheels_on=5.0)
    near_duplicate = make_flight(fl_date=sunday, wheels_off=5.0)
    late_rows = [
        make_flight(fl_date=monday, cancelled=cancelled) for cancelled in (1.0, None)
    ]
    stream.deliver([duplicate, near_duplicate, *late_rows], crash=True)
    assert_same_rows(
        read_parquet_table(spark, stream.table, flights.WEEKLY_CANCELLATIONS_SCHEMA),
        [
            ("QAV", monday, 4, 1, 25.0, 2012),
            *(("QAV", day, 1, 0, 0.0, day.year) for day in other_weeks),
        ],
    )


def test_stale_correction_does_not_restore_withdrawn_flight(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        schemas.CORRECTIONS_SCHEMA,
        corrections.maintain_latest_corrections,
    )
    stream.deliver(
        [
            make_correction(1, hour=5, withdrawn=True),
            make_correction(2, dest="BBB"),
            make_correction(3, dest="CCC"),
        ]
    )
    same_flight_next_year = make_correction(
        4, dest="BBB", year=2014, fl_date=date(2013, 6, 1)
    )
    stream.deliver(
        [
            make_correction(9, hour=4),
            same_flight_next_year,
            make_correction(5, dest=None),
        ],
        crash=True,
    )
    stored_df = corrections.read_corrections(spark, stream.table)
    assert_same_rows(
        stored_df.select("dest", "correction_id", "withdrawn", "year"),
        [("XLO", 1, True, 2013), ("BBB", 4, False, 2014), ("CCC", 3, False, 2013)],
    )


def test_correction_rewrites_only_affected_month_partition(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        schemas.CORRECTIONS_SCHEMA,
        corrections.maintain_latest_corrections,
    )
    stream.deliver([make_correction(1), make_correction(2, fl_date=date(2013, 7, 1))])
    july_mtimes = get_parquet_mtimes(f"{stream.table}/year=2013/month=7")
    stream.deliver([make_correction(3, hour=1)])
    assert get_parquet_mtimes(f"{stream.table}/year=2013/month=7") == july_mtimes
    assert_same_rows(
        corrections.read_corrections(spark, stream.table).select("correction_id"),
        [(2,), (3,)],
    )


def test_state_partition_count_is_set_in_isolated_session(with_settings, tmp_path):
    spark = with_settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    session = create_aggregation_session(spark, state_partitions=3)
    stream = StreamHarness(
        session, tmp_path, schemas.FLIGHTS_SCHEMA, flights.maintain_best_carriers
    )
    stream.deliver([make_flight()])
    assert sorted(
        store.name for store in Path(stream.checkpoint).glob("state/0/[0-9]*")
    ) == ["0", "1", "2"]
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"


def test_request_is_answered_once_using_marts_at_processing_time(spark, tmp_path):
    results_dir = str(tmp_path / "results")

    def start_job(stream_df, *paths):
        return requests.answer_request_stream(stream_df, results_dir, *paths)

    stream = StreamHarness(spark, tmp_path, schemas.ROUTE_REQUESTS_SCHEMA, start_job)
    save_mart(
        marts.ROUTE_CARRIER_STATS, create_df(spark, [make_flight()] * 50), results_dir
    )
    stream.deliver(
        [route_request(1), route_request(1), route_request(2, hour=9000, dest=None)]
    )
    save_mart(
        marts.ROUTE_CARRIER_STATS,
        create_df(spark, [make_flight(op_carrier="XT")] * 50),
        results_dir,
    )
    stream.deliver([route_request(1), route_request(3, origin=" qav")], crash=True)
    expected = [(1, 1, "QV", 0.0), (2, 0, None, None), (3, 1, "XT", 0.0)]
    assert_same_rows(
        read_parquet_table(spark, stream.table, requests.ANSWERS_SCHEMA), expected
    )


def test_ingest_appends_each_file_once_and_table_is_read_only_for_batch_jobs(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    table_dir = str(tmp_path / "table")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def ingest_and_collect() -> list:
        ingest.append_flights(
            RawFolder(spark, str(raw_dir)).stream_years(), table_dir, checkpoint_dir
        ).awaitTermination()
        return sorted(
            read_parquet_table(spark, table_dir, ingest.APPENDED_FLIGHTS_SCHEMA)
            .select("file_path", "year")
            .collect()
        )

    write_csv(raw_dir / "a/2012.csv", make_csv_line())
    write_csv(raw_dir / "a/2012.csv.tmp", make_csv_line())
    assert ingest_and_collect() == [("a/2012.csv", 2012)]
    write_csv(raw_dir / "b +ü/2012.csv", make_csv_line())
    assert (
        ingest_and_collect()
        == ingest_and_collect()
        == [("a/2012.csv", 2012), ("b +ü/2012.csv", 2012)]
    )
    assert FlightTable(spark, table_dir).unfinished_years() == set()
    assert (
        marts.ROUTES.of(FlightTable(spark, table_dir).read_settled()).first().n_flights
        == 2
    )
    with pytest.raises(RuntimeError, match="written by a stream"):
        ingest_year(spark, 2012, str(raw_dir), table_dir)


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    table_dir = str(tmp_path / "table")
    write_parquet(
        feed_dir / "1.parquet", [make_correction(1)], schemas.CORRECTIONS_SCHEMA
    )
    write_parquet(
        tmp_path / "2.parquet", [make_correction(2)], schemas.CORRECTIONS_SCHEMA
    )
    stream_df = feeds.read_file_stream(spark, str(feed_dir), schemas.CORRECTIONS_SCHEMA)
    query = corrections.maintain_latest_corrections(
        stream_df, table_dir, str(tmp_path / "checkpoint"), every="1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "2.parquet").rename(feed_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(table_dir).select("correction_id").collect() == [(2,)]


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_table_emits_all_rows_across_multiple_batches(spark, tmp_path, n_files):
    for file_index in range(n_files):
        write_parquet(
            tmp_path / "table" / f"{file_index}.parquet",
            [make_flight()] * (12 // n_files),
        )
    batch_sizes = []
    writer = feeds.replay_table(
        spark, str(tmp_path / "table"), schemas.FLIGHTS_SCHEMA
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: batch_sizes.append(batch_df.count())
    ).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).start().awaitTermination()
    assert batch_sizes == [4, 4, 4]
