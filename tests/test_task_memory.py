"""Tests that per-task memory usage stays bounded as the flight table grows."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from skytally.plans.maintenance import merge_corrections, build_size_report
from skytally.session import SPLIT_BYTES_SETTING
from skytally.sources import files, schemas, sorting, year_table
from skytally.sources.flight_table import FlightTable
from skytally.sources.open_files import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    concurrent_output_writers,
)
from tests.rows import make_correction, make_flight, create_df, get_parquet_mtimes
from tests.stops import SimulatedCrash

N_FLIGHTS, ROWS_PER_SORT = 12_000, 1000
# Far more rows than fit in the buffers between a Python worker and its Spark task.
N_STREAMED_FLIGHTS = 300_000


def generate_flights(
    spark: SparkSession, n_flights: int = N_FLIGHTS, year: str = "2013"
) -> DataFrame:
    """Generate a single partition of flights with unique flight numbers, not sorted by date."""
    columns = {name: lit(value) for name, value in make_flight().items()}
    columns |= {
        "fl_date": expr("DATE'2013-01-01' + int(id % 360)"),
        "op_carrier_fl_num": col("id"),
    }
    columns |= {"year": expr(year)}
    typed_columns = (
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in schemas.FLIGHTS_SCHEMA
    )
    return spark.range(0, n_flights, numPartitions=1).select(*typed_columns)


@pytest.fixture
def sorted_per_task(spark, monkeypatch) -> list[int]:
    """Lower ``ROWS_PER_SORT`` for small test tables and record the input row count of each sort task."""
    df_class = type(spark.range(0))
    partition_sizes = []
    original_sort = df_class.sortWithinPartitions

    def sort_spy(df: DataFrame, *keys: str) -> DataFrame:
        partition_sizes.extend(
            n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_sort(df, *keys)

    monkeypatch.setattr(sorting, "ROWS_PER_SORT", ROWS_PER_SORT)
    monkeypatch.setattr(df_class, "sortWithinPartitions", sort_spy)
    return partition_sizes


@pytest.mark.parametrize("n_files", [1, 2])
def test_compaction_sorts_files_by_date_with_bounded_rows_per_task(
    spark, tmp_path, sorted_per_task, n_files
):
    table = FlightTable(spark, str(tmp_path))
    table.overwrite(generate_flights(spark).repartition(3))
    table.compact_year(2013, n_files)
    assert max(sorted_per_task) < 2 * ROWS_PER_SORT

    dates_per_file = sorted(
        pq.read_table(path)["fl_date"].to_pylist()
        for path in get_parquet_mtimes(table.year_folder(2013))
    )
    dates = [day for file_dates in dates_per_file for day in file_dates]
    assert (len(dates_per_file), len(dates)) == (
        n_files,
        N_FLIGHTS,
    ) and dates == sorted(dates)
    assert len(files.list_visible_names(spark, table.year_folder(2013))) == n_files


def generate_flights_with_buffering_check(
    spark: SparkSession, output_dir: Path
) -> DataFrame:
    """Generate flights in two alternating years; the task fails unless both years' files exist before input ends."""

    def check_output_files(batches):
        yield from batches
        assert {path.parent.name for path in output_dir.rglob("part-*")} == {
            "year=2012",
            "year=2013",
        }

    return generate_flights(spark, N_STREAMED_FLIGHTS, year="2012 + id % 2").mapInArrow(
        check_output_files, schemas.FLIGHTS_SCHEMA
    )


def test_overwrite_writes_rows_without_buffering_all_input(spark, tmp_path):
    table = FlightTable(spark, str(tmp_path))
    table.overwrite(generate_flights_with_buffering_check(spark, tmp_path))
    assert table.row_counts([2012, 2013]) == {
        2012: N_STREAMED_FLIGHTS // 2,
        2013: N_STREAMED_FLIGHTS // 2,
    }
    assert len(get_parquet_mtimes(tmp_path)) == 2


@pytest.mark.parametrize(
    ("own", "used"), [(None, MAX_OPEN_FILES), ("0", MAX_OPEN_FILES), ("5", 5)]
)
def test_overlapping_writes_keep_concurrent_writers_enabled_then_restore_config(
    with_settings, own, used
):
    session = with_settings({OPEN_FILES_SETTING: own} if own else {})
    with pytest.raises(SimulatedCrash), ExitStack() as slower_write:
        with concurrent_output_writers(session):
            slower_write.enter_context(concurrent_output_writers(session))
        assert session.conf.get(OPEN_FILES_SETTING) == str(used)
        raise SimulatedCrash
    assert session.conf.get(OPEN_FILES_SETTING, None) == own


def test_merge_bounds_rows_per_sort_task_with_few_shuffle_partitions(
    with_settings, tmp_path, sorted_per_task
):
    session = with_settings({"spark.sql.shuffle.partitions": "2"})
    table = FlightTable(session, str(tmp_path / "flights"))
    table.overwrite(generate_flights(session))
    corrections_df = create_df(
        session,
        [make_correction(1, fl_date=date(2013, 1, 2), arr_delay=9.0)],
        schemas.CORRECTIONS_SCHEMA,
    )
    assert merge_corrections(
        corrections_df, table.path, str(tmp_path / "rejected")
    ) == [2013]
    assert max(sorted_per_task) < 2 * ROWS_PER_SORT
    assert table.read().selectExpr("count(*)", "sum(arr_delay)").first() == (
        N_FLIGHTS,
        9.0,
    )


def test_overwrite_preserves_all_rows_when_partitions_exceed_open_file_limit(
    with_settings, tmp_path
):
    session = with_settings({OPEN_FILES_SETTING: "2"})
    FlightTable(session, str(tmp_path)).overwrite(
        generate_flights(session, 50, year="2010 + id % 5")
    )
    row_counts = dict(
        build_size_report(session, str(tmp_path))
        .select("year_label", "n_rows")
        .collect()
    )
    assert row_counts == {str(year): 10 for year in range(2010, 2015)} | {"total": 50}


def test_parquet_writer_limits_row_group_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(year_table, "ROW_GROUP_BYTES", 64 << 10)
    FlightTable(spark, str(tmp_path)).overwrite(generate_flights(spark))
    (metadata,) = map(pq.read_metadata, get_parquet_mtimes(tmp_path))
    assert metadata.num_rows == N_FLIGHTS and metadata.num_row_groups > 1


def test_replace_years_writes_rows_without_buffering_all_input(spark, tmp_path):
    table = FlightTable(spark, str(tmp_path))
    table.replace_years(
        generate_flights_with_buffering_check(spark, tmp_path), [2012, 2013]
    )
    assert (
        table.read_settled().count() == N_STREAMED_FLIGHTS
        and table.finished_years() == {2012, 2013}
    )


def test_merge_counts_inserted_rows_when_sizing_sort_partitions(
    with_settings, tmp_path, sorted_per_task
):
    session = with_settings({"spark.sql.shuffle.partitions": "2"})
    table = FlightTable(session, str(tmp_path / "flights"))
    correction_exprs = [
        "bigint(op_carrier_fl_num) AS correction_id",
        "TIMESTAMP'2019-03-01' AS issued_at",
        "false AS withdrawn",
    ]
    merge_corrections(
        generate_flights(session).selectExpr(*correction_exprs, "*"),
        table.path,
        str(tmp_path / "rejected"),
    )
    assert max(sorted_per_task) < 2 * ROWS_PER_SORT
    assert table.read().count() == N_FLIGHTS


def test_merge_bounds_shuffled_rows_per_task_with_large_input_splits(
    with_settings, tmp_path, monkeypatch
):
    session = with_settings({"spark.sql.files.minPartitionNum": "1"})
    df_class = type(session.range(0))
    shuffled_per_task = []
    original_repartition = df_class.repartitionByRange

    def repartition_spy(df: DataFrame, *args: int | str) -> DataFrame:
        shuffled_per_task.extend(
            n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(year_table, "ROW_GROUP_BYTES", 64 << 10)
    monkeypatch.setattr(df_class, "repartitionByRange", repartition_spy)
    table = FlightTable(session, str(tmp_path / "flights"))
    table.overwrite(generate_flights(session, 4 * N_FLIGHTS))
    corrections_df = create_df(
        session,
        [make_correction(1, fl_date=date(2013, 1, 2), arr_delay=9.0)],
        schemas.CORRECTIONS_SCHEMA,
    )
    merge_corrections(corrections_df, table.path, str(tmp_path / "rejected"))
    assert max(shuffled_per_task) < N_FLIGHTS
    assert table.read().selectExpr("count(*)", "sum(arr_delay)").first() == (
        4 * N_FLIGHTS,
        9.0,
    )


@pytest.mark.parametrize(
    ("own", "used"), [(None, 16 << 20), ("1g", 16 << 20), ("2MB", 2 << 20)]
)
def test_small_splits_never_increases_split_size_and_restores_config(
    with_settings, tmp_path, own, used
):
    session = with_settings({SPLIT_BYTES_SETTING: own} if own else {})
    with pytest.raises(SimulatedCrash), FlightTable(
        session, str(tmp_path)
    ).small_splits():
        with concurrent_output_writers(session):
            assert session.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
        assert session.conf.get(SPLIT_BYTES_SETTING) == str(used)
        raise SimulatedCrash
    assert (
        session.conf.get(SPLIT_BYTES_SETTING, None),
        session.conf.get(OPEN_FILES_SETTING, None),
    ) == (own, None)
