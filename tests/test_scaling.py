"""Test query plan properties that only matter at scale and could regress without changing any results."""

from __future__ import annotations

import itertools
import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from skytally.operators import marts, requests, revisions
from skytally.operators.bloom import bloom_filter_predicate
from skytally.operators.rebooking import compute_cancellation_waits
from skytally.operators.routes import busiest_routes
from skytally.operators.skew import salted_join, with_running_total
from skytally.plans.maintenance import merge_corrections
from skytally.queries.catalog import discover_queries
from skytally.session import get_shuffle_partitions
from skytally.sources import schemas
from skytally.sources.flight_table import FlightTable
from skytally.sources.mart_store import read_mart
from skytally.sources.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    get_shared_folder,
)
from tests.rows import make_correction, make_flight, create_df, route_request


@pytest.fixture
def large_scale(with_settings):
    """Return a session with auto broadcast joins and partition coalescing disabled to mimic large-table plans."""
    return with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_executed_plan(df: DataFrame) -> list[str]:
    """Execute ``df`` and return the lines of its physical plan, excluding AQE's initial plan sections."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    lines, skip_depth = [], None
    for line in explain_output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth < skip_depth:
            skip_depth = None
        if skip_depth is None and "== Initial Plan ==" in line:
            skip_depth = depth - 3
        if skip_depth is None:
            lines.append(line)
    return lines


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        n_rows
        for _, n_rows in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "n_columns"),
    [
        ("airport_cause_shares", 7),
        ("airport_causes_by_year", 7),
        ("airport_scorecard", 13),
        ("answer_route_requests", 6),
        ("best_carrier_per_route", 6),
        ("best_departure_time_per_route", 6),
        ("busiest_routes", 6),
        ("cancellation_cause_shares", 3),
        ("cancellations_by_weekday", 3),
        ("carrier_delay_change_split", 5),
        ("carrier_ranking", 5),
        ("carrier_ranking_all_year_ranges", 3),
        ("carrier_route_adjusted_delay", 5),
        ("dominant_routes", 3),
        ("haul_mix", 4),
        ("longest_taxi_out", 4),
        ("punctuality_subtotals", 5),
        ("recommendation_backtest", 6),
        ("reload_coverage", 2),
        ("repeated_flights", 28),
        ("route_network_changes", 4),
        ("route_options", 2),
    ],
)
def test_flights_are_scanned_once_with_column_pruning_and_aggregated_before_shuffle(
    large_scale, odd_dir, name, n_columns
):
    plan = get_executed_plan(discover_queries()[name](large_scale, odd_dir))
    (scan_index,) = [
        i
        for i, line in enumerate(plan)
        if "FileScan" in line and "/flights.parquet" in line
    ]
    assert plan[scan_index].partition("ReadSchema: ")[2].count(":") == n_columns
    next_operator = next(
        line
        for line in reversed(plan[:scan_index])
        if not re.search("ColumnarToRow|Filter|Project", line)
    )
    assert "HashAggregate" in next_operator
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", "".join(plan))


def test_mart_view_prunes_year_partitions_and_pushes_down_origin_filter(
    large_scale, odd_marts_dir
):
    view_df = busiest_routes(
        read_mart(large_scale, odd_marts_dir, marts.ROUTES), origin_text="qav"
    )
    (scan,) = [line for line in get_executed_plan(view_df) if "FileScan" in line]
    assert re.search(r"PartitionFilters: \[[^]]*>= 2009[^]]*<= 2018", scan)
    assert "EqualTo(origin,QAV)" in scan


@pytest.mark.parametrize("name", ["airport_cause_shares", "airport_causes_by_year"])
def test_airport_and_year_filters_are_pushed_down_to_flights_scan(
    large_scale, odd_dir, name
):
    (scan,) = [
        line
        for line in get_executed_plan(discover_queries()[name](large_scale, odd_dir))
        if "FileScan" in line
    ]
    for predicate in (
        "EqualTo(origin,QAV)",
        "GreaterThanOrEqual(year,2009)",
        "LessThanOrEqual(year,2018)",
    ):
        assert predicate in scan


def test_scoring_flights_avoids_shuffle(large_scale, odd_dir):
    plan = "".join(
        get_executed_plan(discover_queries()["predict_taxi_out"](large_scale, odd_dir))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_join_distributes_hot_key_and_preserves_rows(large_scale):
    skewed_df = large_scale.range(9000).selectExpr(
        "id", "CASE WHEN id < 8000 THEN 0 WHEN id < 8990 THEN id END AS code"
    )
    lookup_df = large_scale.range(0, 8500).selectExpr("id AS code", "-id AS found")
    joined_df = salted_join(skewed_df, lookup_df, ["code"], spread_by="id", how="left")
    assert (
        joined_df.orderBy("id").collect()
        == skewed_df.join(lookup_df, "code", "left").orderBy("id").collect()
    )
    assert largest_task_share(joined_df) < 0.5


def test_requests_are_read_once_and_only_hot_keys_are_salted(large_scale, monkeypatch):
    monkeypatch.setattr(requests, "REQUESTS_PER_SALT", 100)
    n_rows_read = large_scale.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    request_rows = [*map(route_request, range(3000)), route_request(-1, dest="RARE")]
    requests_df = create_df(
        large_scale, request_rows, schemas.ROUTE_REQUESTS_SCHEMA
    ).mapInArrow(count_rows, schemas.ROUTE_REQUESTS_SCHEMA)
    stats_df = marts.ROUTE_CARRIER_STATS.of(
        create_df(
            large_scale, [make_flight(), make_flight(dest="RARE", op_carrier="XT")] * 50
        )
    )
    answers_df = requests.answer_requests(requests_df, stats_df)
    assert dict(answers_df.groupBy("op_carrier").count().collect()) == {
        "QV": 3000,
        "XT": 1,
    }
    assert n_rows_read.value == len(request_rows)
    assert largest_task_share(answers_df) < 0.5


def test_running_total_distributes_skewed_group_across_partitions(large_scale):
    skewed_df = large_scale.range(9000).selectExpr(
        "IF(id < 10, 'rare', 'hot') AS code", "-id AS position", "2L AS n"
    )
    totals_df = with_running_total(skewed_df, ["code"], "position", "n")
    expected = [
        (-i, 2 * (10 - i), 20) if i < 10 else (-i, 2 * (9000 - i), 17_980)
        for i in range(9000)
    ]
    assert sorted(
        totals_df.select("position", "running_total", "group_total").collect()
    ) == sorted(expected)
    assert largest_task_share(totals_df.select("running_total")) < 0.5


def test_merge_distributes_hot_key_duplicates_across_partitions(large_scale, tmp_path):
    table = FlightTable(large_scale, str(tmp_path))
    replicate_expr = "explode(sequence(1, IF(dest = 'HOT', 200000, 30000)))"
    table.overwrite(
        create_df(
            large_scale, [make_flight(dest="HOT"), make_flight(dest="FIXED")]
        ).selectExpr("*", replicate_expr)
    )
    corrections_df = create_df(
        large_scale, [make_correction(1, dest="FIXED")], schemas.CORRECTIONS_SCHEMA
    )
    superseded_df = revisions.find_superseded_flights(
        table.read_located(), corrections_df
    )
    merged_df = revisions.apply_corrections(
        table.read_located(), superseded_df, corrections_df
    )
    assert dict(merged_df.groupBy("dest").count().collect()) == {
        "HOT": 200_000,
        "FIXED": 1,
    }
    assert largest_task_share(merged_df) < 0.5


def test_merge_pushes_down_date_filter_and_still_locates_rows_in_full_file(
    large_scale, tmp_path
):
    table = FlightTable(large_scale, str(tmp_path))
    duplicates_df = create_df(large_scale, [make_flight()]).selectExpr(
        "*", "explode(sequence(0, 299999)) AS number"
    )
    table.overwrite(
        duplicates_df.withColumn("fl_date", expr("fl_date + int(number div 25000)"))
    )
    corrections_df = create_df(
        large_scale,
        [make_correction(1, fl_date=date(2013, 6, 9))],
        schemas.CORRECTIONS_SCHEMA,
    )
    superseded_df = revisions.find_superseded_flights(
        table.read_located(), corrections_df
    )
    (scan,) = [line for line in get_executed_plan(superseded_df) if "FileScan" in line]
    assert (
        "GreaterThanOrEqual(fl_date,2013-06-09), LessThanOrEqual(fl_date,2013-06-09)"
        in scan
    )
    assert (
        revisions.apply_corrections(
            table.read_located(), superseded_df, corrections_df
        ).count()
        == 275_001
    )


def test_merge_writes_about_one_file_per_task_clustered_by_date(large_scale, tmp_path):
    table = FlightTable(large_scale, str(tmp_path / "flights"))
    days = [
        date(year, month, day)
        for year in range(2008, 2019)
        for month in range(1, 13)
        for day in (1, 9, 17)
    ]
    table.overwrite(
        create_df(
            large_scale, [make_flight(day.year, fl_date=day) for day in days]
        ).coalesce(1)
    )
    corrections = [
        make_correction(i, year=day.year, fl_date=day, arr_delay=9.0)
        for i, day in enumerate(days[::5])
    ]
    merge_corrections(
        create_df(large_scale, corrections, schemas.CORRECTIONS_SCHEMA),
        table.path,
        str(tmp_path / "rejected"),
    )

    file_stats_df = (
        table.read_located()
        .groupBy("year", "file_name")
        .agg(F.min("fl_date"), F.max("fl_date"))
    )
    date_ranges = sorted(row[2:] for row in file_stats_df.collect())
    assert table.read().count() == len(days) and len(
        date_ranges
    ) < 11 + get_shuffle_partitions(large_scale)
    assert all(
        earlier[1] <= later[0] for earlier, later in itertools.pairwise(date_ranges)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        bloom_filter_predicate(spark.range(0, 100_000, 10), ["id"])
    )
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 12_000


def test_scratch_folder_is_created_in_shared_folder_and_cleanup_preserves_siblings(
    spark,
):
    sibling = ScratchFolder(spark, "test")
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.path.startswith(get_shared_folder(spark))
        assert scratch.store("numbers", spark.range(3)).count() == 3
    assert [
        Path(folder.path.removeprefix("file:")).exists()
        for folder in (scratch, sibling)
    ] == [False, True]


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_cluster_session({}))


def test_duplicate_cancelled_flights_are_distributed_across_partitions(large_scale):
    large_scale.conf.set("spark.sql.files.minPartitionNum", "8")
    flight = make_flight(cancelled=1.0)
    columns = (
        lit(flight[field.name]).cast(field.dataType).alias(field.name)
        for field in schemas.FLIGHTS_SCHEMA
    )
    with ScratchFolder(large_scale, "copies") as scratch:
        duplicates_df = scratch.store(
            "flights", large_scale.range(0, 8000, numPartitions=8).select(*columns)
        )
        assert (
            largest_task_share(compute_cancellation_waits(duplicates_df).fillna(0))
            <= 0.5
        )
