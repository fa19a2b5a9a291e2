"""Test flight table compaction, including recovery from interrupted runs."""

from __future__ import annotations

from pathlib import Path

import pytest

from skytally.plans.compaction import compact_table
from skytally.sources import files, flight_table, schemas
from skytally.sources.flight_table import FlightTable, VerificationError
from tests.compare import assert_same_rows
from tests.rows import make_flight, get_parquet_mtimes, values, write_parquet
from tests.stops import stopped_at

STORED_FLIGHTS = [
    make_flight(2012, arr_delay=None, n_source_rows=1),
    *[make_flight(2013, arr_delay=4.0, n_source_rows=2)] * 3,
    make_flight(2013, fl_date=None, n_source_rows=1),
]


@pytest.fixture
def table(spark, tmp_path) -> FlightTable:
    """Create a table with one file per row and an extra column beyond the flight schema."""
    fragmented_table = FlightTable(spark, str(tmp_path), schemas.CLEAN_FLIGHTS_SCHEMA)
    file_schema = schemas.build_schema(
        {**schemas.REPORTED_COLUMNS, "n_source_rows": schemas.BIGINT}
    )
    for index, row in enumerate(STORED_FLIGHTS):
        write_parquet(
            Path(fragmented_table.year_folder(row["year"]), f"{index}.parquet"),
            [row],
            file_schema,
        )
    fragmented_table.adopt_years([2012, 2013])
    return fragmented_table


def assert_rows_unchanged(table: FlightTable) -> None:
    assert_same_rows(table.read_settled(), values(STORED_FLIGHTS, table.schema))


def test_rewrites_only_partitions_above_target_file_count(spark, table):
    mtimes_before = get_parquet_mtimes(table.year_folder(2012))
    report = compact_table(spark, table.path).orderBy("year").collect()
    assert [(*row[:5], row.n_files_after) for row in report] == [
        (2012, 1, 1, None, 1, 1),
        (2013, 4, 1, 12.0, 4, 1),
    ]
    assert [
        path.stat().st_size for path in get_parquet_mtimes(table.year_folder(2013))
    ] == [report[1].n_bytes_after]
    assert get_parquet_mtimes(table.year_folder(2012)) == mtimes_before
    assert_rows_unchanged(table)


@pytest.mark.parametrize(("allowance", "rewritten"), [(4, False), (3, True)])
def test_target_file_size_determines_max_file_count(spark, table, allowance, rewritten):
    mtimes_before = get_parquet_mtimes(table.year_folder(2013))
    compact_table(
        spark,
        table.path,
        sum(path.stat().st_size for path in mtimes_before) // allowance + 1,
    )
    mtimes_after = get_parquet_mtimes(table.year_folder(2013))
    assert (mtimes_after != mtimes_before) == rewritten and 1 < len(
        mtimes_after
    ) <= allowance
    assert_rows_unchanged(table)


@pytest.mark.parametrize(
    ("step", "after_calls"), [("write_lines", 0), ("move", 0), ("move", 3), ("move", 5)]
)
def test_interrupted_compaction_completes_on_rerun(spark, table, step, after_calls):
    with stopped_at(files, step, after_calls):
        compact_table(spark, table.path)
    compact_table(spark, table.path)
    assert len(get_parquet_mtimes(table.year_folder(2013))) == 1
    assert_rows_unchanged(table)


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.distinct(),
        lambda df: df.withColumns({"dep_time": df.dep_delay, "dep_delay": df.dep_time}),
    ],
    ids=["lost copies", "value moved into a null"],
)
def test_failed_verification_preserves_original_files(
    spark, table, monkeypatch, damage
):
    mtimes_before = get_parquet_mtimes(table.path)
    original_same_rows = flight_table._same_rows
    monkeypatch.setattr(
        flight_table,
        "_same_rows",
        lambda old_df, new_df: original_same_rows(old_df, damage(new_df)),
    )
    with pytest.raises(VerificationError, match="2013"):
        compact_table(spark, table.path)
    assert get_parquet_mtimes(table.path) == mtimes_before
