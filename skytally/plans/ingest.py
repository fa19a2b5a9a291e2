"""Ingest raw yearly CSV files into the flight table. Raw files are never modified or deleted."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skytally.operators.csv_quality import split_by_validity
from skytally.operators.flight_quality import control_totals
from skytally.sources import csv_format
from skytally.sources.flight_table import FlightTable
from skytally.sources.line_archive import StagedFiles, filter_year_file_lines
from skytally.sources.raw_folder import RawFolder
from skytally.sources.year_table import YearTable, distinct_years

log = logging.getLogger(__name__)

# Small years are loaded concurrently to keep the cluster busy. Beyond this many CSV bytes, the next
# year waits until the current batch is verified, which limits the work lost to an interruption.
BYTES_PER_COMMIT = 256 << 30


class IngestReport(NamedTuple):
    """The years that a run skipped as already complete, and those that it loaded."""

    skipped: list[int]
    loaded: list[int]


def ingest_year(
    spark: SparkSession, year: int, raw_dir: str | RawFolder, table_dir: str
) -> None:
    """Load one year from all its raw files, overwriting any existing data for that year."""
    flights = _as_raw_folder(spark, raw_dir).read_year(year)
    if not flights.inputFiles():
        raise FileNotFoundError(f"no file named {year:04d}.csv below {raw_dir}")
    table = FlightTable(spark, table_dir)
    table.open_for_change()
    if year in table.stored_years():
        table.replace_years(flights, [year])
    else:
        table.fill_years([year], lambda _: flights)


def ingest_pending_years(
    spark: SparkSession,
    raw_dir: str | RawFolder,
    table_dir: str,
    discard_leftovers: bool = False,
    on_verified: Callable[[int], None] = lambda year: None,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> IngestReport:
    """Load every pending year that has raw files, including years partially written by an interrupted run.

    An incomplete year without raw files cannot be reloaded. If it has rows, the run fails unless
    ``discard_leftovers`` allows truncating it. ``on_verified`` is called with each year whose raw
    files are no longer needed.
    """
    table = FlightTable(spark, table_dir)
    table.open_for_change()
    completed_years = table.finished_years()
    raw_folder = _as_raw_folder(spark, raw_dir)
    raw_sizes = raw_folder.bytes_per_year()
    _clear_incomplete_years(
        table, table.unfinished_years() - set(raw_sizes), discard_leftovers
    )

    for year in sorted(completed_years):
        log.info("year %d: already loaded", year)
        on_verified(year)
    pending_sizes = {
        year: size
        for year, size in sorted(raw_sizes.items())
        if year not in completed_years
    }
    for years in _batch_years_by_size(pending_sizes, bytes_per_commit):
        table.fill_years(years, raw_folder.read_year)
        for year in years:
            on_verified(year)
    return IngestReport(sorted(completed_years), list(pending_sizes))


def ingest_archived_lines(
    lines: DataFrame, table_dir: str, discard_leftovers: bool = False
) -> IngestReport:
    """Run :func:`ingest_pending_years` on archived lines. Only pending years are staged, each until it is verified."""
    completed_years = FlightTable(lines.sparkSession, table_dir).finished_years()
    staged_files = StagedFiles(
        lines.filter(~csv_format.file_year("file_path").isin(*completed_years))
    )
    return ingest_pending_years(
        lines.sparkSession,
        staged_files,
        table_dir,
        discard_leftovers,
        staged_files.clear,
    )


def summarize_ingest(
    spark: SparkSession, table_dir: str, report: IngestReport
) -> DataFrame:
    """Return the control totals and load status (skipped or loaded) of each non-empty year after a run."""
    totals = control_totals(FlightTable(spark, table_dir).read())
    status = when(col("year").isin(*report.loaded), "loaded").otherwise("skipped")
    return totals.select("year", status.alias("load_status"), *totals.columns[1:])


def ingest_with_quarantine(
    lines: DataFrame, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load well-formed lines and quarantine the rest, overwriting the input's years in both tables.

    Returns the quarantine table. It is written first, so a year is marked complete only after both writes.
    """
    spark = lines.sparkSession
    years = distinct_years(filter_year_file_lines(lines.select("file_path").distinct()))
    valid_df, malformed_df = split_by_validity(lines)
    quarantine = YearTable(spark, quarantine_dir, malformed_df.schema)
    quarantine.replace_years(malformed_df.hint("rebalance", "year"), years)
    FlightTable(spark, table_dir).replace_years(valid_df, years)
    return quarantine.read()


def _as_raw_folder(spark: SparkSession, raw_dir: str | RawFolder) -> RawFolder:
    return RawFolder(spark, raw_dir) if isinstance(raw_dir, str) else raw_dir


def _clear_incomplete_years(
    table: FlightTable, years: set[int], allow_discard: bool
) -> None:
    incomplete_years = table.years_with_rows(years)
    if incomplete_years and not allow_discard:
        raise RuntimeError(
            f"{table.path} holds unfinished years {incomplete_years} without raw files: adopt or discard them"
        )
    for year in incomplete_years:
        log.warning("year %d: unfinished and without files, emptied", year)
        table.empty_year(year)


def _batch_years_by_size(
    bytes_per_year: dict[int, int], bytes_per_commit: int
) -> Iterator[list[int]]:
    batch: list[int] = []
    for year, size in bytes_per_year.items():
        if (
            batch
            and size + sum(bytes_per_year[batched_year] for batched_year in batch)
            > bytes_per_commit
        ):
            yield batch
            batch = []
        batch.append(year)
    if batch:
        yield batch
