"""Batch commands that ingest, update, aggregate and export flight data."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from skytally.cli.command import add_command
from skytally.operators import csv_quality, revisions
from skytally.plans import (
    cleaning,
    compaction,
    end_to_end,
    export,
    ingest,
    maintenance,
    marts,
)
from skytally.sources import raw_folder, schemas
from skytally.sources.flight_table import FlightTable
from skytally.sources.scratch import ScratchFolder, materialize
from skytally.sources.year_table import read_parquet_table
from skytally.streaming.corrections import read_corrections


def add_commands(subparsers) -> None:
    ingest_cmd = add_command(subparsers, "ingest", _ingest, "raw_dir", "table_dir")
    ingest_cmd.add_argument(
        "--year", type=int, help="load only this year, even if it is loaded already"
    )
    ingest_cmd.add_argument(
        "--discard-leftovers",
        action="store_true",
        help="empty unfinished years that have no files",
    )
    add_command(subparsers, "ingest-archive", _ingest_archive, "lines_dir", "table_dir")
    add_command(
        subparsers,
        "ingest-strict",
        _ingest_strict,
        "raw_dir",
        "table_dir",
        "quarantine_dir",
        has_result=True,
    )
    add_command(subparsers, "check-raw", _check_raw, "raw_dir", has_result=True)
    add_command(subparsers, "adopt", _register_years, "table_dir").add_argument(
        "years", type=int, nargs="+", metavar="year"
    )
    add_command(subparsers, "sizes", _sizes, "table_dir", has_result=True)
    add_command(subparsers, "clean", _clean, "table_dir", "clean_dir", "set_aside_dir")
    compact_cmd = add_command(
        subparsers, "compact", _compact, "table_dir", has_result=True
    )
    compact_cmd.add_argument(
        "--target-mib",
        type=int,
        default=compaction.TARGET_FILE_BYTES >> 20,
        help="file size (default: %(default)s)",
    )

    marts_cmd = add_command(
        subparsers, "marts", _build_marts, "table_dir", "results_dir"
    )
    marts_cmd.add_argument(
        "--only-years",
        type=int,
        nargs="+",
        metavar="YEAR",
        help="refresh only these years",
    )
    add_command(
        subparsers, "audit", _audit, "table_dir", "results_dir", has_result=True
    )
    export_cmd = add_command(
        subparsers, "export", _export, "results_dir", "export_dir", has_result=True
    )
    export_cmd.add_argument(
        "--header-names",
        action="store_true",
        help="name code columns as the raw files do: OP_CARRIER",
    )
    add_command(subparsers, "run-all", _run_all, "raw_dir", "work_dir", has_result=True)

    add_command(
        subparsers,
        "check-reload",
        _check_reload,
        "reloads_dir",
        "table_dir",
        has_result=True,
    )
    add_command(
        subparsers,
        "compare-reload",
        _compare_reload,
        "reloads_dir",
        "table_dir",
        has_result=True,
    )
    add_command(
        subparsers,
        "check-corrections",
        _check_corrections,
        "corrections_dir",
        "table_dir",
        has_result=True,
    )
    reload_cmd = add_command(subparsers, "reload", _reload, "reloads_dir", "table_dir")
    reload_cmd.add_argument(
        "--max-days-lost",
        type=int,
        metavar="N",
        help="refuse a year that lacks more stored days",
    )
    correct_cmd = add_command(
        subparsers,
        "correct",
        _apply_corrections,
        "corrections_dir",
        "table_dir",
        "rejected_dir",
    )
    for cmd in (reload_cmd, correct_cmd):
        cmd.add_argument(
            "--refresh",
            metavar="RESULTS_DIR",
            help="also refresh the changed years in these marts",
        )
    add_command(
        subparsers,
        "correct-all",
        _propagate_corrections,
        "corrections_dir",
        "work_dir",
        has_result=True,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the pending YYYY.csv files into the flight table."""
    if args.year is None:
        ingest.ingest_pending_years(
            spark, args.raw_dir, args.table_dir, args.discard_leftovers
        )
    else:
        ingest.ingest_year(spark, args.year, args.raw_dir, args.table_dir)


def _ingest_archive(spark: SparkSession, args: Namespace) -> None:
    """Load the pending years from a Parquet archive of raw CSV lines."""
    ingest.ingest_archived_lines(
        read_parquet_table(spark, args.lines_dir, schemas.CSV_LINES_SCHEMA),
        args.table_dir,
    )


def _ingest_strict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load well-formed lines, quarantine the rest, and report quarantine counts by reason."""
    with ScratchFolder(spark, "raw-lines") as scratch:
        lines = raw_folder.read_lines(args.raw_dir, scratch)
        quarantined = ingest.ingest_with_quarantine(
            lines, args.table_dir, args.quarantine_dir
        )
    return quarantined.groupBy("year", "reason").count().orderBy("year", "reason")


def _check_raw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report invalid headers and malformed lines per raw file."""
    lines = raw_folder.read_lines(args.raw_dir, ScratchFolder(spark, "raw-lines"))
    return csv_quality.quality_report(lines).orderBy("file_path")


def _register_years(spark: SparkSession, args: Namespace) -> None:
    """Mark externally written year partitions of the flight table as loaded."""
    FlightTable(spark, args.table_dir).adopt_years(args.years)


def _sizes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report row, file and byte counts for each year of the flight table."""
    return maintenance.build_size_report(spark, args.table_dir).orderBy("year_label")


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the flight table with normalized codes."""
    cleaning.clean_table(spark, args.table_dir, args.clean_dir, args.set_aside_dir)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact year partitions of the flight table that have too many small files."""
    return compaction.compact_table(
        spark, args.table_dir, args.target_mib << 20
    ).orderBy("year")


def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """Build the eight marts from the flight table."""
    marts.compute_marts(spark, args.table_dir, args.results_dir, args.only_years)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the years for which a stored mart is out of sync with the flight table."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    return (
        marts.audit_marts(flights, args.results_dir)
        .filter("NOT is_current")
        .orderBy("year", "mart")
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export each mart as a single Parquet file."""
    export.export_marts(spark, args.results_dir, args.export_dir, args.header_names)
    return export.export_inventory(spark, args.export_dir).orderBy("file_name")


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, build the marts, export them and show the busiest routes."""
    return end_to_end.run_busiest_routes_pipeline(spark, args.raw_dir, args.work_dir)


def _check_reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each reload revision's date coverage and the existing days it would drop."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    reloads = read_parquet_table(spark, args.reloads_dir, schemas.RELOADS_SCHEMA)
    return revisions.reload_coverage(flights, reloads).orderBy("year", "revision")


def _compare_reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the flights that a reload would add, remove or change."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    return revisions.diff_reloads(
        flights, read_parquet_table(spark, args.reloads_dir, schemas.RELOADS_SCHEMA)
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite year partitions with their latest revision."""
    reloads = read_parquet_table(spark, args.reloads_dir, schemas.RELOADS_SCHEMA)
    _refresh_marts(
        spark,
        args,
        maintenance.apply_reloads(reloads, args.table_dir, args.max_days_lost),
    )


def _check_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview the impact of corrections on each carrier's yearly totals."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    latest = materialize(
        revisions.get_latest_corrections(read_corrections(spark, args.corrections_dir)),
        "winners",
    )
    return revisions.correction_impact(flights, latest).orderBy("year", "op_carrier")


def _apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge row-level corrections into the flight table."""
    corrections = read_corrections(spark, args.corrections_dir)
    _refresh_marts(
        spark,
        args,
        maintenance.merge_corrections(corrections, args.table_dir, args.rejected_dir),
    )


def _propagate_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Propagate corrections to the run-all outputs and show each route's recommended carrier before and after."""
    changes = end_to_end.corrections_to_recommendations(
        read_corrections(spark, args.corrections_dir), args.work_dir
    )
    return changes.orderBy(changes.pick_changed.desc(), *schemas.ROUTE_KEY)


def _refresh_marts(
    spark: SparkSession, args: Namespace, changed_years: list[int]
) -> None:
    if args.refresh:
        marts.compute_marts(spark, args.table_dir, args.refresh, changed_years)
