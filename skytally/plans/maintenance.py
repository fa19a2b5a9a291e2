"""Flight table maintenance: reloads, correction merges and size reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skytally.functions.numeric import sum_or_zero
from skytally.operators import revisions
from skytally.sources import files
from skytally.sources.flight_table import DataFile, FlightTable, VerificationError
from skytally.sources.scratch import ScratchFolder
from skytally.sources.year_table import distinct_years, read_parquet_table


def apply_reloads(
    reloads: DataFrame, table_dir: str, max_days_lost: int | None = None
) -> list[int]:
    """Overwrite or add each year in ``reloads`` using its latest revision, and return those years.

    If ``max_days_lost`` is set, nothing is replaced when any year would lose more than that many stored days.
    """
    table = FlightTable(reloads.sparkSession, table_dir)
    flights, years = revisions.get_latest_revisions(reloads)
    if max_days_lost is not None:
        _validate_reload_coverage(table, flights, max_days_lost)
    table.replace_years(flights, years)
    return years


def _validate_reload_coverage(
    table: FlightTable, incoming_flights: DataFrame, max_days_lost: int
) -> None:
    table.open_for_change()
    coverage = revisions.reload_coverage(
        table.read(), incoming_flights.withColumn("revision", lit(0))
    )
    if days_lost_by_year := dict(
        coverage.filter(col("n_days_lost") > max_days_lost)
        .select("year", "n_days_lost")
        .collect()
    ):
        details = ", ".join(
            f"{n_days} of {year}" for year, n_days in sorted(days_lost_by_year.items())
        )
        raise VerificationError(
            f"the reload lacks days that {table.path} holds: {details}"
        )


def merge_corrections(
    corrections: DataFrame, table_dir: str, rejected_dir: str
) -> list[int]:
    """Upsert or delete individual flights, and return the years whose marts are stale.

    Scans the key columns for the corrected dates and rewrites only the files containing a corrected flight.
    Corrections with a missing flight key are appended to ``rejected_dir``. A merge interrupted at any point is
    safe to retry, and the table tracks the affected years until their marts are recomputed. No correction history
    is kept, so a later merge overrides an earlier one regardless of when its corrections were issued.
    """
    spark = corrections.sparkSession
    table = FlightTable(spark, table_dir)
    table.open_for_change()
    _append_rejected(revisions.rejected_corrections(corrections), rejected_dir)
    with table.small_splits(), ScratchFolder(spark, "corrections") as scratch:
        latest_corrections = scratch.store(
            "winners", revisions.get_latest_corrections(corrections)
        )
        superseded = scratch.store(
            "superseded",
            revisions.find_superseded_flights(table.read_located(), latest_corrections),
        )
        stale_files = [
            DataFile(*row)
            for row in superseded.select(*DataFile._fields).distinct().collect()
        ]
        table.note_merged(
            {file.year for file in stale_files}.union(
                distinct_years(revisions.get_upserted_flights(latest_corrections))
            )
        )
        table.replace_files(
            stale_files,
            revisions.apply_corrections(
                table.read_located(stale_files), superseded, latest_corrections
            ),
        )
    return table.unrefreshed_years()


def _append_rejected(rejected_df: DataFrame, rejected_dir: str) -> None:
    """Append deduplicated rejected corrections, skipping any ``correction_id`` that is already stored."""
    files.make_folder(rejected_df.sparkSession, rejected_dir)
    existing_df = read_parquet_table(
        rejected_df.sparkSession, rejected_dir, rejected_df.schema
    )
    rejected_df.distinct().join(existing_df, "correction_id", "left_anti").write.mode(
        "append"
    ).parquet(rejected_dir)


def build_size_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the row count, file count and size in bytes of each stored year, plus a ``total`` row."""
    table = FlightTable(spark, table_dir)
    return (
        table.file_sizes()
        .unionByName(table.read().groupBy("year").count(), allowMissingColumns=True)
        .rollup("year")
        .agg(
            sum_or_zero("count").alias("n_rows"),
            sum_or_zero("n_files").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .selectExpr(
            "coalesce(string(year), 'total') AS year_label",
            "n_rows",
            "n_files",
            "n_bytes",
        )
    )
