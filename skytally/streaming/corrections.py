"""Maintain the latest correction for each flight from an out-of-order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, month, year
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.flight import all_not_null
from skytally.operators.revisions import get_latest_corrections
from skytally.sources.schemas import CORRECTION_COLUMNS, FLIGHT_KEY, INT, build_schema
from skytally.sources.scratch import kept_in_memory
from skytally.sources.two_step import StagedCommit
from skytally.sources.year_table import read_parquet_table
from skytally.streaming.runner import start_foreach_batch

LATEST_CORRECTIONS_SCHEMA = build_schema({**CORRECTION_COLUMNS, "reported_year": INT})

_MONTH_KEY = ["year", "month"]


def maintain_latest_corrections(
    corrections: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per corrected flight. Withdrawals remain as tombstones so older corrections cannot undo them.

    The table itself is the state: incoming corrections are merged with the latest stored ones. It is partitioned by
    the year and month of ``fl_date``, which all corrections of a flight share, so a batch rewrites only its months.
    A correction's original ``year`` is preserved as ``reported_year``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(all_not_null(*FLIGHT_KEY)).withColumnRenamed(
            "year", "reported_year"
        )
        with kept_in_memory(
            valid_df.withColumns({"year": year("fl_date"), "month": month("fl_date")})
        ) as updates_df:
            _upsert(updates_df, table_dir)

    return start_foreach_batch(
        corrections, "append", write_batch, table_dir, checkpoint_dir, every
    )


def _upsert(updates_df: DataFrame, table_dir: str) -> None:
    spark = updates_df.sparkSession

    def stage(staging_dir: str) -> None:
        month_index = col("year") * 12 + col("month")
        affected_months = [
            row[0] for row in updates_df.select(month_index).distinct().collect()
        ]
        existing_df = read_parquet_table(spark, table_dir, updates_df.schema).filter(
            month_index.isin(*affected_months)
        )
        get_latest_corrections(existing_df.unionByName(updates_df)).write.parquet(
            f"{staging_dir}/rows"
        )

    def publish(staging_dir: str) -> None:
        writer = (
            read_parquet_table(spark, f"{staging_dir}/rows", updates_df.schema)
            .hint("rebalance", *_MONTH_KEY)
            .write
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*_MONTH_KEY).parquet(table_dir)

    commit = StagedCommit(spark, table_dir, "upsert", publish)
    commit.finish_pending()
    commit.run(stage)


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read corrections as issued, from a plain table or the output of :func:`maintain_latest_corrections`."""
    corrections_df = read_parquet_table(spark, path, LATEST_CORRECTIONS_SCHEMA)
    return corrections_df.withColumn("year", coalesce("reported_year", "year")).drop(
        "reported_year"
    )
