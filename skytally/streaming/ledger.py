"""Streaming deduplication that handles arbitrarily late duplicates.

The state cannot be bounded by a watermark, so it is kept in a Parquet ledger on shared storage instead of
the executors' state stores, which would need an entry for every row ever seen.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date

from skytally.operators.bloom import bloom_filter_predicate
from skytally.sources import files
from skytally.sources.scratch import kept_in_memory
from skytally.sources.year_table import read_parquet_table


class RecordedBatch(NamedTuple):
    """A batch's distinct ``years``, a predicate matching its ``days``, and its deduplicated ``new`` rows."""

    years: list[int]
    days: Column
    new: DataFrame


def record_batch(
    batch_df: DataFrame,
    batch_id: int,
    checkpoint_dir: str,
    keys: list[str],
    date_col: str,
) -> RecordedBatch:
    """Write rows whose ``keys`` did not appear in an earlier batch to the stream's ledger.

    Rows with equal keys must be exact duplicates, and neither the keys nor ``date_col`` may be null.
    Each task deduplicates locally before the shuffle. The ledger is scanned only for dates in the batch, and
    a Bloom filter on the batch's keys drops non-matching ledger rows before the shuffle. Each batch has its own
    partitions, so a replay overwrites its previous output.
    """
    spark = batch_df.sparkSession
    ledger_dir = f"{checkpoint_dir}/ledger"
    files.make_folder(spark, ledger_dir)
    incoming_df = batch_df.withColumns(
        {"year": F.year(date_col), "batch": lit(batch_id)}
    )
    with kept_in_memory(incoming_df):
        years, date_filter = _get_years_and_date_filter(incoming_df, date_col)
        seen_df = read_parquet_table(spark, ledger_dir, incoming_df.schema).filter(
            date_filter & (col("batch") < batch_id)
        )
        new_df = incoming_df.dropDuplicates(keys).join(
            seen_df.filter(bloom_filter_predicate(incoming_df, keys)), keys, "left_anti"
        )
        # Sort by date so that later batches can skip the Parquet pages and row groups of other dates.
        sorted_df = new_df.sortWithinPartitions("year", "batch", date_col)
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("year", "batch").parquet(ledger_dir)
    return RecordedBatch(
        years,
        date_filter,
        read_parquet_table(spark, ledger_dir, incoming_df.schema).filter(
            col("batch") == batch_id
        ),
    )


def _get_years_and_date_filter(
    df: DataFrame, date_col: str
) -> tuple[list[int], Column]:
    """Return the years in ``df`` and a literal filter on its dates, for partition pruning and predicate pushdown."""
    distinct_dates = df.select("year", unix_date(date_col)).distinct().collect()
    years = sorted({year for year, _ in distinct_dates})
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})" for _, epoch_day in distinct_dates
    )
    return years, col("year").isin(*years) & expr(
        f"{date_col} IN ({dates_sql or 'NULL'})"
    )
