"""Helpers for starting streaming queries and writing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.session import SHUFFLE_PARTITIONS_SETTING
from skytally.sources import files
from skytally.sources.scratch import kept_in_memory
from skytally.sources.year_table import YearTable, distinct_years

# Enough for millions of groups, which is more than any mart has.
STATE_PARTITIONS = 8


def build_stream_writer(
    df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Build a writer triggered at an interval such as ``"5 minutes"``. ``None`` processes available data and stops."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    table_dir: str,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch. The table directory exists before the first batch."""
    files.make_folder(df.sparkSession, table_dir)
    return (
        build_stream_writer(df, checkpoint_dir, every)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .start()
    )


def create_aggregation_session(
    spark: SparkSession, state_partitions: int = STATE_PARTITIONS
) -> SparkSession:
    """Return a copy of the session whose streaming queries use ``state_partitions`` state stores.

    Use it to read streams whose state holds only aggregates. By default there is one state store per shuffle
    partition, and each writes checkpoint files in every batch. An existing checkpoint keeps its original count.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, state_partitions)
    return session


def upsert_aggregates(
    updates_df: DataFrame, table_dir: str, keys: Sequence[str]
) -> None:
    """Upsert the aggregates in ``updates_df`` into the table, matching on ``keys`` with null-safe equality."""
    join_condition = expr(
        " AND ".join(f"stored.{key} <=> changed.{key}" for key in keys)
    )
    table = YearTable(updates_df.sparkSession, table_dir, updates_df.schema)
    table.open_for_change()
    with kept_in_memory(updates_df):
        years = distinct_years(updates_df)
        unchanged_df = (
            table.read(years)
            .alias("stored")
            .join(updates_df.alias("changed"), join_condition, "left_anti")
        )
        # The aggregates do not grow with the number of flights, so one file per year is enough.
        table.rewrite_years(
            unchanged_df.unionByName(updates_df).repartition("year"), years
        )
