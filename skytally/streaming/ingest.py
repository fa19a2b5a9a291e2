"""Streaming ingestion of yearly CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytally.sources.schemas import FLIGHT_COLUMNS, STRING, build_schema
from skytally.streaming.runner import build_stream_writer

APPENDED_FLIGHTS_SCHEMA = build_schema({**FLIGHT_COLUMNS, "file_path": STRING})


def append_flights(
    flights: DataFrame, table_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append flights from ``RawFolder.stream_years`` to a table partitioned by year, ingesting each file exactly once.

    Additional files for an existing year are appended to its partition. This stream must be the only writer:
    its commit log hides the files of failed batches from readers, and batch jobs refuse to modify the table.
    """
    return (
        build_stream_writer(flights, checkpoint_dir, every)
        .format("parquet")
        .partitionBy("year")
        .start(table_dir)
    )
