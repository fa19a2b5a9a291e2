"""Streaming jobs that replay the dataset in micro-batches. Each returns its output table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.operators.marts import CARRIER_DELAYS, ROUTE_CARRIER_STATS
from skytally.plans.marts import save_mart
from skytally.queries.flight_table import DEDUPLICATED_CORRECTIONS_SQL
from skytally.queries.recommendations import RISK_SQL
from skytally.sources.dataset import TABLE_SCHEMAS, read_flights, read_table, table_path
from skytally.sources.line_archive import StagedFiles
from skytally.sources.mart_store import read_mart
from skytally.sources.schemas import FLIGHT_KEY, ROUTE_CARRIER_KEY
from skytally.sources.scratch import ScratchFolder
from skytally.sources.year_table import read_parquet_table
from skytally.streaming import corrections, feeds, flights, ingest, requests
from skytally.streaming.runner import create_aggregation_session


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Replay a table as a stream with the given columns, or all columns if none are given."""
    schema = StructType(
        [
            field
            for field in TABLE_SCHEMAS[table]
            if field.name in columns or not columns
        ]
    )
    return feeds.replay_table(spark, table_path(data_dir, table), schema)


def _create_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    work_dir = ScratchFolder(spark, "stream")
    return work_dir / "table", work_dir / "checkpoint"


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each raw yearly file to a flight table exactly once, recording the source file of each row."""
    table_dir, checkpoint_dir = _create_stream_dirs(spark)
    with StagedFiles(
        read_table(spark, data_dir, "flight_csv_lines"), by_file=True
    ) as staged:
        stream = staged.stream_years(math.ceil(staged.n_files() / feeds.REPLAY_BATCHES))
        ingest.append_flights(stream, table_dir, checkpoint_dir).awaitTermination()
    return read_parquet_table(spark, table_dir, ingest.APPENDED_FLIGHTS_SCHEMA)


def stream_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ``carrier_delays`` mart from the flight stream."""
    results_dir, checkpoint_dir = _create_stream_dirs(spark)
    columns = ["op_carrier", "year", "dep_delay", "arr_delay", "cancelled"]
    stream = _replay_as_stream(
        create_aggregation_session(spark), data_dir, "flights", *columns
    )
    flights.maintain_mart(
        stream, CARRIER_DELAYS, results_dir, checkpoint_dir
    ).awaitTermination()
    return read_mart(spark, results_dir, CARRIER_DELAYS)


def stream_best_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each route's recommended carrier from the flight stream."""
    table_dir, checkpoint_dir = _create_stream_dirs(spark)
    stream = _replay_as_stream(
        create_aggregation_session(spark),
        data_dir,
        "flights",
        *ROUTE_CARRIER_KEY,
        "arr_delay",
        "cancelled",
    )
    flights.maintain_best_carriers(stream, table_dir, checkpoint_dir).awaitTermination()
    return read_parquet_table(spark, table_dir, flights.BEST_CARRIERS_SCHEMA)


ALL_TIME_BEST_CARRIERS_SQL = f"""
SELECT origin, dest, op_carrier, count(*) AS n_flights, {RISK_SQL} AS risk_score
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND op_carrier IS NOT NULL
GROUP BY origin, dest, op_carrier HAVING count(*) >= 50
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY round(risk_score, 9) NULLS LAST, op_carrier) = 1
"""


def stream_weekly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly cancellations per airport, handling late-arriving and duplicate records."""
    table_dir, checkpoint_dir = _create_stream_dirs(spark)
    stream = _replay_as_stream(spark, data_dir, "flights")
    flights.maintain_weekly_cancellations(
        stream, table_dir, checkpoint_dir
    ).awaitTermination()
    return read_parquet_table(
        spark, table_dir, flights.WEEKLY_CANCELLATIONS_SCHEMA
    ).drop("year")


WEEKLY_CANCELLATIONS_SQL = """
SELECT origin, date_trunc('week', fl_date)::DATE AS week_start, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, 100 * n_cancelled / n_flights AS pct_cancelled
FROM (SELECT DISTINCT * EXCLUDE (year) FROM flights WHERE origin IS NOT NULL AND fl_date IS NOT NULL)
GROUP BY origin, week_start
"""


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest correction per flight from an out-of-order stream."""
    table_dir, checkpoint_dir = _create_stream_dirs(spark)
    stream = _replay_as_stream(spark, data_dir, "flight_corrections")
    corrections.maintain_latest_corrections(
        stream, table_dir, checkpoint_dir
    ).awaitTermination()
    latest_corrections = corrections.read_corrections(spark, table_dir)
    return latest_corrections.select(
        *FLIGHT_KEY, "correction_id", "withdrawn", "arr_delay", "cancelled"
    )


LATEST_CORRECTIONS_SQL = f"""
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, correction_id, withdrawn, arr_delay, cancelled
FROM ({DEDUPLICATED_CORRECTIONS_SQL})
"""


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ``route_carrier_stats`` mart, then answer each streamed request exactly once."""
    table_dir, checkpoint_dir = _create_stream_dirs(spark)
    stream = _replay_as_stream(spark, data_dir, "route_requests")
    with ScratchFolder(spark, "results") as results_dir:
        save_mart(ROUTE_CARRIER_STATS, read_flights(spark, data_dir), results_dir.path)
        requests.answer_request_stream(
            stream, results_dir.path, table_dir, checkpoint_dir
        ).awaitTermination()
    return read_parquet_table(spark, table_dir, requests.ANSWERS_SCHEMA)
