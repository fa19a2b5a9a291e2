"""Streaming commands that incrementally update a table as files arrive in a source directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.cli.command import CommandHandler, add_command
from skytally.operators.marts import ALL_MARTS
from skytally.sources import schemas
from skytally.sources.raw_folder import RawFolder
from skytally.streaming import corrections, feeds, flights, ingest, requests
from skytally.streaming.runner import STATE_PARTITIONS, create_aggregation_session

_MARTS = {mart.name: mart for mart in ALL_MARTS}


def add_commands(subparsers) -> None:
    def add_stream_command(
        name: str, handler: CommandHandler, *dir_args: str
    ) -> ArgumentParser:
        parser = add_command(
            subparsers, name, handler, "feed_dir", *dir_args, "checkpoint_dir"
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="e.g. '5 minutes' (default: catch up and stop)",
        )
        parser.add_argument("--files-per-batch", type=int, metavar="N")
        return parser

    add_stream_command("stream-ingest", _ingest, "table_dir")
    mart_cmd = add_stream_command("stream-mart", _stream_mart, "results_dir")
    mart_cmd.add_argument("mart", choices=_MARTS)
    for cmd in (
        mart_cmd,
        add_stream_command("stream-best-carriers", _stream_best_carriers, "table_dir"),
    ):
        cmd.add_argument(
            "--state-partitions", type=int, default=STATE_PARTITIONS, metavar="N"
        )
    add_stream_command("stream-cancellations", _stream_cancellations, "table_dir")
    add_stream_command("stream-corrections", _stream_corrections, "table_dir")
    add_stream_command("stream-answers", _stream_answers, "marts_dir", "table_dir")


def _read_feed(spark: SparkSession, args: Namespace, schema: StructType) -> DataFrame:
    return feeds.read_file_stream(spark, args.feed_dir, schema, args.files_per_batch)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each new YYYY.csv file to a flight table exactly once."""
    stream = RawFolder(spark, args.feed_dir).stream_years(args.files_per_batch)
    ingest.append_flights(
        stream, args.table_dir, args.checkpoint_dir, args.every
    ).awaitTermination()


def _stream_mart(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a mart from a stream of flights."""
    session = create_aggregation_session(spark, args.state_partitions)
    stream = _read_feed(session, args, schemas.FLIGHTS_SCHEMA)
    mart = _MARTS[args.mart]
    flights.maintain_mart(
        stream, mart, args.results_dir, args.checkpoint_dir, args.every
    ).awaitTermination()


def _stream_best_carriers(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each route's recommended carrier from a stream of flights."""
    stream = _read_feed(
        create_aggregation_session(spark, args.state_partitions),
        args,
        schemas.FLIGHTS_SCHEMA,
    )
    flights.maintain_best_carriers(
        stream, args.table_dir, args.checkpoint_dir, args.every
    ).awaitTermination()


def _stream_cancellations(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update weekly cancellations per airport, handling late-arriving and duplicate records."""
    stream = _read_feed(spark, args, schemas.FLIGHTS_SCHEMA)
    flights.maintain_weekly_cancellations(
        stream, args.table_dir, args.checkpoint_dir, args.every
    ).awaitTermination()


def _stream_corrections(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest correction per flight, handling out-of-order records."""
    stream = _read_feed(spark, args, schemas.CORRECTIONS_SCHEMA)
    corrections.maintain_latest_corrections(
        stream, args.table_dir, args.checkpoint_dir, args.every
    ).awaitTermination()


def _stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Answer each incoming recommendation request exactly once."""
    stream = _read_feed(spark, args, schemas.ROUTE_REQUESTS_SCHEMA)
    query = requests.answer_request_stream(
        stream, args.marts_dir, args.table_dir, args.checkpoint_dir, args.every
    )
    query.awaitTermination()
