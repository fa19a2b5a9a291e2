"""Analytics commands: dashboard views, recommendations, sketches, models and predefined queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.cli.command import add_command
from skytally.models import flight_outcomes
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.operators.requests import answer_requests
from skytally.plans.dashboard import VIEWS, DashboardParams, Dashboard
from skytally.plans.summaries import SKETCH_TABLES
from skytally.queries.catalog import discover_queries, parse_parameters
from skytally.settings import DEFAULT_YEARS, RiskWeights, YearRange
from skytally.sources import schemas
from skytally.sources.carrier_names import read_carriers
from skytally.sources.flight_table import FlightTable
from skytally.sources.mart_store import read_mart
from skytally.sources.year_table import read_parquet_table


def add_commands(subparsers) -> None:
    view_cmd = add_command(subparsers, "view", _view, "marts_dir", has_result=True)
    view_cmd.add_argument(
        "name", choices=VIEWS, metavar="name", help="one of: %(choices)s"
    )
    _add_dashboard_options(view_cmd)
    _add_dashboard_options(
        add_command(
            subparsers, "publish", _publish, "marts_dir", "views_dir", has_result=True
        )
    )
    add_command(
        subparsers,
        "answer",
        _answer_requests,
        "requests_dir",
        "marts_dir",
        has_result=True,
    )

    summarize_cmd = add_command(
        subparsers, "summarize", _build_sketches, "table_dir", "summaries_dir"
    )
    summarize_cmd.add_argument(
        "--only-years",
        type=int,
        nargs="+",
        metavar="YEAR",
        help="refresh only these years",
    )
    estimate_cmd = add_command(
        subparsers, "estimate", _estimate, "summaries_dir", has_result=True
    )
    estimate_cmd.add_argument("summary", choices=SKETCH_TABLES)
    estimate_cmd.add_argument(
        "--years", type=int, nargs=2, default=DEFAULT_YEARS, metavar=("FIRST", "LAST")
    )

    train_cmd = add_command(subparsers, "train", _train, "table_dir", "model_dir")
    train_cmd.add_argument(
        "--until",
        type=int,
        metavar="YEAR",
        help="learn only from the years up to this one",
    )
    evaluate_cmd = add_command(
        subparsers, "evaluate", _evaluate, "table_dir", "model_dir", has_result=True
    )
    predict_cmd = add_command(
        subparsers, "predict", _predict, "timetable_dir", "model_dir", has_result=True
    )
    for cmd in (train_cmd, evaluate_cmd, predict_cmd):
        cmd.add_argument("outcome", choices=flight_outcomes.OUTCOMES)

    query_cmd = add_command(subparsers, "query", _query, "data_dir", has_result=True)
    query_cmd.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="e.g. years=2015,2018",
    )
    query_cmd.formatter_class = RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )


def _add_dashboard_options(parser: ArgumentParser) -> None:
    parser.set_defaults(**asdict(DashboardParams()))
    parser.add_argument(
        "--carriers",
        metavar="DIR",
        help="Parquet table with op_carrier and carrier_name",
    )

    def add_option(flag: str, help_text: str, **kwargs) -> None:
        parser.add_argument(flag, help=f"{help_text} (default: %(default)s)", **kwargs)

    add_option(
        "--years", "inclusive range", type=int, nargs=2, metavar=("FIRST", "LAST")
    )
    add_option(
        "--min-carrier-flights",
        "fewest flights of a carrier to be shown",
        type=int,
        metavar="N",
    )
    add_option("--trend-carriers", "carriers in the trend", nargs="*", metavar="CODE")
    add_option(
        "--min-airport-flights",
        "fewest departures of an airport to be shown",
        type=int,
        metavar="N",
    )
    add_option("--top-airports", "length of the taxi-out list", type=int, metavar="N")
    add_option("--airport", "airport whose delay causes are shown", metavar="CODE")
    add_option(
        "--routes-from", "origin of the busiest routes, all if blank", metavar="TEXT"
    )
    add_option("--top-routes", "length of the route list", type=int, metavar="N")
    add_option("--origin", "origin for the recommendation", metavar="CODE")
    add_option("--dest", "destination for the recommendation", metavar="CODE")
    add_option(
        "--min-route-flights",
        "fewest flights of a carrier on the route",
        type=int,
        metavar="N",
    )
    add_option(
        "--weights",
        "risk weights",
        type=float,
        nargs=3,
        metavar=("DELAY", "CANCEL", "AVERAGE"),
    )


def _create_dashboard(spark: SparkSession, args: Namespace) -> Dashboard:
    params = {
        field.name: getattr(args, field.name) for field in fields(DashboardParams)
    }
    params.update(
        years=YearRange(*args.years),
        weights=RiskWeights(*args.weights),
        trend_carriers=tuple(args.trend_carriers),
    )
    return Dashboard(
        spark,
        args.marts_dir,
        read_carriers(spark, args.carriers),
        DashboardParams(**params),
    )


def _view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one dashboard view from the marts or their export."""
    return _create_dashboard(spark, args).view(args.name)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Materialize all dashboard views."""
    return _create_dashboard(spark, args).publish(args.views_dir)


def _answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer logged recommendation requests using the marts."""
    requests = read_parquet_table(
        spark, args.requests_dir, schemas.ROUTE_REQUESTS_SCHEMA
    ).distinct()
    return answer_requests(
        requests, read_mart(spark, args.marts_dir, ROUTE_CARRIER_STATS)
    )


def _build_sketches(spark: SparkSession, args: Namespace) -> None:
    """Write yearly sketches of taxi-out times and services per airport."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    for sketch_table in SKETCH_TABLES.values():
        sketch_table.store(flights, args.summaries_dir, args.only_years)


def _estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate taxi-out percentiles or distinct service counts for a year range from the stored sketches."""
    return (
        SKETCH_TABLES[args.summary]
        .answer(spark, args.summaries_dir, YearRange(*args.years))
        .orderBy("origin")
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train an outcome model on the flight table and save it."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    if args.until is not None:
        flights = flights.filter(col("year") <= args.until)
    flight_outcomes.train(
        flight_outcomes.OUTCOMES[args.outcome], flights, args.model_dir
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a saved model's error for each year of the flight table."""
    flights = FlightTable(spark, args.table_dir).read_settled()
    return flight_outcomes.evaluate(
        flight_outcomes.OUTCOMES[args.outcome], flights, args.model_dir
    ).orderBy("year")


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a saved model's predictions to scheduled flights."""
    timetable = spark.read.parquet(args.timetable_dir)
    return flight_outcomes.predict(
        flight_outcomes.OUTCOMES[args.outcome], timetable, args.model_dir
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a dataset directory."""
    query = discover_queries()[args.name]
    raw_params = dict(setting.split("=", 1) for setting in args.set)
    return query(spark, args.data_dir, **parse_parameters(query, raw_params))
