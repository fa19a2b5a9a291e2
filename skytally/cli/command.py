"""Helper for registering CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]


def add_command(
    subparsers,
    name: str,
    handler: CommandHandler,
    *dir_args: str,
    has_result: bool = False,
) -> ArgumentParser:
    """Register a subcommand with positional arguments ``dir_args``, using the ``handler`` docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for dir_arg in dir_args:
        parser.add_argument(dir_arg)
    if has_result:
        parser.add_argument(
            "--out",
            metavar="DIR",
            help="store the whole result as Parquet in this new folder",
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to print otherwise (default: %(default)s)",
        )
    return parser
