"""Command-line interface. Directory arguments are paths or URIs on any file system accessible to Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from skytally.cli import analyses, batch, streams
from skytally.session import session_builder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Airline punctuality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (batch, analyses, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    result = args.run(session_builder(f"skytally {args.command}").getOrCreate(), args)
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
