"""``python -m skytally.llm QUERY DATASET_FOLDER OUTPUT_FOLDER`` runs a predefined corpus query."""

from __future__ import annotations

import argparse

from skytally.llm import queries
from skytally.session import session_builder

QUERIES = (
    queries.repeated_strings,
    queries.repeated_chunks,
    queries.near_duplicate_documents,
    queries.near_duplicate_vectors,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.training_mixture,
    queries.archived_pages,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m skytally.llm", description="Store a corpus query as Parquet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        cmd = subparsers.add_parser(query.__name__, help=query.__doc__)
        cmd.add_argument("dataset_folder")
        cmd.add_argument("output_folder", help="must not exist yet")
        cmd.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        session_builder("skytally-llm").getOrCreate(), args.dataset_folder
    ).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
