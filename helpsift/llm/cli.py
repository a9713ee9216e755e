"""CLI that runs a corpus operator on a data directory and writes the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from helpsift.llm import queries
from helpsift.session import build_session, local_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: tuple[Query, ...] = (
    queries.url_verdicts,
    queries.article_texts,
    queries.language_predictions,
    queries.backoff_scores,
    queries.document_fingerprints,
    queries.simhash_groups,
    queries.repeated_text_removal,
    queries.benchmark_overlaps,
    queries.secret_findings,
    queries.piece_round_trip,
)


def main(
    available_queries: Sequence[Query] = QUERIES, argv: Sequence[str] | None = None
) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in available_queries:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="The folder that holds the tables."
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="A new folder for the result, which is Parquet.",
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="Run on this machine."
        )
    args = parser.parse_args(argv)
    spark = local_session(args.local) if args.local else build_session()
    args.query(spark, args.data).write.parquet(args.output)
