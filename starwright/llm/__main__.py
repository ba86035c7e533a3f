"""Command-line interface for the corpus operators: run one query and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starwright.llm.queries import ALL_QUERIES
from starwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected by the subcommand."""
    parser = ArgumentParser(
        "starwright.llm", description="Prepare a text corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in ALL_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="a folder of tables, each stored as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
