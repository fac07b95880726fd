"""Run one training-data query on a data folder: ``python -m pagetide.llm QUERY --data PATH --output PATH``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagetide.catalog import get_queries
from pagetide.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the selected query's result as Parquet. ``spark`` defaults to a session configured by spark-submit."""
    parser = ArgumentParser(
        prog="pagetide.llm",
        description="Prepare training data from pages and documents.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_queries(["llm"]).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="the data folder"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="a new Parquet folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session("pagetide.llm"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
