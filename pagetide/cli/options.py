"""Command-line options shared by multiple commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.times import as_utc
from pagetide.plans.views import ALL_VIEWS, VIEWS_BY_NAME, View

Handler = Callable[[SparkSession, Namespace], DataFrame | None]


class Commands(Protocol):
    """Interface of the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: object) -> ArgumentParser:
        """Add a subcommand."""


def add_command(
    subparsers: Commands, name: str, handler: Handler, help_text: str | None = None
) -> ArgumentParser:
    """Register a subcommand that calls ``handler``. ``help_text`` defaults to the handler's docstring."""
    help_text = help_text or handler.__doc__
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(handler=handler)
    return parser


def add_log_option(
    parser: ArgumentParser, option: str, description: str, required: bool = True
) -> None:
    """Add an option for a log location, either a Parquet path or a Kafka URI."""
    parser.add_argument(
        option,
        required=required,
        metavar="LOG",
        help=f"{description}: a Parquet path or kafka://host:port/topic",
    )


def add_tables_option(parser: ArgumentParser) -> None:
    """Add the ``--tables`` option for the root directory of the serving tables."""
    parser.add_argument(
        "--tables",
        required=True,
        metavar="PATH",
        help="the folder that holds the serving tables",
    )


def add_views_option(parser: ArgumentParser) -> None:
    """Add the ``--only`` option for selecting serving tables. See :func:`get_selected_views`."""
    parser.add_argument(
        "--only",
        nargs="+",
        choices=VIEWS_BY_NAME,
        metavar="TABLE",
        help="instead of the usual eight: %(choices)s",
    )


def add_output_option(parser: ArgumentParser) -> None:
    """Add the ``--output`` option for writing results to Parquet."""
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write a new Parquet folder instead of printing JSON lines",
    )


def get_selected_views(arguments: Namespace) -> Sequence[View]:
    """Return the distinct views selected by ``--only``, or the eight default views."""
    return (
        [VIEWS_BY_NAME[name] for name in dict.fromkeys(arguments.only)]
        if arguments.only
        else ALL_VIEWS
    )


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))
