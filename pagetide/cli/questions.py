"""Commands that query the stored tables or a data directory and return rows."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from pagetide.catalog import get_queries
from pagetide.cli.options import (
    Commands,
    Handler,
    add_command,
    add_output_option,
    add_tables_option,
    moment,
)
from pagetide.plans.stored import read_stored_view
from pagetide.plans.views import VIEWS_BY_NAME
from pagetide.serving import lookups
from pagetide.serving.service import ServingTables
from pagetide.sources.tables import read_parquet_as_table
from pagetide.streaming.monitors import MONITORS

QUESTIONS = {
    "pages-by-hour": ServingTables.pages_by_hour,
    "bot-pages-by-domain": ServingTables.bot_pages_by_domain,
    "top-users": ServingTables.top_users,
    "active-users": ServingTables.active_users,
    "active-users-total": ServingTables.active_users_total,
    "report-documents": ServingTables.report_documents,
    "domains": ServingTables.domains,
    "pages-by-user": ServingTables.pages_by_user,
    "articles-count": ServingTables.articles_count,
    "page": ServingTables.page,
}
ANSWERS = {
    "lookups": ServingTables.lookup_answers,
    "active-users": ServingTables.activity_answers,
}

# Argument parsers by parameter type, and the parameters injected by the handlers.
_ARGUMENT_PARSERS = {datetime: moment, int: int, str: str}
_INJECTED_PARAMS = ("self", "spark", "data_dir")


def add_commands(subparsers: Commands) -> None:
    """Register the query subcommands."""
    ask_parser = subparsers.add_parser("ask", help="Ask the serving tables a question.")
    ask_subparsers = ask_parser.add_subparsers(required=True, metavar="QUESTION")
    for name, method in QUESTIONS.items():
        add_tables_option(_add_function_command(ask_subparsers, name, ask, method))

    parser = add_command(subparsers, "answer", answer)
    parser.add_argument("kind", choices=ANSWERS, metavar="KIND", help="%(choices)s")
    parser.add_argument(
        "--requests", required=True, metavar="PATH", help="the logged requests"
    )
    add_tables_option(parser)
    add_output_option(parser)

    query_parser = subparsers.add_parser(
        "query", help="Run a query over the tables of a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in get_queries().items():
        parser = _add_function_command(query_subparsers, name, query, function)
        parser.add_argument(
            "--data", required=True, metavar="PATH", help="the data folder"
        )

    parser = add_command(subparsers, "show", show)
    parser.add_argument(
        "name", choices=[*VIEWS_BY_NAME, *MONITORS], metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--rows", type=int, help="only this many rows, whichever are read first"
    )
    add_tables_option(parser)
    add_output_option(parser)


def ask(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the selected query against the serving tables."""
    return arguments.function(
        ServingTables(spark, arguments.tables), **_get_parameter_values(arguments)
    )


def answer(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Build JSON responses for all logged requests from the serving tables."""
    requests = read_parquet_as_table(spark, arguments.requests, "api_requests")
    return ANSWERS[arguments.kind](ServingTables(spark, arguments.tables), requests)


def query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the selected query against the data directory."""
    return arguments.function(spark, arguments.data, **_get_parameter_values(arguments))


def show(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show a serving table or a monitor's output."""
    if arguments.name in MONITORS:
        df = MONITORS[arguments.name].read(spark, arguments.tables)
    else:
        df = read_stored_view(spark, arguments.tables, VIEWS_BY_NAME[arguments.name])
    return df if arguments.rows is None else lookups.preview_table(df, arguments.rows)


def _add_function_command(
    subparsers: Commands,
    name: str,
    handler: Handler,
    function: Callable[..., DataFrame],
) -> ArgumentParser:
    """Register a subcommand from the signature of ``function``. Datetimes with no default use the current time."""
    parser = add_command(subparsers, name, handler, inspect.getdoc(function))
    type_hints = get_type_hints(function)
    parameters = [
        p
        for p in inspect.signature(function).parameters.values()
        if p.name not in _INJECTED_PARAMS
    ]
    for parameter in parameters:
        param_type = type_hints[parameter.name]
        default = parameter.default
        if default is parameter.empty and param_type is datetime:
            default = datetime.now(UTC)
        if default is parameter.empty:
            parser.add_argument(parameter.name, type=_ARGUMENT_PARSERS[param_type])
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=_ARGUMENT_PARSERS[param_type],
                default=default,
                help="default: %(default)s",
            )
    add_output_option(parser)
    parser.set_defaults(
        function=function, parameters=[parameter.name for parameter in parameters]
    )
    return parser


def _get_parameter_values(arguments: Namespace) -> dict[str, object]:
    return {name: getattr(arguments, name) for name in arguments.parameters}
