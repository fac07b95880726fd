"""Query catalog: look up queries by name, along with their reference SQL where available.

A query is a public function in a package's ``queries`` module. It takes a SparkSession and a data
directory, and returns a DataFrame.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable, Sequence
from importlib import resources

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "plans",
    "streaming",
    "serving",
    "maintenance",
    "quality",
    "analytics",
    "models",
)

# Decoded input tables, available to the reference SQL as CTEs.
_DECODED_INPUTS = ("routed_frames", "raw_messages", "logged_events")


def get_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries in ``packages``, keyed by name. Defaults to all event-processing packages."""
    modules = [
        importlib.import_module(f"pagetide.{package}.queries") for package in packages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL that computes the expected result of ``query`` from the input tables, or ``None``.

    Reference SQL favours obvious correctness over performance. Tests compare each query against its reference.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{(resources.files('pagetide.sources') / 'sql' / f'{name}.sql').read_text(encoding='utf-8')})"
        for name in _DECODED_INPUTS
        if re.search(rf"\b{name}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
