"""The ``pagetide`` CLI: run streaming and maintenance jobs, and query tables."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from pagetide.cli import questions, streams, upkeep
from pagetide.session import build_session

# Printed rows are collected to the driver, so larger results must be written to a directory.
MAX_PRINTED_ROWS = 100_000


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using ``spark`` if provided, otherwise a session configured by spark-submit."""
    parser = ArgumentParser(
        prog="pagetide", description="Ingest, serve and analyse page-creation events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, upkeep, questions):
        module.add_commands(subparsers)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    result = arguments.handler(
        spark or build_session(f"pagetide {arguments.command}"), arguments
    )
    if result is not None:
        _write_result(result, arguments.output)


def _write_result(result: DataFrame, output: str | None) -> None:
    """Write the result to a new Parquet directory, or print it as JSON lines if within ``MAX_PRINTED_ROWS``."""
    if output:
        result.write.parquet(output)
        return
    json_lines = result.select(
        to_json(struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    )
    rows = json_lines.take(MAX_PRINTED_ROWS + 1)
    if len(rows) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"pagetide: error: the result has over {MAX_PRINTED_ROWS:,} rows; write it with --output"
        )
    for (line,) in rows:
        print(line)
