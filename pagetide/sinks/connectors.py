"""External keyed stores accessed through Spark DataFrame connectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from pagetide.sinks.commits import WriteId


class KeyedStore(Protocol):
    """A table with upsert semantics: writing an existing key overwrites its row."""

    def upsert(self, df: DataFrame, write_id: WriteId) -> None:
        """Upsert the rows of ``df`` by key."""


@dataclass(frozen=True)
class ConnectorTable:
    """A connector-backed table where appends overwrite rows with the same primary key."""

    format: str
    options: Mapping[str, str]

    def upsert(self, df: DataFrame, write_id: WriteId) -> None:
        """Upsert ``df`` using append mode. Retries are idempotent, so ``write_id`` does not need to be tracked."""
        df.write.save(format=self.format, mode="append", **self.options)


def cassandra_table(keyspace: str, table: str) -> ConnectorTable:
    """Return a Cassandra table sink. Requires the Spark Cassandra connector and its connection settings."""
    return ConnectorTable(
        "org.apache.spark.sql.cassandra", {"keyspace": keyspace, "table": table}
    )
