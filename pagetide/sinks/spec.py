"""Keyed table definitions: schema, primary key and the merge rule for duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Metadata columns that a table maintains automatically if its schema declares them.
REVISION_COLUMN = "revision"
TOMBSTONE_COLUMN = "removed"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table with one row per ``key``.

    When rows share a key, their ``summed`` columns are summed. All other columns come from a single
    row, nulls included: the first or last (``keep``) by the ``order`` column. Without ``keep``, they
    must be functionally dependent on the key. The merge rule is associative, so the result does not
    depend on batch boundaries.

    ``time`` is the timestamp column used for partitioning, and ``folder_per`` is the partition
    granularity. ``required`` is a key column that must not be null: rows where it is null are
    merged as usual but excluded from reads.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    summed: tuple[str, ...] = ()
    keep: Literal["first", "last"] | None = None
    order: str = "arrival"
    time: str | None = None
    folder_per: Literal["day", "month"] = "month"
    required: str | None = None

    def overwriting(self) -> TableSpec:
        """Return a copy of this spec with last-write-wins semantics and support for deletes."""
        columns_with_metadata = {
            **self.columns,
            REVISION_COLUMN: "bigint",
            TOMBSTONE_COLUMN: "boolean",
        }
        return replace(
            self,
            columns=columns_with_metadata,
            summed=(),
            keep="last",
            order=REVISION_COLUMN,
        )

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def grouping(self) -> tuple[str, ...]:
        """The key columns, most granular first. Spark sorts fastest on a high-cardinality leading column."""
        return self.key[::-1]

    def merge(self, rows: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame to one row per key.

        This is a single aggregation, so hot keys are partially aggregated in each task before the shuffle.
        """
        value_columns = [
            name for name in self.columns if name not in (*self.key, *self.summed)
        ]
        sum_exprs = [F.sum(name).alias(name) for name in self.summed]
        if self.keep:
            sort_struct = struct(
                self.order, *(name for name in value_columns if name != self.order)
            )
            selected_row = (
                F.min(sort_struct) if self.keep == "first" else F.max(sort_struct)
            )
            merged = (
                rows.groupBy(*self.grouping)
                .agg(selected_row.alias("kept"), *sum_exprs)
                .select("*", "kept.*")
            )
        elif sum_exprs or value_columns:
            merged = rows.groupBy(*self.grouping).agg(
                *sum_exprs, *(F.max(name).alias(name) for name in value_columns)
            )
        else:
            merged = rows.select(*self.key).distinct()
        return merged.select(*self.columns)
