"""Keyed Parquet tables whose upsert cost scales with the size of the change, not of the table.

Tables are merge-on-read: an upsert writes only its own rows, one per key, and a read applies the
table's merge rule across the parts. Key filters are pushed down to the scan, and a day or month
partition that exists in only one part skips the merge. Recent parts are compacted automatically to
limit read amplification. Older ones are compacted by :meth:`KeyedTable.compact`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc

from pagetide.functions.times import (
    MICROSECOND,
    TimeRange,
    to_utc_date,
    from_micros,
    timestamp_literal,
    to_micros,
)
from pagetide.operators.joins import semi_join
from pagetide.sinks.commits import Commit, Part, TableDirectory, WriteId
from pagetide.sinks.spec import TOMBSTONE_COLUMN, REVISION_COLUMN, TableSpec

# Number of parts at one level that triggers compaction into a single part at the next level.
FOLD_WIDTH = 8
# Automatic compaction stops at this level, so the data a batch may rewrite does not grow with the table's age.
TOP_LEVEL = 3


class KeyedTable:
    """A table defined by ``spec`` and stored at ``<root>/<spec.name>``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spec = spec
        self.folder = TableDirectory(spark, f"{root.rstrip('/')}/{spec.name}")
        self._spark = spark

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.folder.latest().version > 0

    def read(self, period: TimeRange | None = None) -> DataFrame:
        """Read the current snapshot, one row per key. ``period`` filters by time and prunes partitions."""
        return self._for_readers(self._merged(self.folder.latest().parts, period))

    def read_narrowed(
        self, wanted: DataFrame, where: Column | str = "true"
    ) -> DataFrame:
        """Read the rows that match a row of ``wanted``, whose columns must be key columns.

        The semi join runs before the merge. ``where`` is applied at the scan and may reference the partition
        column. If it matches any write of a key, it must also match that key's latest write.
        """
        if non_key_columns := set(wanted.columns) - set(self.spec.key):
            raise ValueError(
                f"{sorted(non_key_columns)} are not in the key of {self.spec.name}"
            )
        parts = self.folder.latest().parts
        return self._for_readers(
            self._across_writes(semi_join(self._written(parts, where), wanted), parts)
        )

    def read_set_aside(self) -> DataFrame:
        """Read the rows that :meth:`read` excludes because their ``required`` key column is null."""
        rows = self._merged(self.folder.latest().parts)
        return rows.filter(
            f"{self.spec.required} IS NULL" if self.spec.required else "false"
        )

    def upsert(self, rows: DataFrame, write_id: WriteId) -> None:
        """Merge ``rows`` into the table by key. This is a no-op if ``write_id`` is already committed.

        In an overwriting table, a row whose ``removed`` column is true is a tombstone that deletes its key.
        """
        commit = self.folder.latest()
        if not commit.includes(write_id):
            part = self._write(self._one_per_key(rows, commit), level=0)
            self._fold_recent(
                self.folder.commit(commit, [*commit.parts, part], write_id)
            )

    def load(self, rows: DataFrame, write_id: WriteId) -> None:
        """Bulk upsert ``rows`` directly into their final layout, exempt from automatic compaction."""
        commit = self.folder.latest()
        if not commit.includes(write_id):
            self.folder.commit(
                commit,
                [*commit.parts, self._write(self._one_per_key(rows, commit))],
                write_id,
            )

    def insert_absent(self, rows: DataFrame, write_id: WriteId) -> None:
        """Insert only rows with new keys. This scans the existing keys so that readers can skip a merge."""
        commit = self.folder.latest()
        if not commit.includes(write_id):
            existing = self._live(self._merged(commit.parts)).alias("present")
            join_condition = expr(
                " AND ".join(
                    f"offered.{name} <=> present.{name}" for name in self.spec.key
                )
            )
            new_rows = (
                self._one_per_key(rows, commit)
                .alias("offered")
                .join(existing, join_condition, "left_anti")
            )
            self.folder.commit(
                commit,
                [*commit.parts, replace(self._write(new_rows), only_new_keys=True)],
                write_id,
            )

    def replace(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        """Atomically overwrite the table. Readers see either the old rows or the new ones."""
        commit = self.folder.latest()
        if not commit.includes(write_id):
            self.folder.commit(
                commit, [self._write(self._one_per_key(rows, commit))], write_id
            )

    def rebuild(self, rows: DataFrame, loads: Sequence[WriteId] = ()) -> None:
        """Overwrite the table with ``rows``, which cover exactly ``loads``. Streaming progress is preserved."""
        commit = self.folder.latest()
        self.folder.commit(
            commit.with_loads(loads), [self._write(self._one_per_key(rows, commit))]
        )

    def replace_period(self, rows: DataFrame, period: TimeRange) -> None:
        """Overwrite ``period`` with the ``rows`` that fall within it. No other rows are read or rewritten."""
        commit = self.folder.latest()
        part = self._write(
            self._one_per_key(rows.filter(period.holds(self._time_column())), commit)
        )
        bounds = (to_micros(period.start), to_micros(period.end))
        masked_parts = [
            replace(old_part, hidden=[*old_part.hidden, bounds])
            for old_part in commit.parts
        ]
        self.folder.commit(commit, [*masked_parts, replace(part, only_new_keys=True)])

    def compact(self) -> None:
        """Compact all parts into one without changing the table's contents.

        Subsequent reads need no shuffle, and each file covers one time partition or one key range.
        """
        commit = self.folder.latest()
        self.folder.commit(
            commit, [self._write(self._live(self._merged(commit.parts)))]
        )

    def _one_per_key(self, rows: DataFrame, previous: Commit) -> DataFrame:
        if REVISION_COLUMN in self.spec.columns:
            is_tombstone = (
                col(TOMBSTONE_COLUMN)
                if TOMBSTONE_COLUMN in rows.columns
                else lit(False)
            )
            rows = rows.withColumns(
                {
                    REVISION_COLUMN: lit(previous.version + 1),
                    TOMBSTONE_COLUMN: is_tombstone,
                }
            )
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.spec.columns.items()
        ]
        return self.spec.merge(rows.selectExpr(*cast_exprs))

    def _fold_recent(self, commit: Commit) -> None:
        """Run tiered compaction on recent parts. Each row is rewritten once per level."""
        for level in range(TOP_LEVEL):
            level_parts = [part for part in commit.parts if part.level == level]
            if len(level_parts) >= FOLD_WIDTH:
                other_parts = [part for part in commit.parts if part not in level_parts]
                commit = self.folder.commit(
                    commit,
                    [*other_parts, self._write(self._merged(level_parts), level + 1)],
                )

    def _write(self, rows: DataFrame, level: int | None = None) -> Part:
        """Write ``rows`` as a new part, sorted by key.

        Except for a single small upsert (level 0), rows are partitioned by day or month, or range-partitioned
        by key if the table has no time column. Both layouts let a lookup skip nearly all files.
        """
        partition_column = self.spec.folder_per
        if self.spec.time:
            rows = rows.withColumn(partition_column, self._span_of(self.spec.time))
        elif level != 0:
            rows = rows.repartitionByRange(*self.spec.key)
        if not self.spec.time or level == 0:
            return Part(
                self.folder.write_part(rows.sortWithinPartitions(*self.spec.key)), level
            )
        # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
        rebalanced = rows.hint("rebalance", partition_column).sortWithinPartitions(
            partition_column, *self.spec.key
        )
        return Part(self.folder.write_part(rebalanced, [partition_column]), level)

    def _for_readers(self, rows: DataFrame) -> DataFrame:
        valid_rows = (
            rows.filter(f"{self.spec.required} IS NOT NULL")
            if self.spec.required
            else rows
        )
        return self._live(valid_rows).drop(REVISION_COLUMN, TOMBSTONE_COLUMN)

    def _live(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(~col(TOMBSTONE_COLUMN))
            if TOMBSTONE_COLUMN in self.spec.columns
            else rows
        )

    def _merged(
        self, parts: Sequence[Part], period: TimeRange | None = None
    ) -> DataFrame:
        merge_free_partitions = [] if period else self._settled_spans(parts)
        if not merge_free_partitions:
            return self._across_writes(
                self._written(parts, self._within(period) if period else "true"), parts
            )
        skip_merge = (
            col(self.spec.folder_per)
            .cast("string")
            .isin(merge_free_partitions)
            .eqNullSafe(True)
        )
        return self._written(parts, skip_merge).union(
            self._across_writes(self._written(parts, ~skip_merge), parts)
        )

    def _settled_spans(self, parts: Sequence[Part]) -> list[str]:
        """Return the day or month partitions that need no merge because one partitioned part has all their rows."""
        if self.spec.time not in self.spec.key or not _may_have_duplicate_keys(parts):
            return []
        counts = Counter(
            value
            for part in parts
            if part.level != 0
            for value in self.folder.partition_values(part)
        )
        merge_free_partitions = {value for value, count in counts.items() if count == 1}
        if merge_free_partitions and (
            level0_dfs := [self._stored(part) for part in parts if part.level == 0]
        ):
            # Safe to collect: at most one row per calendar day.
            updated = (
                reduce(DataFrame.union, level0_dfs)
                .select(col(self.spec.folder_per).cast("string"))
                .distinct()
            )
            merge_free_partitions -= {value for (value,) in updated.collect()}
        return sorted(merge_free_partitions)

    def _across_writes(self, rows: DataFrame, parts: Sequence[Part]) -> DataFrame:
        """Merge rows across ``parts``. Keys are unique within a part, so map-side aggregation would not help."""
        if not _may_have_duplicate_keys(parts):
            return rows
        return self.spec.merge(rows.repartition(*self.spec.grouping))

    def _written(self, parts: Sequence[Part], where: Column | str) -> DataFrame:
        if not parts:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self.spec.columns.items()
            ]
            return self._spark.range(0).selectExpr(*null_exprs).filter("false")
        return reduce(
            DataFrame.union, [self._visible_rows(part, where) for part in parts]
        )

    def _stored(self, part: Part) -> DataFrame:
        column = self.spec.folder_per
        return self.folder.read_part(
            part,
            (
                f"{self.spec.schema}, {column} date"
                if self.spec.time
                else self.spec.schema
            ),
        )

    def _visible_rows(self, part: Part, where: Column | str) -> DataFrame:
        rows = self._stored(part)
        for start, end in part.hidden:
            is_overwritten = TimeRange(from_micros(start), from_micros(end)).holds(
                self._time_column()
            )
            rows = rows.filter(~is_overwritten | col(self._time_column()).isNull())
        return rows.filter(where).select(*self.spec.columns)

    def _within(self, period: TimeRange) -> Column:
        in_period = period.holds(self._time_column())
        first, last = (
            self._span_of(timestamp_literal(ts))
            for ts in (period.start, period.end - MICROSECOND)
        )
        return in_period & col(self.spec.folder_per).between(first, last)

    def _span_of(self, time: Column | str) -> Column:
        """Return the partition value for ``time``: its UTC date, truncated to the day or month."""
        return (
            to_utc_date(time)
            if self.spec.folder_per == "day"
            else trunc(to_utc_date(time), "month")
        )

    def _time_column(self) -> str:
        if self.spec.time not in self.spec.key:
            raise ValueError(f"{self.spec.name} is not keyed by time")
        return self.spec.time


def _may_have_duplicate_keys(parts: Sequence[Part]) -> bool:
    return not all(part.only_new_keys for part in parts[1:])
