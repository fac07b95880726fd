"""Test keyed table merge semantics and behaviour under retries, failed writes and concurrent writers."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagetide.functions.times import HOUR, TimeRange
from pagetide.operators.ranges import build_day_overlap_filter
from pagetide.sinks import keyed
from pagetide.sinks.commits import TableDirectory, WriteId
from pagetide.sinks.connectors import ConnectorTable, cassandra_table
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from tests.support import (
    NOON,
    at,
    as_multiset,
    failing,
    make_df,
    get_physical_plan,
    collect_rows,
    setting,
)

COUNTS_SPEC = TableSpec(
    "counts",
    {"hour": "timestamp", "key": "string", "n": "bigint"},
    key=("hour", "key"),
    summed=("n",),
    time="hour",
)
VALUES_SPEC = TableSpec(
    "values",
    {"key": "string", "value": "string", "arrival": "int"},
    key=("key",),
    keep="last",
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), COUNTS_SPEC)


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS_SPEC.schema, rows)


def test_nonexistent_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == list(COUNTS_SPEC.columns.items())
    assert collect_rows(table.read()) == []


def test_upsert_sums_counts_and_skips_duplicate_write_ids(table, counts):
    table.upsert(
        counts((NOON, "a", 1), (NOON, "a", 2), (NOON, None, 1)), WriteId("stream", 0)
    )
    table.upsert(counts((NOON, "a", 10), (NOON, None, 1)), WriteId("stream", 1))
    for batch_id in (0, 1):
        table.upsert(counts((NOON, "a", 1_000)), WriteId("stream", batch_id))
    table.upsert(counts((NOON, "a", 100)), WriteId("another stream", 0))
    assert as_multiset(table.read()) == as_multiset([(NOON, "a", 113), (NOON, None, 2)])


@pytest.mark.parametrize(
    ("keep", "kept"), [("first", ("k", "first", 1)), ("last", ("k", None, 3))]
)
def test_upsert_deduplicates_by_arrival_regardless_of_write_order(
    spark, tmp_path, keep, kept
):
    table = KeyedTable(spark, str(tmp_path), replace(VALUES_SPEC, keep=keep))
    for batch_id, row in enumerate(
        [("k", None, 3), ("k", "first", 1), ("k", "second", 2)]
    ):
        table.upsert(
            make_df(spark, VALUES_SPEC.schema, [row]), WriteId("stream", batch_id)
        )
    assert collect_rows(table.read()) == [kept]


def test_tombstones_survive_compaction_and_deleted_keys_can_be_reinserted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_WIDTH", 2)
    table = KeyedTable(
        spark,
        str(tmp_path),
        TableSpec("t", {"key": "string", "n": "int"}, ("key",)).overwriting(),
    )
    schema = "key string, n int, removed boolean"
    table.replace(
        make_df(
            spark, schema, [("gone", 1, False), ("back", 1, False), ("kept", 9, False)]
        )
    )
    table.upsert(
        make_df(spark, schema, [("gone", None, True), ("back", None, True)]),
        WriteId("stream", 0),
    )
    table.upsert(
        make_df(spark, schema, [("back", 2, False), ("kept", 3, False)]),
        WriteId("stream", 1),
    )
    assert as_multiset(table.read()) == as_multiset([("back", 2), ("kept", 3)])


@pytest.mark.parametrize("method", ["upsert", "load", "insert_absent", "replace"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, counts, method):
    table.replace(counts((NOON, "old", 1)))
    with pytest.raises(Exception, match="interrupted"):
        getattr(table, method)(failing(counts((NOON, "new", 2))), WriteId("load"))
    assert collect_rows(table.read()) == [(NOON, "old", 1)]

    getattr(table, method)(counts((NOON, "new", 2)), WriteId("load"))
    assert (NOON, "new", 2) in collect_rows(table.read())


def test_uncommitted_files_are_ignored_and_listed_as_unused(table, counts):
    table.replace(counts((NOON, "old", 1)))
    orphan_part = table.folder.write_part(counts((NOON, "new", 2)))
    assert collect_rows(table.read()) == [(NOON, "old", 1)]
    assert table.folder.unused_folders() == [table.folder.part_path(orphan_part)]


def test_reader_snapshot_is_isolated_from_replace(table, counts):
    table.replace(counts((NOON, "old", 1)))
    snapshot_df = table.read()
    table.replace(counts((NOON, "new", 2)))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(NOON, "old", 1)],
        [(NOON, "new", 2)],
    )


def test_finds_latest_commit_and_rejects_conflicting_commit(spark, tmp_path):
    table_dir = TableDirectory(spark, str(tmp_path))
    for version in range(10):
        base_commit = table_dir.latest()
        assert base_commit.version == version
        table_dir.commit(base_commit, [])
    with pytest.raises(FileExistsError):
        table_dir.commit(base_commit, [])


def test_insert_absent_skips_existing_keys_and_reads_without_shuffle(table, counts):
    table.replace(counts((NOON, "a", 1), (NOON, None, 1)))
    table.insert_absent(
        counts((NOON, "a", 5), (NOON, None, 5), (NOON, "A", 5)), WriteId("load")
    )
    assert as_multiset(table.read()) == as_multiset(
        [(NOON, "a", 1), (NOON, None, 1), (NOON, "A", 5)]
    )
    assert "Exchange" not in get_physical_plan(table.read())


def test_upserts_trigger_auto_compaction(table, counts, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_WIDTH", 2)
    for batch_id in range(5):
        table.upsert(counts((NOON, "a", 1)), WriteId("stream", batch_id))
    assert [part.level for part in table.folder.latest().parts] == [2, 0]
    assert collect_rows(table.read()) == [(NOON, "a", 5)]


def test_auto_compaction_skips_top_level_parts(table, counts, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_WIDTH", 2)
    monkeypatch.setattr(keyed, "TOP_LEVEL", 1)
    for batch_id in range(4):
        table.upsert(counts((NOON, "a", 1)), WriteId("stream", batch_id))
    assert [part.level for part in table.folder.latest().parts] == [1, 1]
    assert collect_rows(table.read()) == [(NOON, "a", 4)]


def test_rebuilt_and_compacted_parts_are_range_partitioned_by_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_WIDTH", 2)
    table = KeyedTable(spark, str(tmp_path), VALUES_SPEC)
    df = spark.range(2_000).selectExpr(
        "md5(string(id)) AS key", "'v' AS value", "id AS arrival"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        table.rebuild(df)
        for batch_id in range(2):
            table.upsert(df, WriteId("stream", batch_id))
    parts = table.folder.latest().parts
    assert [part.level for part in parts] == [None, 1]
    for part in parts:
        files = Path(table.folder.part_path(part.folder)).glob("*.parquet")
        keys_per_file = sorted(pq.read_table(file)["key"].to_pylist() for file in files)
        assert len(keys_per_file) > 1 and all(
            max(low) < min(high) for low, high in pairwise(keys_per_file)
        )


def test_compaction_preserves_data_and_committed_write_ids(table, counts):
    for batch_id in range(2):
        table.upsert(
            counts((NOON, "a", 1), (None, "a", 1)), WriteId("stream", batch_id)
        )
    table.compact()
    table.upsert(counts((NOON, "a", 1)), WriteId("stream", 1))
    assert as_multiset(table.read()) == as_multiset([(NOON, "a", 2), (None, "a", 2)])
    assert "Exchange" not in get_physical_plan(table.read())


def test_replace_period_overwrites_only_target_hours_and_merges_later_upserts(
    table, counts
):
    table.replace(
        counts(*((at(hours=hours), "a", 1) for hours in (-1, 0, 1, 2)), (None, "a", 1))
    )
    for _ in range(2):
        table.replace_period(
            counts((NOON, "a", 5), (at(hours=2), "a", 5)), TimeRange(NOON, at(hours=2))
        )
    table.upsert(counts((NOON, "a", 1)), WriteId("stream"))
    assert as_multiset(table.read()) == as_multiset(
        [(at(hours=-1), "a", 1), (NOON, "a", 6), (at(hours=2), "a", 1), (None, "a", 1)]
    )


@pytest.mark.parametrize(
    ("span", "wanted", "other"),
    [("day", "2024-01-15", "2024-02-04"), ("month", "2024-01-01", "2024-02-01")],
)
def test_hourly_rows_are_partitioned_by_date_and_sorted_by_key(
    spark, tmp_path, counts, span, wanted, other
):
    table = KeyedTable(spark, str(tmp_path), replace(COUNTS_SPEC, folder_per=span))
    table.replace(
        counts(*((at(hours=hours), key, 1) for hours in (1, 0, 480) for key in "cab"))
    )
    assert pq.read_table(next(tmp_path.rglob(f"{span}={wanted}/*.parquet")))[
        "key"
    ].to_pylist() == list("abcabc")

    # Corrupt the other partition's file to verify that the read prunes it.
    next(tmp_path.rglob(f"{span}={other}/*.parquet")).write_bytes(b"junk")
    assert as_multiset(table.read(TimeRange(NOON, at(hours=1)))) == as_multiset(
        (NOON, key, 1) for key in "abc"
    )


def test_read_merges_only_overlapping_day_partitions(
    spark, tmp_path, counts, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), replace(COUNTS_SPEC, folder_per="day"))
    for batch_id, days in enumerate([(0, 1, 2), (2, 3)]):
        table.load(
            counts(*((at(days=day), "a", 1) for day in days), (None, "a", 1)),
            WriteId("load", batch_id),
        )
    table.upsert(counts((at(days=1), "a", 1), (at(days=4), "a", 1)), WriteId("stream"))
    totals = [(at(days=day), "a", n) for day, n in enumerate([1, 2, 2, 1, 1])]

    merge_inputs, original_merge = [], TableSpec.merge
    monkeypatch.setattr(
        TableSpec,
        "merge",
        lambda spec, df: merge_inputs.append(df) or original_merge(spec, df),
    )
    assert as_multiset(table.read()) == as_multiset([*totals, (None, "a", 2)])
    (merge_input_df,) = merge_inputs
    assert {hour for hour, *_ in collect_rows(merge_input_df)} == {
        at(days=1),
        at(days=2),
        at(days=4),
        None,
    }
    assert re.search(r"PartitionFilters: \[.*day", get_physical_plan(merge_input_df))

    table.compact()
    assert as_multiset(table.read()) == as_multiset([*totals, (None, "a", 2)])


def test_read_narrowed_merges_requested_keys_and_rejects_non_key_columns(
    spark, table, counts
):
    for batch_id in range(2):
        table.upsert(
            counts((NOON, "a", 1), (NOON, "b", 1)), WriteId("stream", batch_id)
        )
    assert collect_rows(
        table.read_narrowed(make_df(spark, "key string", [("a",)]))
    ) == [(NOON, "a", 2)]
    with pytest.raises(ValueError, match="not in the key"):
        table.read_narrowed(make_df(spark, "n bigint", [(1,)]))


def test_day_overlap_filter_prunes_partitions(spark, tmp_path, counts):
    table = KeyedTable(spark, str(tmp_path), replace(COUNTS_SPEC, folder_per="day"))
    table.replace(counts(*((at(days=days), "a", 1) for days in (-9, 0, 5, 9, 20))))
    batch_df = counts((NOON, "a", 1), (at(days=9), "a", 1))
    # Corrupt the files in the other day partitions to verify that the read prunes them.
    for day in ("2024-01-06", "2024-01-20", "2024-02-04"):
        next(tmp_path.rglob(f"day={day}/*.parquet")).write_bytes(b"junk")
    pruned_df = table.read_narrowed(
        batch_df.select("key"),
        build_day_overlap_filter(batch_df, "hour", HOUR, "hour", "hour", "day"),
    )
    assert re.search(r"PartitionFilters: \[.*day", get_physical_plan(pruned_df))
    assert as_multiset(pruned_df) == as_multiset(batch_df)


def test_connector_table_appends_using_configured_format(spark, tmp_path, counts):
    ConnectorTable("json", {"path": str(tmp_path)}).upsert(
        counts((NOON, "a", 1)), WriteId("stream")
    )
    assert collect_rows(spark.read.schema(COUNTS_SPEC.schema).json(str(tmp_path))) == [
        (NOON, "a", 1)
    ]
    assert cassandra_table("pages", "domains").options == {
        "keyspace": "pages",
        "table": "domains",
    }
