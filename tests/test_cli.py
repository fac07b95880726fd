"""End-to-end CLI tests, from feed ingestion to query responses."""

from __future__ import annotations

import json
import shlex

import pyarrow.parquet as pq
import pytest

from pagetide import cli
from pagetide.catalog import get_queries
from pagetide.cli import main, streams
from pagetide.sinks.connectors import ConnectorTable
from tests.awkward_data import write_tables
from tests.support import NOON, at, message, make_raw_message


@pytest.fixture
def pagetide(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns stdout lines, parsing JSON objects."""
    frames = [
        json.dumps(make_raw_message(page_id=1)),
        json.dumps(make_raw_message("b", page_id=2)),
        "made-up junk",
    ]
    write_tables(
        tmp_path,
        {
            "feed_frames": [
                (seq, NOON, "message", data) for seq, data in enumerate(frames)
            ],
            "input_log": [
                (0, offset, NOON, data.encode()) for offset, data in enumerate(frames)
            ],
            "processed_log": [
                (0, 0, NOON, json.dumps(message(created_at=NOON.isoformat())).encode())
            ],
            "api_requests": [(1, NOON, "page", "p"), (2, NOON, "page", "q")],
            "page_events": [
                (n, NOON, at(hours=n), "a", "1", "Ann", False, f"landed-{n}", "Old")
                for n in (0, 1)
            ],
        },
    )

    def run_command(command):
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)], spark)
        return [
            json.loads(line) if line.startswith("{") else line
            for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.mark.parametrize("source", ["--forwarded ~/raw", "--source ~/copy"])
def test_pipeline_end_to_end(pagetide, source):
    pagetide(
        "forward --frames ~/feed_frames.parquet --target ~/raw --relay ~/copy --checkpoint ~/c/forward"
    )
    pagetide(f"ingest {source} --target ~/processed --checkpoint ~/c/ingest")
    pagetide(
        "aggregate --source ~/processed --history ~/page_events.parquet --tables ~/t --checkpoint ~/c/aggregate"
    )

    assert pagetide("ask articles-count a --tables ~/t") == [
        {"domain": "a", "article_count": 3}
    ]
    assert pagetide(
        "ask pages-by-hour --tables ~/t --as-of 2024-01-15T16:30+02:00 --hours 1"
    ) == [
        {
            "hour_start": "2024-01-15T12:00:00.000Z",
            "time_start": "12:00",
            "time_end": "13:00",
            "statistics": [{"a": 2}, {"b": 1}],
        }
    ]
    assert [
        row["slot"] for row in pagetide("show pages_by_user --tables ~/t --rows 2")
    ] == [1, 2]


def test_backfill_reprocess_and_compact_table(pagetide):
    table_args = "--tables ~/t --only pages_per_domain_by_hour"
    source_args = "--history ~/page_events.parquet --source ~/processed_log.parquet"
    pagetide(f"backfill --history ~/page_events.parquet {table_args}")
    assert pagetide(f"verify {source_args} {table_args}")[0]["differing"] == 1

    pagetide(
        f"reprocess {source_args} {table_args} --start 2024-01-15T12:00 --end 2024-01-15T13:00"
    )
    assert len(pagetide(f"compact {table_args}")) == 2
    assert pagetide(f"verify {source_args} {table_args}")[0]["differing"] == 0
    assert pagetide(f"status {table_args}")[0]["counted_events"] == 3


@pytest.mark.parametrize(
    "mistake", ["--history ~/processed_log.parquet", "--source ~/page_events.parquet"]
)
def test_backfill_rejects_wrong_schema_and_leaves_table_unchanged(pagetide, mistake):
    table_args = "--tables ~/t --only page_by_id"
    pagetide(f"backfill --history ~/page_events.parquet {table_args}")
    with pytest.raises(ValueError, match="it lacks"):
        pagetide(f"backfill {mistake} {table_args}")
    assert pagetide(f"status {table_args}")[0]["row_count"] == 2


def test_stream_does_not_double_count_backfilled_history(pagetide):
    table_args = "--tables ~/t --only page_count_by_domain"
    for _ in range(2):
        pagetide(f"backfill --history ~/page_events.parquet {table_args}")
    pagetide(
        f"aggregate --history ~/page_events.parquet --source ~/processed_log.parquet {table_args} --checkpoint ~/c"
    )
    assert pagetide(f"status {table_args}")[0]["counted_events"] == 3


def test_landed_log_supports_backfill_reprocess_verify_and_lookups(pagetide):
    pagetide("land --source ~/processed_log.parquet --target ~/landed")
    pagetide("backfill --history ~/landed --tables ~/t")
    reprocess_args = (
        "--only user_activity --start 2024-01-15T12:00 --end 2024-01-15T13:00"
    )
    pagetide(f"reprocess --history ~/landed --tables ~/t {reprocess_args}")
    for name, *counts in map(
        dict.values, pagetide("verify --history ~/landed --tables ~/t")
    ):
        assert counts == [0 if name.startswith("bot_") else 1, 0, 0, 0]
    (page,) = pagetide("ask page p --tables ~/t")
    assert page == {"page_id": "p", "found": True, "domain": "a", "page_title": "Title"}
    responses = pagetide(
        "answer lookups --requests ~/api_requests.parquet --tables ~/t"
    )
    assert {row["path_key"]: row["response"] for row in responses} == {
        "p": '{"page_id":"p","domain":"a","page_title":"Title"}',
        "q": '{"error":"Page not found"}',
    }


def test_query_exits_when_result_exceeds_print_limit(pagetide, monkeypatch):
    monkeypatch.setattr(cli, "MAX_PRINTED_ROWS", 1)
    with pytest.raises(SystemExit, match="--output"):
        pagetide("query view_page_by_id --data ~")


def test_republish_land_and_validate_logs(pagetide, tmp_path, caplog):
    pagetide("republish --history ~/page_events.parquet --target ~/republished")
    pagetide("land --source ~/republished --target ~/landed")
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("landed/**/section=events/*.parquet")
        )
        == 2
    )
    pagetide("validate --source ~/input_log.parquet --target ~/quarantine")
    assert "accepted 2 raw records and quarantined 1" in caplog.text


def test_monitors_run_concurrently(pagetide):
    pagetide(
        "monitor leaderboard sliding-counts --source ~/processed_log.parquet --tables ~/t --checkpoint ~/c"
    )
    assert [row["user_id"] for row in pagetide("show leaderboard --tables ~/t")] == [
        "1"
    ]
    assert len(pagetide("show sliding-counts --tables ~/t")) == 6


def test_publish_writes_selected_tables_to_keyspace(pagetide, tmp_path, monkeypatch):
    def fake_cassandra_table(keyspace, table):
        return ConnectorTable("parquet", {"path": str(tmp_path / keyspace / table)})

    monkeypatch.setattr(streams, "cassandra_table", fake_cassandra_table)
    table_args = "--only page_count_by_domain user_activity pages_by_user"
    pagetide(
        f"publish --source ~/processed_log.parquet --keyspace pages {table_args} --lateness 60 --checkpoint ~/c"
    )
    assert pq.read_table(tmp_path / "pages/page_count_by_domain").to_pylist() == [
        {"domain": "a", "page_count": 1}
    ]
    assert pq.read_table(tmp_path / "pages/user_activity")[
        "page_count"
    ].to_pylist() == [1]
    assert pq.read_table(tmp_path / "pages/pages_by_user")["page_id"].to_pylist() == [
        "p"
    ]
    assert (tmp_path / "c/user_activity/state").exists() and not (
        tmp_path / "c/pages_by_user/state"
    ).exists()


def test_query_accepts_parameters_and_writes_to_output_dir(pagetide, tmp_path):
    assert (
        pagetide(
            "query serve_top_users --data ~ --as-of 2024-01-15T15:00 --hours 1 --output ~/result"
        )
        == []
    )
    assert pq.read_table(tmp_path / "result")["pages_created"].to_pylist() == [1]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_queries()) <= set(capsys.readouterr().out.split())


def test_backfill_requires_history_or_source(pagetide):
    with pytest.raises(SystemExit, match="--history or --source"):
        pagetide("backfill --tables ~/t")
