"""Test the physical plan properties that queries need in order to scale on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from pagetide.catalog import get_queries
from pagetide.ingest.validation import with_rejection_reason
from pagetide.plans.stored import reconcile_tables
from pagetide.plans.views import BOT_PAGES_PER_DOMAIN, DOMAINS, prefilter_events
from pagetide.sources.logs import input_log, processed_log
from pagetide.sources.messages import normalize_landed_events, logged_events
from pagetide.sources.tables import page_events
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views
from pagetide.workspace import SHARED_DIR_SETTING, materialize, get_shared_dir
from tests.support import get_physical_plan, collect_rows, written_plans


@pytest.fixture
def plan(spark, awkward):
    return lambda name: get_physical_plan(get_queries()[name](spark, str(awkward)))


@pytest.mark.parametrize(
    "name",
    [
        "serve_pages_by_hour",
        "serve_bot_pages_by_domain",
        "serve_top_users",
        "serve_active_users_total",
    ],
)
def test_report_period_filter_is_pushed_down_to_file_scan(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_ts.*LessThan\(created_ts",
        plan(name),
    )


@pytest.mark.parametrize(
    "name",
    ["serve_top_users", "serve_domains", "serve_articles_count", "activity_rollup"],
)
def test_unused_page_title_column_is_pruned(plan, name):
    assert "page_title" not in plan(name)


@pytest.mark.parametrize(
    "name", ["view_top_users_hourly", "view_pages_by_user", "view_page_by_id"]
)
def test_serving_table_uses_single_shuffle_with_partial_aggregation(plan, name):
    nodes = re.findall(
        r"^\(\d+\) (Exchange|\w+Aggregate|Window)", plan(name), re.MULTILINE
    )
    assert [node.endswith("Aggregate") for node in nodes] == [True, False, True]


def test_domains_prefilter_keeps_one_event_per_domain_without_sort_aggregate(
    spark, awkward
):
    prefiltered_df = prefilter_events(
        normalize_landed_events(page_events(spark, str(awkward))), DOMAINS
    )
    assert "SortAggregate" not in get_physical_plan(prefiltered_df)
    assert (
        prefiltered_df.count() == prefiltered_df.select("domain").distinct().count() > 1
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("serve_active_users", r"GreaterThanOrEqual\(created_ts.*LessThan\(created_ts"),
        ("serve_pages_by_user", r"IsNotNull\(user_id"),
    ],
)
def test_request_log_query_scans_events_once(plan, name, pushed):
    with written_plans() as captured_plans:
        assert "page_events" not in plan(name)
    (scan,) = re.findall("FileScan.*page_events.*", "\n".join(captured_plans))
    assert re.search(f"PushedFilters: .*{pushed}", scan)


def test_filters_do_not_reparse_message_json(spark, awkward):
    counts_df = BOT_PAGES_PER_DOMAIN.compute(
        logged_events(processed_log(str(awkward)).read(spark))
    )
    rejected_df = with_rejection_reason(input_log(str(awkward)).read(spark)).filter(
        "reason IS NOT NULL"
    )
    for df in (counts_df, rejected_df):
        parse_nodes = [
            node for node in get_physical_plan(df).split("\n\n") if "from_json" in node
        ]
        assert [
            node.split()[1] for node in parse_nodes if "StructField(items" in node
        ] == ["Project"]
        assert "Filter" not in [node.split()[1] for node in parse_nodes]


def test_materialize_truncates_lineage_using_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(urlparse(get_shared_dir(spark)).path in file for file in files)


def test_shared_dir_never_falls_back_to_local_path_on_cluster():
    def make_stub_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_stub_session("yarn", {SHARED_DIR_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    assert get_shared_dir(make_stub_session("local[8]", {})).startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
            get_shared_dir(make_stub_session(master, {}))


def test_tables_are_correct_after_read_task_retries(spark, awkward, tmp_path):
    @udf("bigint", useArrow=False)
    def fail_on_first_attempt(offset):
        if TaskContext.get().attemptNumber() == 0 and offset % 10 == 9:
            raise OSError("this executor is going away")
        return offset

    log = processed_log(str(awkward))
    records_df = log.stream(spark).withColumn(
        "log_offset", fail_on_first_attempt("log_offset")
    )
    await_all(start_views(records_df, str(tmp_path), Run(str(tmp_path / "checkpoint"))))
    for _, match_count, *mismatch_counts in collect_rows(
        reconcile_tables(logged_events(log.read(spark)), str(tmp_path))
    ):
        assert match_count > 0 and mismatch_counts == [0, 0, 0]
