"""Test that every streaming job produces correct tables after a stop, crash and restart.

The edge-case log (the ``awkward`` fixture) is delivered in two runs, out of arrival order. The
first run's batch is then uncommitted in the checkpoint, so the second run replays it.
"""

from __future__ import annotations

import shutil
from functools import partial

import pytest

from pagetide.catalog import get_queries, get_reference_sql
from pagetide.plans import views
from pagetide.plans.stored import summarize_tables
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.logs import ParquetLog
from pagetide.sources.tables import read_table
from pagetide.streaming.first_seen import read_new_creators, start_announcing_creators
from pagetide.streaming.monitors import MONITORS, Monitor
from pagetide.streaming.publish import get_published_spec, start_publishing
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views
from tests.support import (
    assert_same_result,
    uncommit_last_batch,
    run_sql,
    compute_in_parallel,
)

VIEWS = {
    "stream_pages_per_domain_by_hour": views.PAGES_PER_DOMAIN_BY_HOUR,
    "stream_bot_pages_per_domain": views.BOT_PAGES_PER_DOMAIN,
    "stream_top_users_hourly": views.TOP_USERS_HOURLY,
    "stream_domains": views.DOMAINS,
    "stream_pages_by_user": views.PAGES_BY_USER,
    "stream_page_count_by_domain": views.PAGE_COUNT_BY_DOMAIN,
    "stream_page_by_id": views.PAGE_BY_ID,
    "stream_user_activity": views.USER_ACTIVITY,
}
JOBS = {
    "stream_drop_replays": MONITORS["distinct-pages"],
    "stream_live_leaderboard": MONITORS["leaderboard"],
    "stream_recreated_titles": MONITORS["recreated-titles"],
    "stream_creation_sessions": MONITORS["sessions"],
    "stream_domain_silences": MONITORS["silences"],
    "stream_sliding_domain_counts": MONITORS["sliding-counts"],
}


@pytest.fixture(scope="module")
def with_a_crash(spark, awkward, tmp_path_factory):
    """Return a function that runs a job with a simulated crash and returns its table directory."""

    def run_with_crash(start_job):
        work_dir = tmp_path_factory.mktemp("recovery")
        (work_dir / "log").mkdir()
        for run_index, file in enumerate(
            sorted((awkward / "processed_log.parquet").iterdir())
        ):
            if run_index:
                uncommit_last_batch(work_dir / "checkpoint")
            shutil.copy(file, work_dir / "log")
            records_df = ParquetLog(str(work_dir / "log")).stream(spark)
            await_all(
                start_job(
                    records_df,
                    root=str(work_dir),
                    run=Run(str(work_dir / "checkpoint")),
                )
            )
        return str(work_dir)

    return run_with_crash


@pytest.fixture(scope="module")
def expected(awkward):
    return lambda name: run_sql(awkward, get_reference_sql(get_queries()[name]))


@pytest.fixture(scope="module")
def serving_tables(with_a_crash):
    return with_a_crash(start_views)


@pytest.fixture(scope="module")
def job_tables(request, with_a_crash):
    return compute_in_parallel(request, lambda name: with_a_crash(JOBS[name].start))


@pytest.fixture(scope="module")
def published_tables(request, with_a_crash):
    return compute_in_parallel(
        request, lambda name: with_a_crash(make_publishing_monitor(VIEWS[name]).start)
    )


def make_publishing_monitor(view):
    def get_store(spark, root):
        return KeyedTable(spark, root, get_published_spec(view))

    return Monitor(
        lambda records_df, root, run: start_publishing(
            records_df, view, get_store(records_df.sparkSession, root), run
        ),
        lambda spark, root: get_store(spark, root).read(),
    )


def test_serving_table_sizes_match_reference_after_crash(
    spark, serving_tables, expected
):
    assert_same_result(
        summarize_tables(spark, serving_tables), expected("maintain_all_views")
    )


@pytest.mark.parametrize("name", JOBS)
def test_monitor_matches_reference_after_crash(spark, job_tables, expected, name):
    assert_same_result(
        JOBS[name].read(spark, job_tables[name].result()), expected(name)
    )


def test_new_creators_match_reference_after_crash(
    spark, awkward, with_a_crash, expected
):
    user_pages_df = read_table(spark, str(awkward), "stored_user_pages")
    root = with_a_crash(partial(start_announcing_creators, user_pages=user_pages_df))
    assert_same_result(read_new_creators(spark, root), expected("stream_new_creators"))
