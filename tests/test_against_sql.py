"""Test that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

import inspect
import re

import pytest

from pagetide.catalog import get_queries, get_reference_sql
from pagetide.sources.tables import BATCH_BYTES_SETTING
from tests.support import (
    assert_same_result,
    get_physical_plan,
    run_sql,
    setting,
    compute_in_parallel,
    written_plans,
)

QUERIES = get_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"


def results(request, spark, data_dir, **options):
    def run_query(name):
        supported_options = options.keys() & inspect.signature(QUERIES[name]).parameters
        result = QUERIES[name](
            spark,
            str(data_dir),
            **{option: options[option] for option in supported_options},
        )
        assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result))
        return result.toArrow()

    with written_plans() as plans:
        futures = compute_in_parallel(request, run_query)
    assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, "".join(plans))
    return futures


@pytest.fixture(scope="module")
def on_samples(request, spark, samples):
    return results(request, spark, samples / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    """Run on edge-case data as if at scale: no auto-broadcast joins, and one file or 14 days per micro-batch."""
    with setting(spark, BATCH_BYTES_SETTING, 1), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        return results(request, spark, awkward, span_minutes=14 * 24 * 60)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return results(request, spark, empty)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_samples, samples, name):
    assert_same_result(
        on_samples[name].result(),
        run_sql(samples / "sf0.01", get_reference_sql(QUERIES[name])),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(on_awkward, awkward, name):
    assert_same_result(
        on_awkward[name].result(), run_sql(awkward, get_reference_sql(QUERIES[name]))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty, empty, name):
    assert_same_result(
        on_empty[name].result(), run_sql(empty, get_reference_sql(QUERIES[name]))
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_handle_edge_case_and_empty_tables(
    on_awkward, on_empty, name
):
    edge_case_result = on_awkward[name].result()
    empty_result = on_empty[name].result()
    assert (empty_result.column_names, empty_result.schema.types) == (
        edge_case_result.column_names,
        edge_case_result.schema.types,
    )
    assert edge_case_result.num_rows >= empty_result.num_rows
    assert empty_result.num_rows == {
        "approx_lag_quantiles": 1,
        "verify_streamed_tables": 8,
    }.get(name, 0)
