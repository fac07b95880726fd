"""Test the generic operators against plain Python implementations, using inputs with one hot key."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from pagetide.functions.times import DAY, MINUTE, to_utc_date, floor_div
from pagetide.operators import joins, ranges
from pagetide.operators.components import find_component_roots
from pagetide.operators.frequent import update_frequency_summary
from pagetide.operators.numbering import numbered
from pagetide.operators.ordered import (
    RunningAggregate,
    with_ordered_window_columns,
    running_row_number,
)
from pagetide.operators.pagerank import pagerank
from pagetide.operators.ranking import first_per_key, most_frequent, top_n_per_group
from pagetide.operators.sessions import aggregate_spans, with_session_start
from tests.support import (
    at,
    as_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    setting,
)

KEYS = ["busy", "busy", "busy", "", "quiet", None]


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("block_width", [1, 7, 100, 10**6])
def test_ordered_window_matches_sequential_computation_per_key(
    spark, keys, block_width
):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), seq, rng.randint(-9, 9))
        for seq in rng.sample(range(-900, 900), 400)
    ]

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (keys and repr(r[0]), r[1])),
        lambda r: keys and repr(r[0]),
    ):
        group = list(group)
        values = [value for _, _, value in group]
        window_rows = zip(
            [None, *values],
            accumulate(values),
            accumulate(values, max),
            range(1, len(group) + 1),
        )
        expected += [
            (*row, *window_values) for row, window_values in zip(group, window_rows)
        ]

    value = col("value")
    running_aggs = {
        "total": RunningAggregate(F.sum, value),
        "most": RunningAggregate(F.max, value),
        "position": running_row_number(),
    }
    df = make_df(spark, "key string, seq bigint, value bigint", rows)
    block = floor_div(col("seq"), block_width)
    assert as_multiset(
        with_ordered_window_columns(
            df, keys, ["seq"], block, {"before": "value"}, running_aggs
        )
    ) == as_multiset(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_window_handles_many_blocks_without_broadcast(spark, keys):
    df = spark.range(150_000).selectExpr("string(sign(id + 1)) AS key", "id AS seq")
    numbered_df = with_ordered_window_columns(
        df, keys, ["seq"], col("seq"), running={"position": running_row_number()}
    )
    assert "Broadcast" not in get_physical_plan(numbered_df)
    assert numbered_df.filter("position = seq + 1").count() == df.count()


def test_ordered_window_spreads_hot_key_across_partitions(spark):
    df = spark.range(100_000).selectExpr("IF(id % 2 = 0, -1, id) AS key", "id AS seq")
    with setting(spark, "spark.sql.adaptive.enabled", False):
        numbered_df = with_ordered_window_columns(
            df,
            ["key"],
            ["seq"],
            expr("seq div 400"),
            running={"position": running_row_number()},
        )
        assert largest_task_share(numbered_df.filter("position > 0")) < 0.2


def test_rows_are_numbered_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", False):
        numbered_df = numbered(spark.range(5_000).repartition(3), [desc("id")], "place")
        assert as_multiset(numbered_df) == as_multiset(
            (n, 4_999 - n) for n in range(5_000)
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
    ):
        joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
        assert largest_task_share(joined_df.filter("text <> string(count)")) < 0.2


def test_lookup_join_is_null_safe_per_key_column(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), (None, None), ("x", "y")],
    )
    lookup_df = make_df(
        spark, "a string, b string, value int", [("x", None, 1), (None, None, 2)]
    )
    expected = [("x", None, 1), (None, "x", None), (None, None, 2), ("x", "y", None)]
    assert as_multiset(
        joins.join_lookup(df, lookup_df, ["a", "b"], "left")
    ) == as_multiset(expected)


def test_semi_join_returns_only_matching_rows_without_duplicates(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS key")
    keys_df = df.filter("id % 20 = 0").select("key")
    assert as_multiset(
        joins.semi_join(df, keys_df.union(keys_df)).select("id")
    ) == as_multiset(zip(range(0, 20_000, 20)))


def test_range_join_matches_points_to_containing_ranges(spark):
    rng = random.Random(2)
    points = [(rng.randint(-70, 70),) for _ in range(60)]
    lengths = [-1, 0, 1, 2, 3, 7, 8, 64, 10**12]
    intervals = [
        (low, low + length)
        for low in rng.sample(range(-70, 70), 12)
        for length in lengths
    ]
    joined_df = ranges.join_points_to_ranges(
        make_df(spark, "point bigint", points),
        col("point"),
        make_df(spark, "low bigint, high bigint", intervals),
        col("low"),
        col("high"),
    )
    assert as_multiset(joined_df) == as_multiset(
        (low, high, p) for low, high in intervals for (p,) in points if low <= p < high
    )


@pytest.mark.parametrize("days", [[], [0], [-20, 0, 1, 5], range(-2_000, 2_000, 5)])
def test_day_overlap_filter_excludes_gaps_between_batch_days(spark, days):
    batch_df = make_df(
        spark, "time timestamp", [(None,), *((at(days=day),) for day in days)]
    )
    stored_df = make_df(
        spark,
        "day int, time timestamp",
        [(day, at(days=day)) for day in range(-60, 60)],
    )
    overlaps_batch = ranges.build_day_overlap_filter(
        batch_df, "time", DAY, "time", "time", "date"
    )
    filtered_df = (
        stored_df.withColumn("date", to_utc_date("time"))
        .filter(overlaps_batch)
        .select("day")
    )
    assert collect_rows(filtered_df) == [
        (day,) for day in range(-60, 60) if {day - 1, day, day + 1} & set(days)
    ]


def test_interval_self_join_emits_each_pair_once_for_sharded_keys(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_SHARD", 10)
    rng = random.Random(3)
    rows = list(
        {
            (rng.choice(KEYS), at(seconds=20 * rng.randrange(40)), rng.randrange(4))
            for _ in range(200)
        }
    )
    pairs_df = ranges.self_join_within_interval(
        make_df(spark, "key string, time timestamp, id int", rows),
        ["key"],
        "time",
        MINUTE,
        "id",
    )
    expected_pairs = [
        (a, b)
        for a in rows
        for b in rows
        if a[0] == b[0] and a[1] < b[1] <= a[1] + MINUTE and a[2] != b[2]
    ]
    assert as_multiset(pairs_df) == as_multiset(
        (a[0], a[1:], b[1:]) for a, b in expected_pairs
    )


@pytest.mark.parametrize(
    ("time", "value"), [("id", "sign(id)"), ("bigint(sign(id))", "id")]
)
def test_interval_self_join_skips_comparing_rows_with_same_value_or_timestamp(
    spark, monkeypatch, time, value
):
    monkeypatch.setattr(ranges, "ROWS_PER_SHARD", 10**6)
    # A naive self-join of these rows would need ten billion comparisons.
    df = spark.range(100_001).selectExpr(
        "'busy' AS key", f"timestamp_micros({time}) AS time", f"{value} AS value"
    )
    assert (
        ranges.self_join_within_interval(df, ["key"], "time", MINUTE, "value").count()
        == 100_000
    )


def test_interval_self_join_skips_comparisons_between_existing_rows(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_SHARD", 10**6)
    df = spark.range(100_001).selectExpr(
        "'busy' AS key", "timestamp_micros(id) AS time", "id"
    )
    assert (
        ranges.self_join_within_interval(
            df, ["key"], "time", MINUTE, "id", is_new="id = 50000"
        ).count()
        == 100_000
    )


def test_inactivity_equal_to_session_gap_does_not_end_session(spark):
    times = [at(), at(), at(minutes=1), at(minutes=2, microseconds=1), at(minutes=3)]
    spans_df = aggregate_spans(
        make_df(spark, "key string, time timestamp", [(None, t) for t in times]),
        ["key"],
        "time",
        MINUTE,
    )
    sessions_df = (
        with_session_start(spans_df, ["key"], MINUTE)
        .groupBy("session_start")
        .agg(F.max("span_end"))
    )
    assert as_multiset(sessions_df) == as_multiset(
        [(times[0], times[2]), (times[3], times[4])]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    star = [(2_000, leaf) for leaf in range(1_000, 1_300)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 1), (2, 3), (3, 1), (9, 9)]
    roots_df = find_component_roots(make_df(spark, "a int, b int", edges), "a", "b")
    nodes_by_root = {
        100: range(101, 300),
        1_000: [*range(1_001, 1_300), 2_000],
        1: [2, 3],
    }
    assert as_multiset(roots_df) == as_multiset(
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    )


@pytest.mark.parametrize("tolerance", [1e-10, 1e-3])
def test_pagerank_converges_to_stationary_distribution(spark, tolerance):
    weights = np.array([[0, 3, 1, 0], [1, 0, 2, 0], [0, 0, 0, 0], [0, 0, 0, 0]])
    edges = [
        (3, 3, 0),
        *((int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())),
    ]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(4, 0.25) for row in weights]
    )
    expected = np.linalg.solve(
        np.eye(4) - 0.85 * transition_matrix.T, np.full(4, 0.15 / 4)
    )

    edges_df = make_df(spark, "source int, target int, weight int", edges)
    scores = dict(collect_rows(pagerank(edges_df, tolerance=tolerance)))
    assert sum(scores.values()) == pytest.approx(1)
    assert sum(abs(scores[node] - expected[node]) for node in range(4)) <= tolerance


def test_frequency_summary_finds_heavy_hitter_that_never_tops_a_batch(spark):
    max_counters, exact_counts, summary = 10, Counter(), []
    for batch in range(8):
        batch_counts = {f"{batch}-{n}": 11 if n < 3 else 1 for n in range(20)} | (
            {"steady": 10} if batch else {}
        )
        exact_counts.update(batch_counts)
        summary_df = make_df(spark, "key string, weight bigint, seen bigint", summary)
        batch_df = make_df(spark, "key string, count bigint", batch_counts.items())
        summary = collect_rows(
            update_frequency_summary(summary_df, batch_df, "key", max_counters)
        )
        assert len(summary) <= max_counters
    estimates = {key: count for key, _, count in summary}
    assert max(estimates, key=estimates.get) == "steady"
    assert all(
        0 <= count - estimates.get(key, 0) <= exact_counts.total() / (max_counters + 1)
        for key, count in exact_counts.items()
    )


def test_first_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "key string, seq int, value string",
        [("k", 2, "later"), ("k", 1, None), (None, 3, "x")],
    )
    assert as_multiset(first_per_key(df, ["key"], "seq", ["value"])) == as_multiset(
        [("k", 1, None), (None, 3, "x")]
    )


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark, "value string, times int", [(None, 9), ("b", 2), ("B", 2), ("A", 1)]
    )
    assert collect_rows(df.agg(most_frequent("value", "times"))) == [("B",)]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert as_multiset(top_df) == as_multiset(
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )
    assert "2, Partial" in get_physical_plan(top_df)
