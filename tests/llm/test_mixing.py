"""Tests for source mixing against hand-computed targets and a reference implementation of Pareto sampling."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import length, lit, shiftrightunsigned, xxhash64

from pagetide.llm import queries
from pagetide.llm.mixing import (
    MixConfig,
    allocate_copies,
    cycled_weights,
    mix_documents,
    named_weights,
)
from pagetide.llm.recipe import MIX_CONFIG
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, collect_dicts, collect_rows


def group_by_source(allocations):
    rows_by_source = defaultdict(list)
    for row in collect_dicts(allocations):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def assert_near_targets(rows_by_source):
    for rows in rows_by_source.values():
        sizes = [row["size"] for row in rows]
        copies = [row["copies"] for row in rows]
        assert {row["source_size"] for row in rows} == {sum(sizes)}
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - rows[0]["target"])
            <= max(sizes) / 2
        )
        assert max(copies) <= min(2, min(copies) + 1)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the sources have weights 5, 2, 1, 5, 2, and the budget is 600 words. "B" is empty and
    # the emoji is capped at 40. That raises "a" from 80 to 224, above its cap of 200, leaving 360 for the rest.
    sizes = {"B": 0, "a": 100, "￿": 130, "😀": 20, None: 150}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    targets = dict(
        collect_rows(
            allocate_copies(documents(spark, rows), MIX_CONFIG).select(
                "source", "target"
            )
        )
    )
    assert targets == {"B": 0, "a": 200, "￿": 120, "😀": 40, None: 240}


def test_sample_is_prefix_of_pareto_ranking(spark):
    docs = documents(spark, [(n, "w " * (1 + n % 40), "a") for n in range(5000)])
    docs = docs.withColumn("n_words", length("text") / 2)
    config = MixConfig(
        named_weights({"a": 1}), volume=1.8, importance="n_words", seed=3
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(3), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    draws = {
        row["doc_id"]: row["u"]
        for row in collect_dicts(docs.select("doc_id", uniform.alias("u")))
    }
    sizes = {n: 1 + n % 40 for n in draws}
    target_words = 0.8 * sum(sizes.values())
    scale = target_words / sum(size**2 for size in sizes.values())

    ranking = sorted(
        draws,
        key=lambda n: draws[n] / (1 - draws[n]) * max(0, 1 / (scale * sizes[n]) - 1),
    )
    errors = [
        abs(n_words - target_words)
        for n_words in accumulate((sizes[n] for n in ranking), initial=0)
    ]
    sampled_ids = set(ranking[: errors.index(min(errors))])
    assert dict(
        collect_rows(allocate_copies(docs, config).select("doc_id", "copies"))
    ) == {n: 1 + (n in sampled_ids) for n in draws}
    for size in (5, 20, 40):
        inclusion_rate = sum(sizes[n] == size for n in sampled_ids) / 125
        assert inclusion_rate == pytest.approx(min(1, scale * size), abs=0.15)


@pytest.mark.parametrize(
    ("volume", "of_importance", "others"), [(0.3, 60, 0), (0.8, 100, 60)]
)
def test_sampling_by_document_count_returns_exact_size(
    spark, volume, of_importance, others
):
    docs = documents(spark, [(n, "a text", "a") for n in range(200)])
    docs = docs.selectExpr(
        "*", "1 AS one", "IF(doc_id < 100, 1 + doc_id % 3, NULL) AS score"
    )
    mixed = mix_documents(
        docs, MixConfig(named_weights({"a": 1}), volume, size="one", importance="score")
    )
    assert collect_rows(
        mixed.selectExpr("count(score)", "count_if(score IS NULL)")
    ) == [(of_importance, others)]


def test_excludes_unweighted_source_even_if_target_volume_is_not_met(spark):
    docs = documents(
        spark, [(1, "a b", "wanted"), (2, "c d e f g h", "unnamed"), (3, "i", None)]
    )
    config = MixConfig(named_weights({"wanted": 1, None: 3}), max_copies=2)
    assert dict(
        collect_rows(allocate_copies(docs, config).select("doc_id", "copies"))
    ) == {1: 2, 2: 0, 3: 2}


def test_sample_data_allocations_are_close_to_targets(spark, samples):
    rows_by_source = group_by_source(queries.source_mix(spark, str(samples / "sf0.01")))
    assert_near_targets(rows_by_source)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row["target"] for row in first_rows) == pytest.approx(
        1.5 * sum(row["source_size"] for row in first_rows)
    )


def test_edge_case_mix_matches_allocations_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    config = MixConfig(cycled_weights([1, 3]), volume=0.002, max_copies=3)
    allocations = collect_dicts(allocate_copies(docs, config))
    assert Counter((row["doc_id"], row["size"]) for row in allocations) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    mixed = mix_documents(docs.repartition(5), config)
    assert mixed.dtypes == docs.dtypes
    expected = [
        (row["doc_id"], row["source"])
        for row in allocations
        for _ in range(row["copies"])
    ]
    assert as_multiset(mixed.select("doc_id", "source")) == as_multiset(expected)


def test_empty_input_returns_no_allocations(spark):
    assert allocate_copies(documents(spark, []), MIX_CONFIG).count() == 0
