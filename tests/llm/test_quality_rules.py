"""Tests for the compiled quality rules against hand-computed cases, the reference SQL and the sample labels."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from pagetide.catalog import get_reference_sql
from pagetide.llm import queries
from pagetide.llm.quality_rules import QualityRule, apply_rules, passes_rules
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_result,
    get_physical_plan,
    collect_dicts,
    collect_rows,
)

GOOD_TEXT = generate_prose(0, 60)

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(0, 9),
    "repeated_passages": f"{GOOD_TEXT} {GOOD_TEXT}",
    "odd_word_length": f"{GOOD_TEXT} {'long' * 200}",
    "many_symbols": f"{GOOD_TEXT}#*$%&|<>",
    "few_letters": f"{GOOD_TEXT} {' '.join(map(str, range(1000, 1040)))}",
    "few_stop_words": GOOD_TEXT.upper(),
    "repeated_lines": GOOD_TEXT + "\nagain" * 4,
    "mostly_bullets": f"- {GOOD_TEXT}\n • {generate_prose(1, 9)}",
    "trailing_off": f"{GOOD_TEXT}...\n{generate_prose(1, 9)}… \nend",
}


def test_each_rule_flags_its_low_quality_text(spark):
    docs = with_conflicting_columns(
        documents(spark, enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()]))
    )
    results = collect_rows(apply_rules(docs).select("failed_rules", "kept"))
    assert results == [((), True), *(((name,), False) for name in LOW_QUALITY_TEXTS)]
    assert collect_rows(docs.filter(passes_rules("text")).select("doc_id", "kept")) == [
        (0, "kept")
    ]


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        (None, (0, 0, 0, 0, 0)),
        ("é😀\x0b<b> c", (2, 7, 2, 0, 0)),
        ("a\n\n \na\n \na \na", (4, 4, 0, 2, 0)),
        ("a a a a a", (5, 5, 0, 0, 0)),
        ("a a a a a a", (6, 6, 0, 0, 6)),
        ("a b c d e f x a b c\nd e f y A b c d e", (19, 19, 0, 0, 12)),
    ],
)
def test_counts_match_hand_computed_values(spark, text, counts):
    assert collect_rows(apply_rules(documents(spark, [(1, text)])))[0][1:6] == counts


def test_thresholds_are_inclusive(spark):
    rules = [
        QualityRule(
            "symbols", "n_symbols", per="n_words", at_least=25, at_most=50, from_words=2
        )
    ]
    docs = documents(
        spark, enumerate(["a b c d", "a b c #", "a b # #", "a # # #", "#"])
    )
    assert [
        passed for (passed,) in collect_rows(apply_rules(docs, rules).select("kept"))
    ] == [False, True, True, False, True]


def assert_query_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(
            get_reference_sql(queries.quality_rule_verdicts)
        ).to_arrow_table()
    assert_same_result(queries.quality_rule_verdicts(spark, str(data_dir)), expected)


@pytest.mark.parametrize("is_empty", [False, True])
def test_matches_reference_sql_on_edge_cases(spark, tmp_path, is_empty):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=n)) for n in range(60)
    ]
    rows = (
        []
        if is_empty
        else [
            *EDGE_CASE_DOCUMENTS[:-2],
            *enumerate([*LOW_QUALITY_TEXTS.values(), *repetitive_texts]),
        ]
    )
    schema = "doc_id bigint, text string, source string, lang string, n_chars bigint"
    pq.write_table(make_arrow_table(schema, rows), tmp_path / "documents.parquet")
    assert_query_matches_sql(spark, tmp_path)


def test_matches_reference_sql_on_sample(spark, samples):
    assert_query_matches_sql(spark, samples / "sf0.001")


def test_long_text_is_not_truncated(spark):
    text = f"{generate_prose(3, 200_000)} {generate_prose(3, 1000)}"
    counts = collect_dicts(apply_rules(documents(spark, [(1, text)])))[0]
    assert counts["n_words"] == 201_000
    assert 2000 <= counts["n_repeat_words"] < 4000


def test_rules_agree_with_labels_without_udfs_or_shuffles(spark, samples):
    results = queries.quality_rule_verdicts(spark, str(samples / "sf0.1"))
    assert not re.findall("Python|Arrow|Exchange", get_physical_plan(results))
    passed_by_id = dict(
        collect_rows(results.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_sample_rows(
            samples, "labels", "doc_id", "quality", scale="sf0.1"
        )
        if row[0] in passed_by_id
    ]
    for quality in (0, 1):
        matches = [
            passed_by_id[doc_id] == bool(quality)
            for doc_id, label in labels
            if label == quality
        ]
        assert sum(matches) / len(matches) > 0.97
