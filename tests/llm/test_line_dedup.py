"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import reduce
from os.path import commonprefix

import pytest

from pagetide.llm import queries
from pagetide.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, get_physical_plan, collect_rows, setting


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(
            a[prefix_len + skip_a :], b[prefix_len + skip_b :], max_edits - 1
        )
        for skip_a, skip_b in ((1, 1), (1, 0), (0, 1))
    )


def expected_texts(rows, min_near_chars=20, max_edits=1):
    seen_by_length, results = defaultdict(set), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            if not split_words(line):
                continue
            lengths = range(
                max(len(line) - max_edits, min_near_chars), len(line) + max_edits + 1
            )
            near_matches = (
                is_within_edit_distance(line, seen, max_edits)
                for n in lengths
                for seen in seen_by_length[n]
            )
            if line in seen_by_length[len(line)] or (
                len(line) >= min_near_chars and any(near_matches)
            ):
                removed.append(index)
            seen_by_length[len(line)].add(line)
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), tuple(removed))
    return as_multiset(results[row[:2]] for row in rows)


def apply_random_edit(rng, line):
    pos = rng.choice(
        [
            0,
            len(line) // 2 - 1,
            len(line) // 2,
            len(line) - 1,
            len(line),
            rng.randrange(len(line)),
        ]
    )
    return line[:pos] + rng.choice(["", "x", "😀"]) + line[pos + rng.randrange(2) :]


@pytest.mark.parametrize("min_near_chars", [1, 6])
def test_deduplicates_similar_short_lines(spark, min_near_chars):
    rng = random.Random(min_near_chars)
    lines = ["".join(rng.choices("aé😀 ", k=rng.randrange(10))) for _ in range(900)]
    rows = [
        (rng.getrandbits(40), "\n".join(lines[start : start + 6]))
        for start in range(0, 900, 6)
    ]
    assert as_multiset(
        dedup_lines(documents(spark, rows), min_near_chars)
    ) == expected_texts(rows, min_near_chars)


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_deduplicates_similar_lines_with_custom_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abcé😀 ", k=rng.randrange(12))) for _ in range(300)]
    rows = [
        (rng.getrandbits(40), "\n".join(lines[start : start + 6]))
        for start in range(0, 300, 6)
    ]
    expected = expected_texts(rows, 1, max_edits)
    assert expected != expected_texts(rows, 1, abs(max_edits - 1))
    assert as_multiset(dedup_lines(documents(spark, rows), 1, max_edits)) == expected


def test_deduplicates_long_lines_and_edge_cases_within_two_edits(spark):
    rng = random.Random(0)
    rows = list(EDGE_CASE_DOCUMENTS)
    for n in range(80):
        variants = [generate_prose(1000 + n, 5 + n % 30)]
        for n_edits in (2, 3, 1):
            variants.append(
                reduce(
                    lambda line, _: apply_random_edit(rng, line),
                    range(n_edits),
                    variants[-1],
                )
            )
        rows += [(rng.getrandbits(40), variant, "a") for variant in variants]
    assert as_multiset(
        dedup_lines(documents(spark, rows), max_edits=2)
    ) == expected_texts(rows, max_edits=2)


def test_rejects_negative_max_edits(spark):
    with pytest.raises(ValueError, match="edit bound"):
        dedup_lines(documents(spark, []), max_edits=-1)


def test_deduplicates_long_lines_and_edge_cases_within_one_edit(spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, "x" * 49_999, "a"),
        (11, f"{generate_prose(2, 30_000)}!", "a"),
    ]
    for n in range(300):
        line = generate_prose(1000 + n, 3 + n % 70)
        variants = [
            line,
            apply_random_edit(rng, line),
            apply_random_edit(rng, apply_random_edit(rng, line)),
        ]
        rows += [
            (
                rng.getrandbits(40),
                f"{generate_prose(rng.random(), 5)}\n\n{variant}",
                "a",
            )
            for variant in variants
        ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert as_multiset(
            dedup_lines(with_conflicting_columns(documents(spark, rows)))
        ) == expected_texts(rows)


def test_deduplicates_sample_without_udfs_or_cross_joins(spark, samples):
    result = queries.deduplicated_lines(spark, str(samples / "sf0.01"))
    assert not re.findall(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert as_multiset(result) == expected_texts(
        read_sample_rows(samples, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize("operator", [dedup_lines, drop_repeated_lines])
def test_scans_documents_once(spark, samples, operator):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    with (
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        assert (
            len(
                re.findall(
                    r"Location: .*documents\.parquet", get_physical_plan(operator(docs))
                )
            )
            == 1
        )


def test_preserves_schema_and_drops_only_documents_emptied_by_dedup(spark):
    notice = "Copyright 2023, all rights reserved"
    rows = [
        (1, f"first\n{notice}"),
        (2, f"{notice.replace('23', '24')}\n\nsecond"),
        (3, f"{notice}\n"),
    ]
    rows += [(4, None), (5, " ")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_docs = drop_repeated_lines(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert sorted(collect_rows(deduped_docs.select("doc_id", "text"))) == [
        rows[0],
        (2, "\nsecond"),
        (4, None),
        (5, " "),
    ]


def test_scales_to_document_with_many_lines(spark):
    lines = [f"{index:06} and then the same long ending" for index in range(5000)]
    text = "\n".join([*lines, *["again"] * 200_000])
    assert collect_rows(
        drop_repeated_lines(documents(spark, [(1, text)])).select("text")
    ) == [(f"{lines[0]}\nagain",)]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
