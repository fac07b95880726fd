"""Stage-by-stage tests for the corpus pipeline on synthetic, edge-case and empty input."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagetide.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    reference_token_ids,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_arrow_table, collect_dicts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)
BOILERPLATE_LINE = "Read more of this in the issue of May 2023"


def write_data_dir(data_dir, rows, labels):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def iter_stage_results(spark, data_dir):
    docs = input_docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        yield collect_dicts(docs)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (
            n,
            f"{generate_prose(n, 100 + 50 * n)}\n{BOILERPLATE_LINE[:-1]}{n % 10}",
            "abc"[n % 3],
        )
        for n in range(60)
    ]
    # Synthetic low-quality documents, plus one exact duplicate and one near-duplicate.
    low_quality = [
        (n, generate_prose(n, 10 * n).replace(" ", "$$$ "), "a")
        for n in range(100, 130)
    ]
    duplicates = [
        (200, clean[5][1], "a"),
        (201, f"{generate_prose(59, 3050)} and more", "b"),
    ]
    labels = [(n, int(n < 100)) for n, *_ in [*clean, *low_quality] if n % 3] + [
        (200, 1),
        (201, 1),
    ]
    data_dir = write_data_dir(tmp_path, [*clean, *low_quality, *duplicates], labels)
    filtered, line_deduped, doc_deduped, mixed, pieces = iter_stage_results(
        spark, data_dir
    )

    assert {row["doc_id"] for row in filtered} == {*range(60), 200, 201}
    assert {row["doc_id"] for row in line_deduped} == {*range(60), 201}
    assert [
        row["doc_id"] for row in line_deduped if BOILERPLATE_LINE[:-1] in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert sorted(row["doc_id"] for row in doc_deduped) == [*range(60)]

    assert all(row in doc_deduped for row in mixed)
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (doc_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == Counter(
        row["doc_id"] for row in mixed
    )
    assert sum(row["length"] for row in pieces) == sum(
        len(ids) + 1 for ids in reference_token_ids(row["text"] for row in mixed)
    )


def test_every_stage_handles_edge_case_documents(spark, tmp_path):
    filtered, line_deduped, doc_deduped, mixed, pieces = iter_stage_results(
        spark, write_data_dir(tmp_path, EDGE_CASE_DOCUMENTS, [])
    )
    assert len(filtered) == len(line_deduped) == len(EDGE_CASE_DOCUMENTS)
    # The four null or blank texts deduplicate to one row, as do the two identical rows.
    assert len(doc_deduped) == len(EDGE_CASE_DOCUMENTS) - 4
    assert sum(row["piece"] == 0 for row in pieces) == len(mixed) > 0


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path, [], []))
    assert (result.columns[:2], result.count()) == (["doc_id", "piece"], 0)
