"""Tests for boosted trees against a reference tree traversal, and for classifier accuracy on held-out data."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from pagetide.llm import queries
from pagetide.llm.boosting import BoostingConfig, Forest, fit_forest
from pagetide.llm.quality_classifier import (
    filter_by_quality_score,
    score_documents,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    as_multiset,
    make_df,
    collect_dicts,
    collect_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_prediction(forest, row):
    margin = forest.prior
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))


def test_forest_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (np.hypot(features[:, 0], features[:, 1]) < 1.2) ^ (features[:, 2] > 1)
    forest = Forest.from_json(
        fit_forest(
            features[:3000], 1.0 * labels[:3000], BoostingConfig(feature_share=1)
        ).to_json()
    )
    probabilities = forest.probabilities(features[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.95
    assert probabilities[:50] == pytest.approx(
        [reference_prediction(forest, row) for row in features[3000:3050]]
    )


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    labels = dict(read_sample_rows(samples, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, str(samples / "sf0.01"))
    rows = collect_dicts(scores)
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(correct) / len(correct) > 0.97

    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels.items()
    ]
    pq.write_table(
        make_arrow_table(LABEL_SCHEMA, flipped_labels), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        samples / "sf0.01" / "documents.parquet"
    )
    assert as_multiset(queries.quality_scores(spark, str(tmp_path))) == as_multiset(
        scores
    )


def test_handles_edge_case_documents_and_labels(spark):
    # Even IDs from 100 onward are synthetic low-quality documents.
    examples = [
        (
            n,
            (
                generate_prose(n, 50)
                if n % 2
                else generate_prose(n, 50).replace(" ", "### ")
            ),
            "a",
        )
        for n in range(100, 200)
    ]
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_DOCUMENTS, *examples]))
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (0, 0), (999, 1)]
    labels = make_df(
        spark, LABEL_SCHEMA, [*edge_case_labels, *((n, n % 2) for n in range(100, 160))]
    )
    forest = train_classifier(docs, with_conflicting_columns(labels), max_rows=50)

    scores = collect_rows(score_documents(docs, forest))
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, *_ in [*EDGE_CASE_DOCUMENTS, *examples]
    ]
    assert scores[0][1] == scores[1][1]
    filtered_docs = filter_by_quality_score(docs, forest)
    assert filtered_docs.dtypes == docs.dtypes
    assert as_multiset(filtered_docs.select("doc_id")) == as_multiset(
        (doc_id,) for doc_id, score in scores if score >= 0.3
    )
    assert [score >= 0.3 for _, score in scores[-100:]] == [False, True] * 50


def test_empty_training_set_yields_neutral_scores(spark):
    docs = documents(spark, [(1, "a text"), (2, None)])
    empty_docs = documents(spark, [])
    for train_docs, labels in ((docs, []), (empty_docs, [(1, 0)])):
        forest = train_classifier(train_docs, make_df(spark, LABEL_SCHEMA, labels))
        assert collect_rows(score_documents(docs, forest)) == [(1, 0.5), (2, 0.5)]
    assert score_documents(empty_docs, forest).count() == 0
