"""Tests for the distributed Kneser-Ney model against an in-memory implementation of the textbook formulas."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from pagetide.llm import queries
from pagetide.llm.kneser_ney import load_model, score_texts, train_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    split_lowercase_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import as_multiset, collect_dicts, collect_rows

START, END = "start of text", "end of text"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.levels = []
        for _ in range(order):
            self.levels.insert(0, self.level(counts))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_lowercase_words(text), END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    @staticmethod
    def level(counts):
        n = Counter(counts.values())
        base_discount = n[1] / max(1, n[1] + 2 * n[2])
        discounts = [
            k - (k + 1) * base_discount * n[k + 1] / n[k] if n[k] else 0
            for k in (1, 2, 3)
        ]
        discounts = [0, *(discounts if min(discounts) > 0 else (0.5, 1, 1.5))]
        discounted = Counter()
        backoff_mass = defaultdict(float)
        totals = Counter()
        for ngram, count in counts.items():
            discounted[ngram] = count - discounts[min(count, 3)]
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            totals[ngram[:-1]] += count
        return discounted, backoff_mass, totals

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        (discounted, backoff_mass, totals), backoff_prob = self.levels[
            len(ngram) - 1
        ], self.probability(ngram[1:])
        return (
            (discounted[ngram] + backoff_mass[ngram[:-1]] * backoff_prob)
            / totals[ngram[:-1]]
            if totals[ngram[:-1]]
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        denominator = self.tokens.total() + len(self.tokens) + 1
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 1) / denominator) for count in counts),
            sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
        )


def generate_skewed_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = [f"W{rank}" for rank in range(1, 400)]
    weights = [rank**-1.2 for rank in range(1, 400)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40)))
        for _ in range(count)
    ]


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceModel(generate_skewed_texts(0, 100), 3)
    for context in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("new", "w1"),
        ("w1", "new"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.tokens, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = [*generate_skewed_texts(0, 150), None, "", "One", "One"]
    eval_texts = [
        *train_texts[:20],
        *generate_skewed_texts(1, 20),
        *(text for _, text, _ in EDGE_CASE_DOCUMENTS),
    ]
    model = train_model(
        with_conflicting_columns(documents(spark, enumerate(train_texts))),
        order,
        shard_bytes=2000,
    )
    reference = ReferenceModel(train_texts, order)
    result = sorted(
        collect_rows(
            score_texts(
                with_conflicting_columns(documents(spark, enumerate(eval_texts))), model
            )
        )
    )
    assert [row[1:5] for row in result] == [
        pytest.approx(reference.scores(text)) for text in eval_texts
    ]
    assert [row[5] for row in result] == [
        pytest.approx(10 ** (-row[4] / row[1])) for row in result
    ]


def test_model_trained_on_edge_cases_can_be_reloaded(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = train_model(docs, folder=str(tmp_path / "a model"))
    assert load_model(spark, str(tmp_path / "a model")) == model
    expected = [
        (doc_id, len(split_lowercase_words(text)) + 1)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert as_multiset(
        score_texts(docs, model).select("doc_id", "n_known")
    ) == as_multiset(expected)


def test_model_on_hadoop_only_filesystem_is_copied_to_executors(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    texts = generate_skewed_texts(2, 30)
    model = train_model(
        documents(spark, enumerate(texts)),
        folder="viewfs://models/shared/model",
        shard_bytes=500,
    )
    scores = [
        score
        for (score,) in collect_rows(
            score_texts(documents(spark, enumerate(texts)), model).select("score")
        )
    ]
    assert scores == pytest.approx(
        [ReferenceModel(texts, 3).scores(text)[3] for text in texts]
    )


def test_empty_model_treats_every_token_as_unknown(spark):
    model = train_model(documents(spark, []))
    assert collect_rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert score_texts(documents(spark, []), model).count() == 0


def test_model_beats_unigram_baseline_on_held_out_samples(spark, samples):
    texts = dict(read_sample_rows(samples, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    result = collect_dicts(
        queries.language_model_scores(spark, str(samples / "sf0.01"))
    )
    held_out_rows = [row for row in result if row["held_out"]]
    assert (len(result), {row["doc_id"] for row in held_out_rows}) == (
        len(texts),
        held_out_ids,
    )
    assert {row["train_tokens"] for row in result} == {reference.tokens.total()}
    for row in held_out_rows:
        scores = (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        assert scores == pytest.approx(reference.scores(texts[row["doc_id"]]))
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )
