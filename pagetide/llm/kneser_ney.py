"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model stores every training n-gram, counted by :mod:`~pagetide.llm.ngrams`, without pruning.
Scoring needs no shuffle: each worker memory-maps the sorted hash arrays and binary-searches them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from pagetide.files import HadoopFileSystem
from pagetide.llm import ngrams
from pagetide.llm.hash_arrays import (
    ShardedHashTable,
    HashTableReader,
    distribute_to_executors,
)
from pagetide.llm.ngrams import FrequencySpectrum
from pagetide.llm.text import null_to_empty
from pagetide.llm.workers import ship_package, slice_text_batches
from pagetide.workspace import new_folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST = "model.json"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model's table locations and count statistics. ``tables`` and ``spectra`` ascend by n-gram order from 1."""

    vocabulary: ShardedHashTable
    tokens: FrequencySpectrum
    tables: list[ShardedHashTable]
    spectra: list[FrequencySpectrum]


def train_model(
    docs_df: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 12 * 2**20,
) -> LanguageModel:
    """Train a model on all documents and save it to ``folder``, by default a new path in the shared folder.

    Each table has one shard per ``shard_bytes`` of text, which bounds per-task memory. Null text is treated as
    empty and duplicate rows are counted each time. A model trained on no documents gives every text probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs_df.sparkSession
    ship_package(spark)
    folder = folder or new_folder(spark, "language-model")
    fs = HadoopFileSystem(spark, folder)
    texts_df = docs_df.select(null_to_empty("text").alias("text"))
    num_shards = (
        1 + (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes
    )

    # Executors store their copies of all models in one directory, so folder basenames must be unique.
    words_path, ngrams_path = (
        fs.qualified(f"{folder}/{prefix}-{uuid.uuid4().hex}")
        for prefix in ("words", "ngrams")
    )
    widths = [*[ngrams.LOWER_ORDER_COUNTS] * (order - 1), 1]
    vocabulary = ShardedHashTable(words_path, "words", num_shards, 1)
    tables = [
        ShardedHashTable(ngrams_path, f"order-{n}", num_shards, width)
        for n, width in enumerate(widths, 1)
    ]
    ngrams.count_words(texts_df, vocabulary)
    ngrams.count_ngrams(texts_df, vocabulary, tables)
    tokens, *spectra = (
        ngrams.compute_frequency_spectrum(spark, table)
        for table in (vocabulary, *tables)
    )
    model = LanguageModel(vocabulary, tokens, tables, spectra)
    fs.create_text(f"{folder}/{_MANIFEST}", json.dumps(astuple(model)))
    return model


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train_model` saved to ``folder``."""
    vocabulary, tokens, tables, spectra = json.loads(
        HadoopFileSystem(spark, folder).read_text(f"{folder}/{_MANIFEST}")
    )
    vocabulary, *tables = (ShardedHashTable(*table) for table in (vocabulary, *tables))
    for table in (vocabulary, tables[0]):
        distribute_to_executors(spark, table.folder)
    return LanguageModel(
        vocabulary,
        FrequencySpectrum(*tokens),
        tables,
        [FrequencySpectrum(*counts) for counts in spectra],
    )


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the language model scores for each row's full text.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. ``score`` is
    the text's log10 probability and ``perplexity`` the inverse probability per token. ``unigram_score`` is a
    baseline log10 probability from add-one smoothed word frequencies. Out-of-vocabulary words share one token.

    Null or blank text is scored as just the end token. Rows are scored independently regardless of ID, other
    columns are ignored, and empty input gives empty output.
    """
    ship_package(docs_df.sparkSession)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        return map(scorer.score, slice_text_batches(batches))

    scores_df = docs_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(score_batches, _SCORES_SCHEMA)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def estimate_discounts(spectrum: FrequencySpectrum) -> tuple[float, float, float]:
    """Estimate one n-gram order's discounts for counts of 1, 2 and 3+."""
    if not (spectrum.once and spectrum.twice and spectrum.thrice):
        return FALLBACK_DISCOUNTS
    base_discount = spectrum.once / (spectrum.once + 2 * spectrum.twice)
    estimates = (
        1 - 2 * base_discount * spectrum.twice / spectrum.once,
        2 - 3 * base_discount * spectrum.thrice / spectrum.twice,
        3 - 4 * base_discount * spectrum.four_times / spectrum.thrice,
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class _Scorer:
    """Scores documents against a model's tables, which are memory-mapped for the duration of a task."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._vocabulary = HashTableReader(model.vocabulary)
        self._tables = [HashTableReader(table) for table in model.tables]

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch of documents."""
        tokens = ngrams.tokenize(batch["text"])
        slots, (word_counts,) = self._vocabulary.find(
            ngrams.hash_ngrams([tokens.hashes])
        )
        unigram_probabilities = (word_counts + 1) / (
            self._model.tokens.total + self._model.tokens.distinct + 1
        )
        probabilities = self._probabilities(
            *ngrams.word_ids(tokens, slots, len(self._tables))
        )
        doc_offsets = np.cumsum(tokens.lengths) - tokens.lengths
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": np.add.reduceat(
                    (word_counts > 0)[tokens.indexes], doc_offsets, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(
                    np.log10(unigram_probabilities)[tokens.indexes], doc_offsets
                ),
                "score": np.add.reduceat(np.log10(probabilities), doc_offsets),
            }
        )

    def _probabilities(self, word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute token probabilities from a uniform base, interpolating each order whose context was seen."""
        unigrams = self._model.spectra[0]
        context = np.array(
            [
                [unigrams.total],
                [unigrams.once],
                [unigrams.twice],
                [unigrams.distinct - unigrams.once - unigrams.twice],
            ]
        )
        probabilities = np.full(len(positions), 1 / (unigrams.distinct + 1))
        for order, (table, spectrum) in enumerate(
            zip(self._tables, self._model.spectra), 1
        ):
            _, ngram_stats = table.find(
                ngrams.hash_ngrams(
                    [np.roll(word_ids, lag) for lag in reversed(range(order))]
                )
            )
            discounts = np.array([0, *estimate_discounts(spectrum)])
            counts, (total, *extension_counts) = ngram_stats[0][positions], context
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], extension_counts)
            )
            mass = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(mass, total, out=probabilities, where=total > 0)
            context = ngram_stats[1:].take(positions - 1, axis=1)
        return probabilities
