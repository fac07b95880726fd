"""Score text quality with gradient-boosted trees trained on document-level features."""

from __future__ import annotations

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from pagetide.llm.boosting import BoostingConfig, Forest, fit_forest
from pagetide.llm.text import STOP_WORDS
from pagetide.llm.workers import ship_package, iter_utf8_texts
from pagetide.workspace import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 100_000

# Each byte class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    string.punctuation.encode(),
    b"#*$%&|<>",
    b"!?",
    b".",
    b",",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)


def text_statistics(text: bytes) -> list[float]:
    """Compute the feature vector of a UTF-8 text: size, byte class, vocabulary, repetition and line statistics."""
    words = text.lower().split()
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    frequencies = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_trigrams = max(0, len(words) - 2)
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    return [
        len(words),
        len(lines),
        *(
            _BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(1, len(text))
        ),
        lengths.sum() / n_words,
        lengths.max(initial=0),
        np.count_nonzero(lengths <= 3) / n_words,
        sum(frequencies[word] for word in _STOP_WORDS.intersection(frequencies))
        / n_words,
        len(frequencies) / n_words,
        (max(frequencies.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / max(1, n_trigrams),
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from the texts of ``docs``, joined on ``doc_id``.

    Training uses a deterministic random sample of at most ``max_rows`` labelled documents. This bounds both
    the broadcast labels and the features collected to the driver, and no text is shuffled. Null ids and labels
    are skipped. Duplicate ids become one example, using the mean label and the text with the fewest words.
    If there are no labels, every text scores 0.5.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))

    mean_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = _sample_labels(
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_rows
    )
    labelled = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sample), "doc_id"
    )
    examples = (
        labelled.withColumn("row", featurize("text"))
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
    )
    table = examples.toArrow().sort_by("doc_id")
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return fit_forest(features, table["label"].to_numpy(), config)


def score_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that its text is high quality.

    The score depends only on the text, so duplicate rows get the same score and other columns are
    ignored. A null text is scored as an empty string, and empty input returns no rows.
    """
    return docs.select("doc_id", _build_score_column(docs, forest).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs, forest) >= threshold)


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the rows with the lowest id hashes. A loose prefilter limits the input to the final top-k task."""
    labels = materialize(labels, "labels")
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    candidates = labels.filter(id_hash / 2.0**63 * labels.count() <= 2 * max_rows)
    return candidates.orderBy(id_hash).limit(max_rows)


def _build_score_column(docs: DataFrame, forest: Forest) -> Column:
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_extract_features(texts)))

    return quality_score(col("text").cast("string"))


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(text_statistics, iter_utf8_texts(texts)),
        (np.float64, _NUM_FEATURES),
        len(texts),
    )


_NUM_FEATURES = len(text_statistics(b""))
