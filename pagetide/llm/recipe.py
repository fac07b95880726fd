"""Configuration and helpers shared by the queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from pagetide.llm.boosting import Forest
from pagetide.llm.mixing import MixConfig, cycled_weights
from pagetide.llm.quality_classifier import train_classifier
from pagetide.llm.tables import read_corpus_table
from pagetide.llm.text import in_fold

MIX_CONFIG = MixConfig(cycled_weights([5, 2, 1]), volume=1.5, max_copies=2)

# The language model is trained on nearly the whole corpus without pruning. At this order it is about
# as large as the input text; the next order would more than double its size.
MODEL_ORDER = 2


def is_language_model_holdout() -> Column:
    """Return a predicate for the one seventh of documents held out from language model training."""
    return in_fold(col("doc_id"), 2, 7)


def is_classifier_holdout() -> Column:
    """Return a predicate for the one fifth of documents held out from quality classifier training."""
    return in_fold(col("doc_id"), 0, 5)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_classifier(docs, labels.filter(~is_classifier_holdout()))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
