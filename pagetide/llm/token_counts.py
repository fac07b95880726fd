"""Exact token-length histogram, with derived totals, quantiles and truncation statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from pagetide.llm.text import null_to_empty
from pagetide.llm.tokens import broadcast_encoder
from pagetide.llm.workers import slice_text_batches
from pagetide.workspace import materialize

# Suffix sums are computed within length buckets of this width, then over one row per bucket.
_BUCKET_WIDTH = 256


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize the ``text`` column of ``docs`` and return one row per distinct length ``n_tokens``.

    * ``documents`` counts documents of this length; ``share_at_most`` is the fraction this long or shorter.
    * ``documents_at_least`` and ``tokens_at_least`` are the suffix sums over this and greater lengths.
    * ``truncated_tokens`` counts the tokens remaining after truncating every document to this length.
    * ``total_documents`` and ``total_tokens`` are corpus totals.

    All rows are counted, including duplicates. Null or empty text has length 0, other columns are
    ignored, and empty input returns no rows. Only per-length counts are shuffled, never documents.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, offsets = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                list(np.unique(np.diff(offsets), return_counts=True)),
                ["n_tokens", "documents"],
            )

    partial_counts = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_lengths, "n_tokens long, documents long"
    )
    counts = partial_counts.groupBy("n_tokens").agg(
        F.sum("documents").alias("documents")
    )
    return _with_suffix_sums(materialize(counts, "lengths"))


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    covered_probabilities = F.filter(
        lit(list(map(float, probabilities))), lambda p: p <= col("share_at_most")
    )
    candidates = histogram.select(
        explode(covered_probabilities).alias("share"), "n_tokens"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    limit = col("context_limit")
    by_limit = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    over_limit = by_limit.groupBy("context_limit", "total_tokens").agg(
        F.max(
            when(col("n_tokens") > limit, col("documents_at_least")).otherwise(0)
        ).alias("documents_cut"),
        F.max(when(col("n_tokens") > limit, col("tokens_at_least")).otherwise(0)).alias(
            "tokens_of_cut"
        ),
    )
    tokens_lost = col("tokens_of_cut") - limit * col("documents_cut")
    tokens_kept = col("total_tokens") - tokens_lost
    return over_limit.select(
        limit,
        "documents_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    bucketed_counts = counts.selectExpr(
        "*", "n_tokens * documents AS tokens", f"n_tokens div {_BUCKET_WIDTH} AS band"
    )
    measures = ("documents", "tokens")
    descending_window = Window.orderBy(desc("band"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed_counts.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    bucket_totals = bucket_totals.select(
        "band",
        *(
            (F.sum(name).over(descending_window) - col(name)).alias(f"{name}_above")
            for name in measures
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"total_{name}")
            for name in measures
        ),
    )
    bucket_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = bucketed_counts.join(bucket_totals, "band").withColumns(
        {
            f"{name}_at_least": col(f"{name}_above") + F.sum(name).over(bucket_window)
            for name in measures
        }
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "documents",
        "(total_documents - documents_at_least + documents) / total_documents AS share_at_most",
        "documents_at_least",
        "tokens_at_least",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )
