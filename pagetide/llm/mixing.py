"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4 is
sampled. Each document gets an inclusion probability ``p`` and a random number ``u``, and is ranked by
the odds of ``u`` divided by the odds of ``p``. The lowest ranks form the sample. The sample size is
fixed in the same unit as the targets, so a source misses its target by at most half a document.

The cutoff rank is found from histograms of the ranks. No source is ever sorted or collected, and
the texts are only joined to a lookup table with one row per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagetide.llm.text import words
from pagetide.operators.joins import join_lookup
from pagetide.operators.numbering import numbered
from pagetide.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Bucket widths of the successively finer histograms used to locate a sample's cutoff rank.
_BUCKET_WIDTHS = (2.0**-10, 2.0**-20)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    A total of ``volume`` times the corpus size is split across sources by weight. Each source is capped
    at ``max_copies`` times its own size, and the excess is redistributed to the others by weight. A
    document's size is its word count, or the integer in the column named by ``size``, such as a token
    count. Use a column of ones to measure targets and samples in documents.

    Inclusion probabilities are proportional to the column named by ``importance``, such as a quality score.
    The default is the square root of the size, which slightly favours long documents and so leaves short
    ones near the cutoff to fit the target. Null and negative values are treated as 0 in both columns.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_copies: int = 2
    size: str | None = None
    importance: str | None = None
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def cycled_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the ``cycle`` weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = lit(list(map(float, cycle)))[(col("place") % len(cycle)).cast("int")]
        return (
            numbered(sources, [asc_nulls_last("source")], "place")
            .withColumn("weight", weight)
            .drop("place")
        )

    return assign_weights


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row.

    The result is deterministic: it depends only on ids, texts, sources and the seed. A null text has size
    0, null is a valid source, and a source with no words contributes nothing. Rows with the same id, text
    and source share a random number and are sampled as one larger document. Other columns are ignored, and
    empty input returns no rows.
    """
    doc_stats = materialize(
        docs.select("doc_id", *_build_sampling_columns(config)), "sizes"
    )
    allocated = _with_copy_counts(doc_stats, _build_sampling_plan(doc_stats, config))
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to its copy count from :func:`allocate_copies`."""
    plan = _build_sampling_plan(
        materialize(docs.select(*_build_sampling_columns(config)), "sizes"), config
    )
    allocated = _with_copy_counts(
        docs.select(struct("*").alias("row"), *_build_sampling_columns(config)), plan
    )
    return allocated.select(inline(array_repeat("row", col("copies"))))


def _build_sampling_columns(config: MixConfig) -> list[Column]:
    draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    size = greatest(config.size, lit(0)) if config.size else F.size(words("text"))
    importance = (
        greatest(config.importance, lit(0.0)) if config.importance else sqrt(size)
    )
    return [
        col("source"),
        size.cast("long").alias("size"),
        importance.alias("importance"),
        draw.alias("draw"),
    ]


def _build_sampling_plan(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the per-source parameters that determine each document's copy count."""
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    totals = doc_stats.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.sum(size * col("importance")).alias("weighted_size"),
    )
    sources = materialize(config.weights(totals), "sources")
    quotas = (
        sources.withColumn(
            "target",
            least(
                col("weight") * _solve_words_per_weight(sources, config),
                source_size * config.max_copies,
            ),
        )
        .withColumn(
            "whole", when(source_size > 0, floor(target / source_size)).otherwise(0)
        )
        .withColumn("wanted", target - col("whole") * source_size)
        .withColumn("scale", try_divide("wanted", "weighted_size"))
    )
    cutoffs = _find_sample_cutoffs(
        doc_stats.filter(size > 0), quotas.filter("wanted > 0")
    )
    return materialize(join_lookup(quotas, cutoffs, ["source"], "left"), "mix")


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the requested volume."""
    cap = col("source_size") * config.max_copies
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.volume
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_rank() -> Column:
    """Map the odds ratio ``q`` to ``q / (1 + q)``, preserving order. Probability 1 ranks first and 0 ranks last."""
    draw = col("draw")
    probability = col("scale") * col("importance")
    odds_ratio = (draw / (1 - draw)) / (probability / (1 - probability))
    return (
        when(probability >= 1, draw - 1)
        .when(probability > 0, 1 - 1 / (1 + odds_ratio))
        .otherwise(1 + draw)
    )


def _find_sample_cutoffs(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the ``last_rank`` at which each source reaches its word quota.

    ``take_last`` is true if including that rank comes at least as close to the quota as excluding it.
    """
    rank = _sampling_rank()

    def find_cutoff_bucket(
        ranges: DataFrame, range_width: float, bucket: Column
    ) -> DataFrame:
        """Return the ``bucket`` of each search range in which the quota is reached, and the words needed from it."""
        in_range = (rank >= col("low")) & (rank < col("low") + range_width)
        buckets = (
            join_lookup(doc_stats, ranges, ["source"])
            .filter(in_range)
            .withColumn("low", bucket)
        )
        buckets = buckets.groupBy("source", "scale", "wanted", "low").agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("low")
        ) - col("words")
        return buckets.withColumn("wanted", col("wanted") - preceding_words).filter(
            "wanted > 0 AND wanted <= words"
        )

    ranges, range_width = quotas.select(
        "source", "scale", "wanted", lit(-1.0).alias("low")
    ), float("inf")
    for width in _BUCKET_WIDTHS:
        ranges = materialize(
            find_cutoff_bucket(ranges, range_width, floor(rank / width) * width),
            "sample-ends",
        )
        range_width = width
    cutoffs = find_cutoff_bucket(ranges, range_width, rank)
    return cutoffs.selectExpr(
        "source", "low AS last_rank", "2 * wanted >= words AS take_last"
    )


def _with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    rank = _sampling_rank()
    last_rank = col("last_rank")
    is_sampled = when(col("take_last"), rank <= last_rank).otherwise(rank < last_rank)
    copies = col("whole") + when(is_sampled, 1).otherwise(0)
    return join_lookup(doc_stats, plan, ["source"], "left").withColumn(
        "copies", copies.cast("int")
    )
