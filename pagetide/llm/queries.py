"""Queries that apply each training-data operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    length,
    lit,
    lower,
    lpad,
)

from pagetide.llm import recipe
from pagetide.llm.html_extraction import extract_main_text
from pagetide.llm.kneser_ney import score_texts, train_model
from pagetide.llm.line_dedup import dedup_lines
from pagetide.llm.mixing import allocate_copies
from pagetide.llm.packing import pack_documents
from pagetide.llm.quality_classifier import THRESHOLD, score_documents
from pagetide.llm.quality_rules import BASE_RULES, apply_rules
from pagetide.llm.simhash import find_near_duplicate_groups
from pagetide.llm.tables import documents, read_corpus_table
from pagetide.llm.token_counts import compute_length_histogram
from pagetide.llm.winnowing import fingerprint_documents


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's position and checksum."""
    return recipe.with_checksums(pack_documents(documents(spark, data_dir))).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    allocated = allocate_copies(documents(spark, data_dir), recipe.MIX_CONFIG)
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def winnowed_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashes and positions that winnowing selects from each document."""
    return fingerprint_documents(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Kneser-Ney model on six sevenths of the documents and score every document."""
    docs = documents(spark, data_dir)
    model = train_model(
        docs.filter(~recipe.is_language_model_holdout()), recipe.MODEL_ORDER
    )
    return score_texts(docs, model).select(
        "doc_id",
        recipe.is_language_model_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens.total).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated token total at each length."""
    return compute_length_histogram(documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    return apply_rules(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels and score every document."""
    docs = documents(spark, data_dir)
    return score_documents(
        docs, recipe.train_quality_classifier(docs, data_dir)
    ).select(
        "doc_id",
        recipe.is_classifier_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or single-edit near duplicates of an earlier line in the corpus."""
    return dedup_lines(documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
