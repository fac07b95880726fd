"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except
the last preserves its input columns. Handling of nulls, duplicate rows and empty tables is defined by
each stage's underlying operator.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pagetide.llm import recipe
from pagetide.llm.line_dedup import drop_repeated_lines
from pagetide.llm.mixing import mix_documents
from pagetide.llm.packing import pack_documents
from pagetide.llm.quality_classifier import filter_by_quality_score
from pagetide.llm.simhash import drop_near_duplicates
from pagetide.llm.tables import documents
from pagetide.session import build_session
from pagetide.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return filter_by_quality_score(docs, recipe.train_quality_classifier(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first. Drop documents that lose all their words."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep the original id."""
    return mix_documents(docs, recipe.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return the packed chunks with their ids and positions."""
    return recipe.with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared workspace."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack the documents of a data folder."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
