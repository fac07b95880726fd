"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns of ``table`` and cast them to its schema. A missing column raises an error."""
    df = spark.read.parquet(table_path(data_dir, table))
    return df.select(
        *(col(name).cast(data_type) for name, data_type in TABLE_SCHEMAS[table].items())
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return read_corpus_table(spark, data_dir, "documents")
