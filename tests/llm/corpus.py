"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key line lines kept place size draw copies target weight count identity fingerprint root node "
    "score importance label length piece ids offset n_tokens n_words documents _digest _key"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text in which about a third of the words are stop words and the rest rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 1 / 3
            else "".join(
                rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9))
            )
        )
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (0, None, "a"),
    (1, "", "a"),
    (2, " \t\n\x0b\x0c\r", None),
    (3, "One", "b"),
    (4, "ÉCOLE École école x　y 😀😀 é \x00 \x1c\x85", "B"),
    (5, "twice the same row, id and all", "b"),
    (5, "twice the same row, id and all", "b"),
    (6, "one id", "b"),
    (6, "with two texts\r\nand a carriage return\n\n", None),
    (None, "a text without an id", "é"),
    (None, None, None),
    (-(2**63), generate_prose(1, 40), ""),
    (2**63 - 1, generate_prose(2, 30_000), "😀"),
    (9, "x" * 50_000, "￿"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names and a map column, all of which operators must tolerate."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def read_sample_rows(
    samples_dir: Path, table: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(
                samples_dir / scale / f"{table}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_ids(
    texts: Iterable[str | None], filename: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and return its token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
