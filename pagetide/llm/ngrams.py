"""Count the words and n-grams of a corpus with Spark and store the counts in sorted hash arrays.

Each record is a column of a uint64 matrix: an n-gram's words followed by its counts. Tasks pre-aggregate
by n-gram before every shuffle and emit one compressed block per shard. Shards are range-partitioned on the
hash of the full n-gram, so a frequent word or context is spread across all shards and does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.hash_arrays import (
    ShardedHashTable,
    HashTableReader,
    serialize_shard,
    write_shards,
)
from pagetide.llm.workers import slice_text_batches

# Counts stored per lower-order n-gram: its continuation count (distinct preceding words); the total count of
# its one-word extensions; and the number of those extensions with a count of one, two, and three or more.
LOWER_ORDER_COUNTS = 5

# Word ids are vocabulary slots offset by two, reserving 0 for the start token and 1 for unknown words.
_FIRST_WORD_ID = 2
_BLOCK_SCHEMA = "shard int, block binary"


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: distinct token ``hashes``, flattened ``indexes`` into them, and text ``lengths``."""

    hashes: np.ndarray
    indexes: np.ndarray
    lengths: np.ndarray


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split each text into ASCII-lowercased words and append an end token, hashed as the empty string."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.values).to_numpy() > 0
    offsets = np.append(0, np.cumsum(is_word))[split.offsets.to_numpy()]
    words = split.values.filter(is_word).dictionary_encode()
    distinct = [
        *words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        b"",
    ]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return TokenBatch(
        hashes,
        np.insert(words.indices.to_numpy(), offsets[1:], len(distinct) - 1),
        np.diff(offsets) + 1,
    )


def word_ids(
    tokens: TokenBatch, slots: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids, with each text left-padded by ``order - 1`` start tokens, and the non-padding positions."""
    padding = (order - 1) * np.arange(1, len(tokens.lengths) + 1)
    positions = np.arange(len(tokens.indexes)) + np.repeat(padding, tokens.lengths)
    ids = np.zeros(positions[-1] + 1, np.uint64)
    ids[positions] = (slots + _FIRST_WORD_ID)[tokens.indexes]
    return ids, positions


def hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    """Hash n-grams, given as one array per word position, with the SplitMix64 mixing steps."""
    keys = np.zeros(len(words[0]), np.uint64)
    for word in words:
        keys += word + 0x9E3779B97F4A7C15
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            keys ^= keys >> shift
            keys *= factor
        keys ^= keys >> 31
    return keys


def count_words(texts: DataFrame, vocabulary: ShardedHashTable) -> None:
    """Write the frequency of each token in ``texts`` to ``vocabulary``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = tokenize(batch["text"])
            yield _blocks(
                np.stack(
                    [tokens.hashes, np.bincount(tokens.indexes).astype(np.uint64)]
                ),
                vocabulary,
            )

    _write_count_tables(texts.mapInArrow(count_partition, _BLOCK_SCHEMA), [vocabulary])


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, tables: Sequence[ShardedHashTable]
) -> None:
    """Write n-gram counts to ``tables``, deriving each lower order from the one above it.

    ``tables`` must hold one table per order, starting at 1, all in the same folder.
    """
    order = len(tables)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_reader = HashTableReader(vocabulary)
        for batch in slice_text_batches(batches):
            tokens = tokenize(batch["text"])
            slots, _ = vocabulary_reader.find(hash_ngrams([tokens.hashes]))
            ids, positions = word_ids(tokens, slots, order)
            words = [ids[positions - lag] for lag in reversed(range(order))]
            yield _blocks(
                np.stack([*words, np.ones(len(positions), np.uint64)]), tables[-1]
            )

    _write_count_tables(texts.mapInArrow(count_partition, _BLOCK_SCHEMA), tables)


class FrequencySpectrum(NamedTuple):
    """A table's total count, number of n-grams with a nonzero count, and counts of counts from one to four."""

    total: int
    distinct: int
    once: int
    twice: int
    thrice: int
    four_times: int


def compute_frequency_spectrum(
    spark: SparkSession, table: ShardedHashTable
) -> FrequencySpectrum:
    """Aggregate the frequency spectrum across all shards of a fully written table."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts = table.mapped(shard)[1]
                spectrum = FrequencySpectrum(
                    counts.sum(),
                    (counts > 0).sum(),
                    *((counts == n).sum() for n in (1, 2, 3, 4)),
                )
                yield pa.record_batch(
                    {name: [int(value)] for name, value in spectrum._asdict().items()}
                )

    schema = ", ".join(f"`{name}` long" for name in FrequencySpectrum._fields)
    shard_stats = spark.range(table.shards).mapInArrow(summarize_shards, schema)
    return FrequencySpectrum(
        *shard_stats.agg(*map(F.sum, FrequencySpectrum._fields)).first()
    )


def _write_count_tables(blocks: DataFrame, tables: Sequence[ShardedHashTable]) -> None:
    """Aggregate ``blocks`` into the last of ``tables``, derive each lower order in turn, and write all shards."""
    files = []
    for table, lower_table in reversed(list(zip(tables, [None, *tables]))):
        # A placeholder row per shard ensures that empty shards get a file too, so a missing file is always an error.
        placeholders = blocks.sparkSession.range(table.shards).selectExpr(
            "int(id) AS shard", "binary(NULL) AS block"
        )
        shards = blocks.union(placeholders).groupBy("shard")
        files.append(_files(shards, table))
        blocks = lower_table and _build_lower_order_blocks(shards, table, lower_table)
    write_shards(reduce(DataFrame.union, files), tables[0].folder)


def _files(shards: GroupedData, table: ShardedHashTable) -> DataFrame:
    def build_shard_file(shard: pa.Table) -> pa.Table:
        keys, records = _merge_shard_blocks(shard, table)
        content = serialize_shard(keys, records[-table.width :])
        return pa.table(
            {"name": [table.name], "shard": shard["shard"][:1], "content": [content]}
        )

    return shards.applyInArrow(
        build_shard_file, "name string, shard int, content binary"
    )


def _build_lower_order_blocks(
    shards: GroupedData, table: ShardedHashTable, lower_table: ShardedHashTable
) -> DataFrame:
    def build_blocks(shard: pa.Table) -> pa.Table:
        _, records = _merge_shard_blocks(shard, table)
        return pa.table(
            _blocks(
                _derive_lower_order_records(
                    records[: -table.width], records[-table.width]
                ),
                lower_table,
            )
        )

    return shards.applyInArrow(build_blocks, _BLOCK_SCHEMA)


def _merge_shard_blocks(
    shard: pa.Table, table: ShardedHashTable
) -> tuple[np.ndarray, np.ndarray]:
    decompressed = [
        _decompress_records(block) for block in shard["block"].drop_null().to_pylist()
    ]
    return _sum_by_ngram(
        np.hstack(decompressed or [np.zeros((2 + table.width, 0), np.uint64)]), table
    )


def _derive_lower_order_records(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Emit a continuation count for the suffix and extension counts for the prefix of each distinct n-gram."""
    words = words[:, counts > 0]
    counts = counts[counts > 0]
    lower_order = len(words) - 1
    records = np.zeros((lower_order + LOWER_ORDER_COUNTS, 2 * len(counts)), np.uint64)
    suffixes = records[:, : len(counts)]
    prefixes = records[:, len(counts) :]
    suffixes[:lower_order], suffixes[lower_order] = words[1:], 1
    prefixes[:lower_order], prefixes[lower_order + 1 :] = words[:-1], (
        counts,
        counts == 1,
        counts == 2,
        counts >= 3,
    )
    return records


def _sum_by_ngram(
    records: np.ndarray, table: ShardedHashTable
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram and return the sorted hash keys with one aggregated record per key."""
    keys = hash_ngrams(records[: -table.width])
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    summed = records.take(sort_order[group_starts], axis=1)
    for row in range(-table.width, 0):
        summed[row] = np.add.reduceat(records[row][sort_order], group_starts)
    return keys[group_starts], summed


def _blocks(records: np.ndarray, table: ShardedHashTable) -> pa.RecordBatch:
    keys, summed = _sum_by_ngram(records, table)
    blocks = {
        shard: _compress_records(summed[:, shard_slice])
        for shard, shard_slice in table.by_shard(keys)
    }
    return pa.record_batch(
        {
            "shard": pa.array(blocks, pa.int32()),
            "block": pa.array(blocks.values(), pa.binary()),
        }
    )


def _compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. High bytes are mostly zero, so grouping by significance compresses well."""
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), -1, 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(records)]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_records(block: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
        block[0], 8, -1
    )
    return (
        np.ascontiguousarray(planes.transpose(0, 2, 1))
        .view(np.uint64)
        .reshape(block[0], -1)
    )
