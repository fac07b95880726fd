"""Pack documents into training sequences of bounded length, splitting only those that exceed it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pagetide.llm import bin_completion
from pagetide.llm.text import null_to_empty
from pagetide.llm.tokens import broadcast_encoder
from pagetide.llm.workers import slice_text_batches
from pagetide.workspace import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Tokenize documents and bin-pack them into as few sequences of ``capacity`` tokens as the search can find.

    Each document is encoded as its token ids followed by ``eos_id``. Documents longer than ``capacity``
    are split into pieces of that length; only the first may be shorter. Returns one row per piece:
    ``doc_id``, ``piece`` (zero-based), ``start`` and ``length`` in the document, ``ids`` (little-endian
    32-bit), ``sequence_id`` and the ``offset`` in that sequence. Pieces in a sequence are contiguous.

    Full-length pieces become their own sequences and are not shuffled. The lengths of the other pieces
    are hash-partitioned into shards of about ``shard_pieces`` to avoid skew by document, length or source,
    and each shard is packed by :mod:`~pagetide.llm.bin_completion`.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, even if its id is duplicated
    or null. Other columns are ignored, and empty input returns no rows.
    """
    tokenized = _tokenize_into_pieces(docs, capacity, eos_id, tokenizer_path)
    pieces = materialize(
        tokenized.withColumn("piece_key", monotonically_increasing_id()), "pieces"
    )
    short_pieces = pieces.filter(col("length") < capacity)
    n_shards = max(1, -(-short_pieces.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _place(shard, capacity)

    lengths = short_pieces.select(
        pmod(xxhash64("piece_key"), lit(n_shards)).alias("shard"), "piece_key", "length"
    )
    # The search is CPU-heavy despite its small input, so the shards must not be coalesced into one partition.
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_shard = lengths.repartition(n_partitions, "shard").groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard, "piece_key long, sequence_id long, offset long"
    )
    full_piece_columns = {
        "sequence_id": col("piece_key"),
        "offset": lit(0).cast("long"),
    }
    full_pieces = pieces.filter(col("length") == capacity).withColumns(
        full_piece_columns
    )
    return full_pieces.unionByName(short_pieces.join(assignments, "piece_key")).drop(
        "piece_key"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _tokenize_into_pieces(
    docs: DataFrame, capacity: int, eos_id: int, tokenizer_path: str | None
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                capacity,
            )

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into pieces, given their concatenated token ``ids`` and the token count of each document."""
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    byte_offsets = np.append(0, np.cumsum(length) * _TOKEN_ID_DTYPE.itemsize)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(_TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )


def _place(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard. Each sequence uses the key of its first piece as a globally unique id."""
    lengths = shard["length"].to_pylist()
    keys_by_length = defaultdict(list)
    for key, length in sorted(zip(shard["piece_key"].to_pylist(), lengths)):
        keys_by_length[length].append(key)

    assignments = []
    for sequence in bin_completion.pack_bins(lengths, capacity):
        sequence_id = keys_by_length[sequence[0]][-1]
        offset = 0
        for length in sequence:
            assignments.append(
                {
                    "piece_key": keys_by_length[length].pop(),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )
            offset += length
    return pa.Table.from_pylist(assignments)
