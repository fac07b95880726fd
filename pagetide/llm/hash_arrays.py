"""Counts keyed by 64-bit hash, stored as sorted arrays in files that workers memory-map."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# A process is limited to about 65,000 memory mappings in total.
_MAX_MAPPED_SHARDS = 8192
_LOCAL_FILE_SCHEME = "file:"


def serialize_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a shard's sorted hashes and count columns as an uncompressed Arrow record batch."""
    downcast_counts = [
        column.astype(np.min_scalar_type(column.max(initial=0))) for column in counts
    ]
    batch = pa.record_batch(
        [keys, *downcast_counts], ["hash", *(f"count_{n}" for n in range(len(counts)))]
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def write_shards(shards_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its own file in a new folder, partitioned by table ``name`` and ``shard``.

    Spark's text writer leaves the bytes unchanged, and the Arrow reader stops before the appended newline.
    This works with any storage that Spark supports, and failed or retried tasks leave no extra files.
    """
    shards_df.select("name", "shard", col("content").cast("string")).write.partitionBy(
        "name", "shard"
    ).text(folder)
    distribute_to_executors(shards_df.sparkSession, folder)


def distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Copy a folder to the executors, unless it is on a mounted filesystem and can be memory-mapped in place."""
    if not folder.startswith(_LOCAL_FILE_SCHEME):
        spark.sparkContext.addFile(folder, recursive=True)


@dataclass(frozen=True)
class ShardedHashTable:
    """Table ``name`` in ``folder``, with ``width`` counts per hash, partitioned into ``shards`` equal hash ranges."""

    folder: str
    name: str
    shards: int
    width: int

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Group sorted ``keys`` by shard, returning pairs of shard ID and the corresponding slice of ``keys``."""
        shard_ids = ((keys >> 32) * self.shards >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
        return zip(
            shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)])
        )

    def mapped(self, shard: int) -> list[np.ndarray]:
        """Memory-map a shard and return its columns as zero-copy arrays that are paged in on demand."""
        if self.folder.startswith(_LOCAL_FILE_SCHEME):
            folder = self.folder.removeprefix(_LOCAL_FILE_SCHEME)
        else:
            folder = SparkFiles.get(self.folder.rpartition("/")[2])
        (path,) = Path(folder, f"name={self.name}", f"shard={shard}").glob("part-*")
        with pa.memory_map(str(path)) as file:
            return [
                column.to_numpy()
                for column in pa.ipc.open_stream(file).read_next_batch().columns
            ]


class HashTableReader:
    """Per-task reader for a :class:`ShardedHashTable`. Shards are memory-mapped lazily."""

    def __init__(self, table: ShardedHashTable) -> None:
        self._arrays = table
        self._mapped = functools.lru_cache(_MAX_MAPPED_SHARDS)(table.mapped)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's slot (a small unique integer) and counts. Missing keys get slot -1 and zero counts."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        slots = np.full(len(unique_keys), -1)
        counts = np.zeros((self._arrays.width, len(unique_keys)), np.int64)
        for shard, key_slice in self._arrays.by_shard(unique_keys):
            stored_keys, *columns = self._mapped(shard)
            if not len(stored_keys):
                continue
            rows = np.searchsorted(stored_keys[:-1], unique_keys[key_slice])
            hits = np.flatnonzero(stored_keys[rows] == unique_keys[key_slice])
            rows, hits = rows[hits], hits + key_slice.start
            slots[hits] = rows * self._arrays.shards + shard
            for output_column, column in zip(counts, columns):
                output_column[hits] = column[rows]
        return slots[inverse], counts.take(inverse, axis=1)
