"""Python worker utilities for shipping this package to executors and slicing input into size-bounded batches."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Intermediate arrays use tens of bytes per byte of text, so this keeps task memory around 200 MB.
SLICE_BYTES = 4 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if loaded from an archive, which Spark has already shipped."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-sources.zip"
    )
    with _SHIP_LOCK:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    source_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices of about :data:`SLICE_BYTES`. ``text`` must be non-null."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]
            # Arrow's pool would otherwise retain the slice's memory in a worker that may run for hours.
            pa.default_memory_pool().release_unused()


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over texts as UTF-8 bytes, yielding empty bytes for nulls."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
