"""Atomic writes to a directory of Parquet files.

Each write goes to a new subdirectory of ``parts/`` and becomes visible once a versioned commit file
in ``commits/`` references it. Nothing is overwritten or deleted, so an interrupted write leaves the
previous snapshot intact and readers never lose files mid-query. A table supports one writer at a
time and only one stream over its lifetime.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagetide.files import HadoopFileSystem

_STREAM_PREFIX = "stream-"


class WriteId(NamedTuple):
    """Idempotency key for a write: a stream or load id and its monotonically increasing batch number."""

    writer: str
    batch: int = 0

    @classmethod
    def of_stream(cls, stream_id: str, batch_id: int) -> WriteId:
        """Create the id for a micro-batch of the stream whose checkpoint contains ``stream_id``."""
        return cls(f"{_STREAM_PREFIX}{stream_id}", batch_id)


class ConflictingStreamError(RuntimeError):
    """Raised when a second stream writes to a table, as its new checkpoint would replay the log and duplicate data."""


@dataclass(frozen=True)
class Part:
    """Metadata for the subdirectory produced by one write.

    ``level`` is the number of times its rows have been compacted, or ``None`` for bulk writes, which
    are excluded from automatic compaction. ``hidden`` lists time ranges, in microseconds, superseded by later writes.
    ``only_new_keys`` indicates that none of its keys appear in an earlier part.
    """

    folder: str
    level: int | None = None
    hidden: Sequence[Sequence[int]] = ()
    only_new_keys: bool = False


@dataclass(frozen=True)
class Commit:
    """A table snapshot at ``version``, with the latest committed batch for each writer."""

    version: int = 0
    parts: Sequence[Part] = ()
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, write_id: WriteId | None) -> bool:
        """Return whether ``write_id`` has already been committed."""
        return (
            write_id is not None
            and self.batches.get(write_id.writer, -1) >= write_id.batch
        )

    def with_loads(self, load_ids: Sequence[WriteId]) -> Commit:
        """Return a copy of this commit with its non-streaming writers replaced by ``load_ids``."""
        stream_batches = {
            writer: batch_id
            for writer, batch_id in self.batches.items()
            if writer.startswith(_STREAM_PREFIX)
        }
        return Commit(self.version, self.parts, {**stream_batches, **dict(load_ids)})


class TableDirectory:
    """The data parts and commit log of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a directory listing."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_unused
            )
            - 1
        )
        if version == 0:
            return Commit()
        metadata = json.loads(self._files.read_text(self._commit_path(version)))
        return Commit(
            version, [Part(**part) for part in metadata["parts"]], metadata["batches"]
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Commit:
        """Atomically replace the table contents with ``df``."""
        previous = self.latest()
        return self.commit(previous, [Part(self.write_part(df, partition_by))])

    def read(self, schema: str) -> DataFrame:
        """Read the rows written by the last :meth:`replace`."""
        parts = self.latest().parts
        if len(parts) != 1:
            raise ValueError(f"{self.path} holds {len(parts)} writes instead of one")
        return self.read_part(parts[0], schema)

    def write_part(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new part directory, which is invisible to readers until committed."""
        dir_name = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(self.part_path(dir_name))
        return dir_name

    def read_part(self, part: Part, schema: str) -> DataFrame:
        """Read a single part with the given schema."""
        return self._spark.read.schema(schema).parquet(self.part_path(part.folder))

    def partition_values(self, part: Part) -> list[str]:
        """List a part's partition values as they appear in the directory names."""
        return [
            name.partition("=")[2]
            for name in self._files.names_in(self.part_path(part.folder))
            if "=" in name
        ]

    def commit(
        self, previous: Commit, parts: Sequence[Part], write_id: WriteId | None = None
    ) -> Commit:
        """Commit ``parts`` as the new snapshot. Fails if ``previous`` is no longer the latest commit."""
        batches = (
            {**previous.batches, write_id.writer: write_id.batch}
            if write_id
            else previous.batches
        )
        if sum(writer.startswith(_STREAM_PREFIX) for writer in batches) > 1:
            raise ConflictingStreamError(
                f"{self.path} belongs to another stream: use its checkpoint, or a new folder"
            )
        commit = Commit(previous.version + 1, list(parts), batches)
        self._files.create_text(
            self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        return commit

    def part_path(self, dir_name: str) -> str:
        """Return the full path of a part directory."""
        return f"{self.path}/parts/{dir_name}"

    def unused_folders(self) -> list[str]:
        """List part directories not referenced by the latest commit: superseded, orphaned or still being written."""
        referenced_dirs = {part.folder for part in self.latest().parts}
        names = self._files.names_in(f"{self.path}/parts")
        return [self.part_path(name) for name in names if name not in referenced_dirs]

    def _is_unused(self, version: int) -> bool:
        return not self._files.exists(self._commit_path(version))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"
