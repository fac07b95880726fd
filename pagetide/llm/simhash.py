"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index on fingerprint bytes.

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight bytes.
Distinct fingerprints are grouped into posting lists by byte position and value. Within a list, pairs
with at least that many matching bytes become candidates and are verified by Hamming distance.
Each task emits a spanning forest of the matches instead of every matching pair.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from pagetide.llm.workers import ship_package, slice_by_size, iter_utf8_texts
from pagetide.operators.components import find_component_roots
from pagetide.operators.joins import join_lookup
from pagetide.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Longer posting lists are split. This caps the comparisons per posting, so the work stays linear.
MAX_POSTING_LIST_SIZE = 4096

_SEED = 42
_FINGERPRINT_BYTES = 8
_POSTING_LIST_KEYS = ["mask", "bytes"]
_CHUNK_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is one shingle; blank text returns zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.int32)
        for start in range(0, len(hashes), _CHUNK_SIZE)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, and sharing an id does not connect two texts. ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", _build_fingerprint_column(docs, shingle_words)),
        "fingerprints",
    )
    fingerprint_groups = _with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        max_distance,
        max_list_size,
    )
    component_ids = fingerprint_groups.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    components = join_lookup(fingerprint_groups.drop("first"), component_ids, ["root"])
    return join_lookup(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Keep exactly one row with the minimum id per :func:`find_near_duplicate_groups` group, with all columns."""
    identity = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprints = docs.select(
        identity.alias("identity"), _build_fingerprint_column(docs, shingle_words)
    )
    min_identity = F.min("identity").alias("identity")
    representatives = (
        _with_component_roots(
            fingerprints.groupBy("fingerprint").agg(min_identity),
            max_distance,
            max_list_size,
        )
        .groupBy("root")
        .agg(min_identity)
    )
    # Two non-null numeric keys let the deduplication and the join share one shuffle.
    join_keys = ["id_digest", "digest"]
    deduplicated = (
        docs.select(xxhash64("doc_id"), xxhash64("text"), struct("*"))
        .toDF(*join_keys, "row")
        .dropDuplicates(join_keys)
    )
    representative_keys = representatives.select(
        xxhash64("identity.doc_id"), "identity.digest"
    ).toDF(*join_keys)
    return deduplicated.join(representative_keys, join_keys).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each near-duplicate component of distinct ``fingerprint`` values."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"no byte is sure to be shared unless the distance is from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    ship_package(fingerprints.sparkSession)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, _CHUNK_SIZE):
                yield _find_spanning_edges(
                    batch["members"][chunk].flatten().to_numpy(),
                    sizes[chunk],
                    max_distance,
                )

    postings = _build_posting_lists(
        fingerprints.select("fingerprint"), max_distance, max_list_size
    )
    posting_lists = postings.groupBy(*_POSTING_LIST_KEYS, "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    return (
        posting_lists.filter(size("members") > 1)
        .select("members")
        .mapInArrow(generate_edges, "one long, other long")
    )


def _build_fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_utf8_texts(texts)],
            pa.int64(),
        )

    return fingerprint(col("text").cast("string")).alias("fingerprint")


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Add a ``root`` column identifying each connected component. Expects one row per fingerprint."""
    fingerprints = materialize(fingerprints, "distinct-fingerprints")
    roots = find_component_roots(
        build_fingerprint_edges(fingerprints, max_distance, max_list_size),
        "one",
        "other",
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Assign fingerprints to short posting lists so that every near-duplicate pair shares at least one.

    A near-duplicate pair's first matching byte is at position ``max_distance`` or earlier, so later
    positions need no lists. An oversized list is subdivided on each position where the next matching
    byte can occur. Lists that are still oversized after all guaranteed matching bytes are used are tiled.
    """
    pending = fingerprints.selectExpr("fingerprint", "-1 AS position", "0L AS mask")
    completed = []
    for last_position in range(max_distance, _FINGERPRINT_BYTES):
        postings = (
            pending.selectExpr(
                "fingerprint",
                "mask",
                f"explode(sequence(position + 1, {last_position})) AS position",
            )
            .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
            .selectExpr("*", "fingerprint & mask AS bytes", "0L AS tile")
        )
        oversized_lists = materialize(
            postings.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .filter(col("count") > max_list_size),
            "long-lists",
        )
        if oversized_lists.isEmpty():
            return functools.reduce(DataFrame.unionByName, completed, postings)
        completed.append(
            join_lookup(postings, oversized_lists, _POSTING_LIST_KEYS, "left_anti")
        )
        pending = materialize(
            join_lookup(postings, oversized_lists, _POSTING_LIST_KEYS),
            "crowded-postings",
        )
    return functools.reduce(
        DataFrame.unionByName, completed, _tile_posting_lists(pending, max_list_size)
    )


def _tile_posting_lists(postings: DataFrame, max_list_size: int) -> DataFrame:
    """Hash-partition each list into blocks of about half the size limit and create a tile per pair of blocks."""
    num_blocks = ceil(2 * col("count") / max_list_size)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    block_pairs = postings.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).filter(block != other_block)
    return block_pairs.withColumn(
        "tile", least(block, other_block) * num_blocks + greatest(block, other_block)
    ).drop("count", "other")


def _find_spanning_edges(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Find spanning edges in the flattened posting lists in ``members`` by comparing entries at increasing offsets."""
    indices = np.arange(len(members))
    successor_counts = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    sort_order = np.argsort(successor_counts, kind="stable")
    successor_counts = successor_counts[sort_order]
    fingerprints = members[sort_order]

    roots = indices.copy()
    for offset in range(1, sizes.max()):
        start = np.searchsorted(successor_counts, offset)
        left = sort_order[start:]
        diff_bits = fingerprints[start:] ^ members[offset:][left]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = left[
            candidates[
                np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= max_distance
            ]
        ]
        _union_components(roots, matches, matches + offset)
    has_parent = roots != indices
    return pa.record_batch(
        {"one": members[has_parent], "other": members[roots[has_parent]]}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place (union-find). Paths are fully compressed on entry and on exit."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
