"""Tests for bin completion against exhaustive search, and for packed sequences against the tokenizer output."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import queries
from pagetide.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from pagetide.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using bitmask DP over the best (bin count, last bin load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for items in bins for size in items) == Counter(sizes)
    assert all(sum(items) <= capacity for items in bins)


def expected_pieces(rows, capacity):
    for (doc_id, *_), token_ids in zip(
        rows, reference_token_ids(row[1] for row in rows)
    ):
        token_ids = [*token_ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 41), max_size=11)
    | st.lists(st.integers(8, 21), min_size=6, max_size=11)
)
def test_bin_completion_finds_optimal_packing(sizes):
    bins = pack_bins(sizes, 41)
    assert_valid_packing(bins, sizes, 41)
    assert bin_count_lower_bound(sizes, 41) <= len(bins) == optimal_bin_count(sizes, 41)


def test_bin_completion_beats_best_fit_on_exact_fit_triples():
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 300)) for _ in range(20)]
    sizes = [size for a, b in pairs for size in (a, b, 1024 - a - b)]
    assert len(pack_bins(sizes, 1024)) == 20 < len(best_fit_decreasing(sizes, 1024))


def test_packs_all_items_when_step_limit_is_reached():
    sizes = random.Random(1).choices(range(250, 520), k=3000)
    for max_steps in (0, 50, 5000):
        bins = pack_bins(sizes, 1024, max_steps)
        assert_valid_packing(bins, sizes, 1024)
        assert len(bins) <= len(best_fit_decreasing(sizes, 1024))


def test_edge_case_documents_round_trip_through_packing(spark):
    boundary_rows = [(100 + n, " a" * n, "a") for n in (62, 63, 64, 126, 127, 128)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        *((200 + n, generate_prose(n, n % 25), "a") for n in range(150)),
    ]
    packed = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64, shard_pieces=40
    )
    pieces = collect_dicts(packed)
    assert max(sequence_lengths(pieces)) == 64

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed))
    }
    unpacked_pieces = Counter(
        (
            *tuple(piece.values())[:4],
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ],
        )
        for piece in pieces
    )
    assert unpacked_pieces == Counter(expected_pieces(rows, 64))


def test_sample_packs_into_fewer_sequences_than_best_fit(spark, samples):
    pieces = collect_dicts(queries.packed_pieces(spark, str(samples / "sf0.01")))
    expected = expected_pieces(
        read_sample_rows(samples, "documents", "doc_id", "text"), 1024
    )
    assert {tuple(piece.values())[:5] for piece in pieces} == {
        (*row[:4], zlib.crc32(row[4])) for row in expected
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024
    sizes = [piece["length"] for piece in pieces]
    assert (
        len(lengths)
        <= bin_count_lower_bound(sizes, 1024) + 1
        < len(best_fit_decreasing(sizes, 1024))
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0
