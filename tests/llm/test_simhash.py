"""Test SimHash grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from pagetide.llm import queries
from pagetide.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    split_lowercase_words,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df, get_physical_plan, collect_rows, setting


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, reference_close_pairs(values))
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(("max_distance", "max_list"), [(4, 4096), (4, 6), (6, 40)])
def test_index_preserves_components_regardless_of_posting_list_splits(
    spark, max_distance, max_list
):
    rng = random.Random(max_list)
    values = set()
    for num_flips in [*range(9)] * 25:
        base = rng.getrandbits(64)
        flip_mask = sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_flips)
        )
        values |= {base, base ^ flip_mask}
    values |= {rng.getrandbits(26) for _ in range(300)}
    values = {value - 2**63 for value in values}

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        fingerprints_df = make_df(spark, "fingerprint bigint", zip(values))
        edges = collect_rows(
            build_fingerprint_edges(fingerprints_df, max_distance, max_list)
        )
    assert reference_components(values, edges) == reference_components(
        values, reference_close_pairs(values, max_distance)
    )


def test_rejects_max_distance_too_large_to_guarantee_a_matching_byte(spark):
    with pytest.raises(ValueError, match="from 0 to 7"):
        build_fingerprint_edges(make_df(spark, "fingerprint bigint", []), 8)


def test_sample_groups_match_brute_force(spark, samples):
    expected = expected_groups(read_sample_rows(samples, "documents", "doc_id", "text"))
    result = queries.simhash_groups(spark, str(samples / "sf0.01"))
    assert as_multiset(result) == as_multiset(
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    long_text = generate_prose(7, 3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (21, long_text, "a"),
        (20, f"{long_text} more", "b"),
        (None, long_text.upper().replace("É", "é"), "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = expected_groups(rows)
    groups = collect_rows(find_near_duplicate_groups(docs))
    assert as_multiset(
        (doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in groups
    ) == as_multiset(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_rows = {
        row
        for row, (doc_id, _, min_doc_id) in zip(rows, expected)
        if doc_id == min_doc_id
    }
    assert as_multiset(
        deduplicated_df.select("doc_id", "text", "source")
    ) == as_multiset(expected_rows)
    assert {20} == {
        doc_id
        for doc_id, text, _ in expected_rows
        if text and text.lower().startswith(long_text)
    }


def test_document_text_is_shuffled_once(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(
            drop_near_duplicates(documents(spark, [(1, "a text"), (2, "another")]))
        )
    assert len(re.findall(r"Exchange\nInput .*\b(?:row|first)#", plan)) == 1


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
