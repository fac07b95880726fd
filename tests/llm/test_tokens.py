"""Test the per-word encoder and the token length histogram against the reference tokenizer."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetide.llm import queries
from pagetide.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)
from pagetide.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_token_ids,
    read_sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import as_multiset, collect_rows

FRAGMENTS = [*"   \n\t  　\x85\x1caé×1.,'s日😀", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, memory_bytes=2000), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_reference_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def expected_histogram(lengths):
    return as_multiset(
        (
            length,
            count,
            float(f"{sum(n <= length for n in lengths) / len(lengths):.12g}"),
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(min(n, length) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for length, count in Counter(lengths).items()
    )


def test_histogram_totals_quantiles_and_truncation_stats_match_reference(
    spark, samples
):
    lengths = sorted(
        map(
            len,
            reference_token_ids(
                text for (text,) in read_sample_rows(samples, "documents", "text")
            ),
        )
    )
    histogram = queries.token_length_histogram(spark, str(samples / "sf0.01"))
    assert as_multiset(histogram) == expected_histogram(lengths)

    probabilities = [0, 0.25, 0.5, 0.999, 1]
    expected_quantiles = {
        p: lengths[max(0, math.ceil(p * len(lengths)) - 1)] for p in probabilities
    }
    assert (
        dict(collect_rows(compute_length_quantiles(histogram, probabilities)))
        == expected_quantiles
    )

    limits = [0, 1, lengths[500] - 1, lengths[500], 2048, lengths[-1], 10**9]
    assert sorted(collect_rows(compute_truncation_stats(histogram, limits))) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens := sum(min(n, limit) for n in lengths),
            sum(lengths) - retained_tokens,
        )
        for limit in limits
    ]


def test_histogram_counts_all_edge_case_documents(spark):
    histogram = compute_length_histogram(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    assert as_multiset(histogram) == expected_histogram(
        [len(ids) for ids in reference_token_ids(row[1] for row in EDGE_CASE_DOCUMENTS)]
    )


def test_empty_input_returns_empty_histogram(spark):
    assert compute_length_histogram(documents(spark, [])).count() == 0
