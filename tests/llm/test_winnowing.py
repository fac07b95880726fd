"""Test winnowing against a rolling-hash reference implementation and verify its detection guarantee."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
import xxhash

from pagetide.llm.__main__ import main
from pagetide.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_multiset, make_df, get_physical_plan, collect_rows


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_fingerprint(text, gram_words, window):
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in split_words(text)]
    if not hashes:
        return ()
    hashes += [0] * (gram_words - len(hashes))
    rolling_hash, ngram_hashes = 0, []
    for incoming, outgoing in zip(hashes, [0] * gram_words + hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1) ^ rotate_left(outgoing, gram_words) ^ incoming
        )
        ngram_hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    ngram_hashes = ngram_hashes[gram_words - 1 :]
    windows = [
        range(len(ngram_hashes))[start : start + window]
        for start in range(max(1, len(ngram_hashes) - window + 1))
    ]
    return tuple(
        (pos, ngram_hashes[pos])
        for pos in sorted(
            {min(reversed(span), key=ngram_hashes.__getitem__) for span in windows}
        )
    )


@pytest.mark.parametrize(("gram_words", "window"), [(5, 8), (1, 1), (2, 5), (3, 11)])
def test_each_window_selects_its_rightmost_minimum(spark, gram_words, window):
    ties = [(30, "same " * 30, "a"), (31, "a b " * 20, "a"), (32, "a b c " * 9, "a")]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *ties,
        *((100 + n, generate_prose(n, n), "a") for n in range(25)),
    ]
    result = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows)), gram_words, window
    )
    assert as_multiset(result) == as_multiset(
        (doc_id, reference_fingerprint(text, gram_words, window))
        for doc_id, text, _ in rows
    )


def test_twelve_word_overlap_is_always_detected_at_the_correct_position(spark):
    overlaps = [generate_prose(1000 + n, 12) for n in range(200)]
    pairs = [
        (
            f"{generate_prose(n, 17)} {words} a",
            f"{generate_prose(500 + n, 3)} {words} b",
        )
        for n, words in enumerate(overlaps)
    ]
    for left, right in collect_rows(
        make_df(spark, "a string, b string", pairs).select(
            fingerprint("a"), fingerprint("b")
        )
    ):
        assert {(pos - 17, value) for pos, value in left} & {
            (pos - 3, value) for pos, value in right
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_prose(seed, 2000) for seed in range(3))
    pairs = [
        (a, a.replace(" ", "\n ")),
        (f"{a} {b}", f"{a} {c}"),
        (a, b),
        (None, ""),
        ("", "word"),
    ]
    similarity_df = make_df(spark, "a string, b string", pairs).select(
        jaccard_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert [value for (value,) in collect_rows(similarity_df)] == [
        1,
        pytest.approx(1 / 3, abs=0.03),
        0,
        1,
        0,
    ]


def test_formats_fingerprint_as_text(spark):
    text = generate_prose(0, 40)
    expected = " ".join(
        f"{pos}:{value % 2**64:X}" for pos, value in reference_fingerprint(text, 5, 8)
    )
    assert collect_rows(
        documents(spark, [(1, text), (2, None)]).select(
            format_fingerprint(fingerprint("text"))
        )
    ) == [(expected,), ("",)]


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, samples):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    assert not re.findall(
        "Python|Arrow|Exchange", get_physical_plan(fingerprint_documents(docs))
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_cli_writes_fingerprints_for_data_directory(spark, samples, tmp_path):
    main(
        [
            "winnowed_fingerprints",
            "--data",
            str(samples / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    rows = read_sample_rows(samples, "documents", "doc_id", "text", scale="sf0.001")
    assert as_multiset(pq.read_table(tmp_path / "result")) == as_multiset(
        (doc_id, reference_fingerprint(text, 5, 8)) for doc_id, text in rows
    )
