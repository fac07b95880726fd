"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

Every n-gram of ``gram_words`` words is hashed, and the minimum of each ``window_size`` consecutive hashes
is selected, taking the rightmost on ties. Two texts that share ``gram_words + window_size - 1`` consecutive
words are guaranteed to share a selected hash, whose positions locate the match. No shuffle is required.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pagetide.llm.text import indexes, let, words

GRAM_WORDS = 5
WINDOW = 8


def fingerprint_documents(
    docs: DataFrame, gram_words: int = GRAM_WORDS, window_size: int = WINDOW
) -> DataFrame:
    """Return ``doc_id`` and the :func:`fingerprint` of ``text`` for every input row. Other columns are ignored."""
    return docs.select(
        "doc_id", fingerprint("text", gram_words, window_size).alias("fingerprint")
    )


def fingerprint(
    text: Column | str, gram_words: int = GRAM_WORDS, window_size: int = WINDOW
) -> Column:
    """Return the selected n-grams in text order, each with its first word's zero-based ``position`` and its ``hash``.

    Text shorter than an n-gram counts as one n-gram, and too few n-grams to fill a window count as one
    window. Only null or blank text has an empty fingerprint. The type and amount of whitespace are ignored.
    """
    if gram_words < 1 or window_size < 1:
        raise ValueError("a gram needs a word, and a window needs a gram")

    def select_hashes(gram_hashes: Column) -> Column:
        positions = array_distinct(_find_window_minima(gram_hashes, window_size))
        return transform(
            positions,
            lambda pos: struct(pos.alias("position"), gram_hashes[pos].alias("hash")),
        )

    word_hashes = transform(words(text), lambda word: xxhash64(word))
    return let(
        let(word_hashes, lambda hashes: _compute_rolling_hashes(hashes, gram_words)),
        select_hashes,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection = array_intersect(left["hash"], right["hash"])
    union = array_union(left["hash"], right["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def format_fingerprint(entries: Column) -> Column:
    """Serialize a fingerprint as ``position:HASH`` pairs, for sinks that do not support arrays."""
    return array_join(
        transform(
            entries,
            lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
        " ",
    )


def _compute_rolling_hashes(word_hashes: Column, gram_words: int) -> Column:
    """Compute the cyclic polynomial rolling hash (Cohen, 1997) of each n-gram.

    Rolling rotates the hash by one bit per word, so an n-gram's hash is the XOR of its word hashes,
    each rotated by its distance from the end. This form allows all n-grams to be hashed in one pass.
    """

    def rotate_left(value: Column, bits: int) -> Column:
        return (
            shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
            if bits
            else value
        )

    def hash_all_grams(padded: Column) -> Column:
        def hash_gram(start: Column) -> Column:
            terms = (
                rotate_left(padded[start + offset], (gram_words - 1 - offset) % 64)
                for offset in range(gram_words)
            )
            return functools.reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return transform(indexes(size(padded) - gram_words + 1), hash_gram)

    pad_length = when(size(word_hashes) > 0, gram_words - size(word_hashes)).otherwise(
        0
    )
    return let(
        concat(word_hashes, array_repeat(lit(0).cast("long"), pad_length)),
        hash_all_grams,
    )


def _find_window_minima(gram_hashes: Column, window_size: int) -> Column:
    """Return the position of each window's rightmost minimum. Each pass merges the minima of two shorter spans."""

    def merge_spans(min_positions: Column, step: int) -> Column:
        def argmin(left: Column, right: Column) -> Column:
            return when(gram_hashes[right] <= gram_hashes[left], right).otherwise(left)

        return let(
            min_positions,
            lambda positions: zip_with(
                positions, F.slice(positions, step + 1, size(positions)), argmin
            ),
        )

    min_positions, span = indexes(size(gram_hashes)), 1
    while span < window_size:
        step = min(span, window_size - span)
        min_positions, span = merge_spans(min_positions, step), span + step
    return F.slice(
        min_positions, 1, greatest(size(gram_hashes) - window_size + 1, lit(1))
    )
