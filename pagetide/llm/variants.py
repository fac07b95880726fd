"""Deletion neighbourhoods of lines (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).

A variant is the text of a line outside its gaps, with one gap of zero or one characters per allowed edit.
Two lines are within the maximum edit distance if and only if they share a variant.

Most variants in a corpus have no match, so they are generated by iterative refinement. Gaps start as long
substrings and are narrowed at each step, pruning keys that no other line shares. Lines that share a variant
also share the keys of all wider gaps around it, so pruning causes no false negatives.

Positions and widths refer to the alignment of two lines; ``lacking`` counts the positions where only the
other line has a character. Input DataFrames have the columns ``place``, ``line`` and ``chars`` (line length).
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from pagetide.operators.joins import join_lookup
from pagetide.workspace import materialize

_GAP_FIELDS = ("stretch", "width", "edits")


def part_keys(max_edits: int) -> Column:
    """Return blocking keys for a line. Any two lines within ``max_edits`` share at least one.

    An aligned pair is split into ``max_edits + 1`` segments, so at least one segment is identical in both lines.
    """
    keys = []
    for num_missing, segment in product(range(max_edits + 1), repeat=2):
        width = col("chars") + num_missing
        start, end = (
            (width.cast("long") * bound / (max_edits + 1)).cast("int")
            for bound in (segment, segment + 1)
        )
        shifts = (
            [0]
            if segment == 0
            else [num_missing] if segment == max_edits else range(num_missing + 1)
        )
        keys += [
            xxhash64(width, start, substring("line", start - shift + 1, end - start))
            for shift in shifts
        ]
    return array(*keys)


def generate_candidate_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return candidate variants (``key``, ``place``), including all shared ones. No gap starts before ``offset``."""
    return (
        _generate_single_gap_variants(lines)
        if max_edits == 1
        else _generate_multi_gap_variants(lines, max_edits)
    )


def is_within_edit_distance(
    left: Column, right: Column, offset: Column, max_edits: int
) -> Column:
    """Verify that two lines with the same variant key are within ``max_edits`` of each other.

    Levenshtein distance is slow on long lines, so the text around a single gap is only checked for equality.
    """
    if max_edits != 1:
        return levenshtein(left, right, max_edits) >= 0
    suffix_length = greatest(least(length(left), length(right)) - offset - 1, lit(0))
    affixes_match = (F.left(left, offset) == F.left(right, offset)) & (
        F.right(left, suffix_length) == F.right(right, suffix_length)
    )
    gap_texts = (
        substring(line, offset + 1, length(line) - offset - suffix_length)
        for line in (left, right)
    )
    return affixes_match & (levenshtein(*gap_texts) <= 1)


def keep_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. Counts are aggregated map-side to handle skewed keys."""
    return join_lookup(
        df, df.groupBy("key").count().filter("count > 1"), ["key"], "left_semi"
    )


class _Gap(NamedTuple):
    """A line's single gap, starting at ``offset``. ``key`` is a hash of the text outside the gap.

    ``stretch`` is the substring inside the gap. It has ``width`` characters, or one fewer if ``lacking`` is 1.
    """

    key: Column
    stretch: Column
    offset: Column
    width: Column
    lacking: Column

    def part(self, start: Column, end: Column) -> _Gap:
        """Narrow the gap to its relative positions ``[start, end)``."""
        key, gap_text, offset, width, num_missing = self
        prefix = substring(gap_text, 1, start)
        suffix = substring(gap_text, end - num_missing + 1, width - end)
        narrowed_text = substring(gap_text, start + 1, end - start - num_missing)
        values = (
            xxhash64(key, start, prefix, suffix),
            narrowed_text,
            offset + start,
            end - start,
            num_missing,
        )
        return _Gap(*(value.alias(name) for name, value in zip(self._fields, values)))


def _generate_single_gap_variants(lines: DataFrame) -> DataFrame:
    """Narrow the gap to a half, a short substring, then a character. One gap has few positions, so three steps suffice."""
    halves = lines.select(
        "place", inline(array(*(struct(*half) for half in _build_initial_gaps())))
    )
    narrowed_gaps = _narrow_gaps(
        keep_duplicate_keys(halves), ceil(sqrt("width")).cast("int")
    )
    return _narrow_gaps(keep_duplicate_keys(narrowed_gaps), lit(1)).select(
        "key", "place", "offset"
    )


def _build_initial_gaps() -> list[_Gap]:
    """Build gaps for each half of a line, both for a match that is no longer and for one a character longer."""
    halves = []
    for num_missing in (0, 1):
        width = col("chars") + num_missing
        full_gap = _Gap(width, col("line"), lit(0), width, lit(num_missing))
        midpoint = shiftright(width, 1)
        halves += [full_gap.part(lit(0), midpoint), full_gap.part(midpoint, width)]
    return halves


def _narrow_gaps(gaps: DataFrame, step: Column) -> DataFrame:
    """Split each gap into consecutive gaps of at most ``step`` characters."""
    gap = _Gap(*map(col, _Gap._fields))
    start = col("start")
    exploded = gaps.filter(gap.width > 0).withColumn(
        "start", explode(sequence(lit(0), gap.width - 1, step))
    )
    return exploded.select("place", *gap.part(start, least(start + step, gap.width)))


def _generate_multi_gap_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate variants by narrowing gaps only to a quarter per pass, which limits combinatorial growth."""
    initial_gaps = _filter_wide_gaps((col("line"), col("width"), lit(max_edits)))
    lines_by_width = lines.withColumn(
        "width", explode(sequence("chars", col("chars") + max_edits))
    )
    pending = lines_by_width.select(
        "place", xxhash64("width").alias("key"), initial_gaps.alias("gaps")
    )
    completed = []
    while True:
        for _ in range(2 * max_edits):
            pending = _split_first_gap(pending)
        # A line can produce the same key more than once, so a row count would not prove the key is shared.
        key_stats = pending.groupBy("key").agg(
            (F.min("place") < F.max("place")).alias("several")
        )
        shared = materialize(
            join_lookup(pending, key_stats.filter("several"), ["key"], "left_semi"),
            "variants",
        )
        completed.append(
            shared.filter(size("gaps") == 0).select(
                "key", "place", lit(0).alias("offset")
            )
        )
        pending = shared.filter(size("gaps") > 0)
        if pending.isEmpty():
            return reduce(DataFrame.union, completed)


def _split_first_gap(variants: DataFrame) -> DataFrame:
    """Halve the first gap, enumerating all splits of its edits and characters. Hash halves without edits into the key."""
    gap_text, width, edits = (get("gaps", 0)[field] for field in _GAP_FIELDS)
    num_chars = length(gap_text)
    left_width = shiftright(width, 1)
    left_edits = col("left_edits")
    right_width = width - left_width
    right_edits = edits - left_edits

    # Neither half can have more missing characters than its edit budget allows.
    min_left_chars = greatest(left_width - left_edits, num_chars - right_width, lit(0))
    max_left_chars = least(left_width, num_chars - right_width + right_edits, num_chars)
    splits = (
        variants.withColumn("left_edits", explode_outer(sequence(lit(0), edits)))
        .filter(width.isNull() | (min_left_chars <= max_left_chars))
        .withColumn(
            "left_chars", explode_outer(sequence(min_left_chars, max_left_chars))
        )
    )
    left = F.left(gap_text, col("left_chars"))
    right = F.right(gap_text, num_chars - col("left_chars"))
    key = xxhash64(
        "key", left_edits, when(left_edits == 0, left), when(right_edits == 0, right)
    )
    halves = _filter_wide_gaps(
        (left, left_width, left_edits), (right, right_width, right_edits)
    )
    return splits.select(
        "place",
        key.alias("key"),
        concat(F.slice("gaps", 2, size("gaps")), halves).alias("gaps"),
    )


def _filter_wide_gaps(*gaps: tuple[Column, Column, Column]) -> Column:
    """Return an array of the (stretch, width, edits) gaps that satisfy ``0 < edits < width``."""
    structs = (
        struct(*(value.alias(name) for name, value in zip(_GAP_FIELDS, gap)))
        for gap in gaps
    )
    return F.filter(
        array(*structs), lambda gap: gap["edits"].between(1, gap["width"] - 1)
    )
