"""Remove exact and near-duplicate lines from a corpus using built-in Spark functions.

Near duplicates are found by joining the distinct lines on their hashed deletion :mod:`~pagetide.llm.variants`.
Lines that share a variant are within the maximum edit distance of each other, so each is verified only against
the earliest line in its group. This avoids pairwise comparisons within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetide.llm.text import has_word, let, null_to_empty
from pagetide.llm.variants import (
    generate_candidate_variants,
    part_keys,
    keep_duplicate_keys,
    is_within_edit_distance,
)
from pagetide.operators.joins import join_lookup
from pagetide.workspace import materialize

# One edit can turn a short line into an unrelated one, so shorter lines must match exactly.
MIN_NEAR_CHARS = 20
MAX_EDITS = 1


def dedup_lines(
    docs: DataFrame, min_near_chars: int = MIN_NEAR_CHARS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and the ``removed_lines`` indexes for each row.

    Lines are split on ``\\n`` and indexed from 0. A line is removed if it matches an earlier line in any
    document, even one that was itself removed. Two lines match if they are equal, or if both have at least
    ``min_near_chars`` characters and their Levenshtein distance is at most ``max_edits``. Lines are ordered by
    document id (nulls last), then line number; distinct rows with the same id have an arbitrary but
    deterministic order. Blank lines are preserved, and a null text stays null and has no lines.

    The number of variants two near duplicates share grows by a factor of their length for each unused
    edit, so ``max_edits`` above two is only suitable for short lines.

    Rows with the same id and text are treated as one document and each receives its result. Other
    columns are ignored, and empty input returns no rows.
    """
    deduped = _with_removed_lines(
        docs.select("doc_id", "text"), min_near_chars, max_edits
    )
    return deduped.select("row.doc_id", "text", "n_lines", "removed_lines")


def drop_repeated_lines(
    docs: DataFrame, min_near_chars: int = MIN_NEAR_CHARS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines` and drop the rows that lose all their words.

    Other columns are preserved. Rows are treated as one document only if all their columns are equal.
    """
    deduped = _with_removed_lines(docs, min_near_chars, max_edits)
    retained = deduped.filter(col("keeps_words") | ~has_word(col("row.text")))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_removed_lines(
    docs: DataFrame, min_near_chars: int, max_edits: int
) -> DataFrame:
    """Return each input row as a struct, along with its deduplicated text and removed line numbers.

    Texts are shuffled only once: both joins need all columns to compute the row key, so they reuse one exchange.
    """
    if max_edits < 0:
        raise ValueError("the edit bound must not be negative")
    rows = docs.select(struct("*").alias("row"))
    first_occurrences = _find_first_occurrences(rows, min_near_chars, max_edits)
    parts = first_occurrences.select(
        "row_key", "line_no", explode("part_keys").alias("key")
    )
    candidates = (
        keep_duplicate_keys(parts)
        .groupBy("row_key")
        .agg(collect_set("line_no").alias("line_nos"))
    )
    near_duplicates = _find_near_duplicates(_fetch_lines(rows, candidates), max_edits)

    line_flags = first_occurrences.selectExpr(
        "row_key", "line_no", "true AS stays"
    ).union(near_duplicates.selectExpr("place.row_key", "place.line_no", "false"))
    line_no, keep = col("line_no"), col("stays")
    kept_line_nos = array_except(
        collect_list(when(keep, line_no)), collect_list(when(~keep, line_no))
    )
    kept_by_row = line_flags.groupBy("row_key").agg(kept_line_nos.alias("kept"))
    return _rebuild_texts(rows.join(kept_by_row, _row_key() == col("row_key"), "left"))


def _row_key() -> Column:
    return xxhash64("row.text", col("row").cast("string"))


def _lines() -> Column:
    return split(null_to_empty("row.text"), "\n")


def _place() -> Column:
    """Return a line's position in the corpus as a struct that sorts earlier lines first."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "line_no"
    ).alias("place")


def _find_first_occurrences(
    rows: DataFrame, min_near_chars: int, max_edits: int
) -> DataFrame:
    """Return the first position and the part keys of each distinct line, without its text."""
    line = col("line")
    keyed = rows.select(
        "row.doc_id", _row_key().alias("row_key"), _lines().alias("lines")
    )
    lines = keyed.select(
        "doc_id", "row_key", posexplode("lines").alias("line_no", "line")
    ).filter(has_word(line))
    digests = lines.withColumn("chars", length(line)).select(
        xxhash64(line).alias("digest"),
        F.hash(line).alias("second_digest"),
        _place(),
        when(col("chars") >= min_near_chars, part_keys(max_edits)).alias("part_keys"),
    )
    by_digest = digests.groupBy("digest", "second_digest")
    first_occurrences = by_digest.agg(
        F.min("place").alias("place"), first("part_keys").alias("part_keys")
    )
    return materialize(
        first_occurrences.select("place.row_key", "place.line_no", "part_keys"),
        "first-lines",
    )


def _fetch_lines(rows: DataFrame, line_nos_by_row: DataFrame) -> DataFrame:
    """Return the ``place``, text and length of each line listed in ``line_nos_by_row``."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos", lambda i: struct(i.alias("line_no"), lines[i].alias("line"))
        )

    matched = rows.join(line_nos_by_row, _row_key() == col("row_key"))
    lines = matched.select("row.doc_id", "row_key", inline(let(_lines(), select_lines)))
    # Repartitioning adds a reusable exchange, so the lines are extracted once however often they are read.
    repartitioned = lines.select(_place(), "line").repartition("place")
    return repartitioned.withColumn("chars", length("line"))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier one. Input lines must be distinct."""
    variants = generate_candidate_variants(lines, max_edits)
    groups = variants.groupBy("key").agg(
        F.min("place").alias("earliest"), count("*").alias("members")
    )
    matches = join_lookup(variants, groups.filter("members > 1"), ["key"]).filter(
        "earliest < place"
    )
    candidates = (
        matches.groupBy("place", "earliest")
        .agg(F.min("offset").alias("offset"))
        .join(lines, "place")
    )
    pairs = join_lookup(
        candidates,
        lines.selectExpr("place AS earliest", "line AS earlier_line"),
        ["earliest"],
    )
    return pairs.filter(
        is_within_edit_distance(
            col("line"), col("earlier_line"), col("offset"), max_edits
        )
    ).select("place")


def _rebuild_texts(rows: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in the ``kept`` column."""
    lines = col("lines")
    kept_line_nos = coalesce("kept", array())
    has_text = col("row.text").isNotNull()
    line_nos = sequence(lit(0), size(lines) - 1)
    removed_line_nos = F.filter(
        array_except(line_nos, kept_line_nos), lambda i: has_word(lines[i])
    )
    remaining_lines = transform(
        array_except(line_nos, "removed_lines"), lambda i: lines[i]
    )
    with_lines = rows.withColumn("lines", _lines()).withColumn(
        "removed_lines", removed_line_nos
    )
    return with_lines.select(
        "row",
        when(has_text, concat_ws("\n", remaining_lines)).alias("text"),
        when(has_text, size(lines)).otherwise(0).alias("n_lines"),
        "removed_lines",
        (size(kept_line_nos) > 0).alias("keeps_words"),
    )
