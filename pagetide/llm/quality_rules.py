"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in Spark functions.

The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetide.llm.text import STOP_WORDS, has_word, indexes, let, null_to_empty, words

REPEAT_WINDOW = 5

_SYMBOL = r"[#*$%&|<>]"
_LETTER = r"\p{L}"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"


class QualityRule(NamedTuple):
    """Thresholds on a count or, if ``per`` is set, on that count as a percentage of another.

    Both bounds are inclusive. The rule is skipped for texts with fewer than ``from_words`` words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=20),
)

RULES = (
    *BASE_RULES,
    QualityRule(
        "odd_word_length", "word_chars", per="n_words", at_least=250, at_most=1200
    ),
    QualityRule("many_symbols", "n_symbols", per="n_words", at_most=10),
    QualityRule("few_letters", "n_letter_words", per="n_words", at_least=70),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=3, from_words=30
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=50),
    QualityRule("mostly_bullets", "n_bullet_lines", per="n_lines", at_most=90),
    QualityRule("trailing_off", "n_ellipsis_lines", per="n_lines", at_most=30),
)


def apply_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return ``doc_id``, the :func:`text_counts` fields, the ``failed_rules`` names and ``kept`` for each row.

    Rows are evaluated independently, so duplicate rows and null ids do not affect the result. All counts
    are zero for a null or blank text. Other columns are ignored, and empty input returns no rows.
    """

    def add_failed_rules(counts: Column) -> Column:
        return counts.withField("failed_rules", _get_failed_rules(counts, rules))

    results = docs.select(
        "doc_id", inline(array(let(text_counts("text"), add_failed_rules)))
    )
    return results.withColumn("kept", size("failed_rules") == 0)


def passes_rules(text: Column | str, rules: Sequence[QualityRule] = RULES) -> Column:
    """Return a filter predicate that is true when ``text`` passes all ``rules``."""
    return let(
        text_counts(text), lambda counts: size(_get_failed_rules(counts, rules)) == 0
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of all counts that rules can reference. Lines with no words are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a 5-gram that occurs more than once in the text, including its first occurrence.
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(concat_ws("", tokens)),
            "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_letter_words": size(F.filter(tokens, lambda word: word.rlike(_LETTER))),
            "n_stop_words": size(F.filter(tokens, _is_stop_word)),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(null_to_empty(text), "\n"), has_word)
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _get_failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def is_violated(rule: QualityRule) -> Column:
        # Cross-multiply to keep the comparison exact and avoid division by zero.
        value, unit = (
            (100 * counts[rule.count], counts[rule.per])
            if rule.per
            else (counts[rule.count], lit(1))
        )
        out_of_range = (value < unit * lit(rule.at_least)) | (
            value > unit * lit(rule.at_most)
        )
        return out_of_range & (counts["n_words"] >= rule.from_words)

    return array_compact(
        array(*(when(is_violated(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )


def _is_stop_word(word: Column) -> Column:
    """Match only lowercase and capitalized stop words, so all-caps text has almost no matches."""
    return word.isin(
        sorted(STOP_WORDS | {stop_word.capitalize() for stop_word in STOP_WORDS})
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows. Sorting by 64-bit hash makes duplicate windows adjacent."""

    def find_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(windows, i - 1)["hash"], get(windows, i + 1)["hash"]
            )

        return sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        windows = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        any_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            any_duplicates,
            let(let(windows, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = indexes(size(tokens) - REPEAT_WINDOW + 1)
    return let(
        transform(starts, lambda i: xxhash64(F.slice(tokens, i + 1, REPEAT_WINDOW))),
        count_from_hashes,
    )
