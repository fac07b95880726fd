"""Word tokenization rules and column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par avec sur pas au
    de la que el en y los del se las por un para con no una su al es lo
    """.split())


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split ``text`` into words. Null input returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def indexes(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates expressions inside an array function's lambda for every element, which makes
    a pass over a long text quadratic. Binding the value to a lambda argument avoids re-evaluation.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)
