"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops after the first value, so it accepts concatenated messages and trailing garbage.
To require exactly one value, the input is parsed as the first element of a two-element array whose
second element is a sentinel, the hash of the input. The parser finds the sentinel in the second
position only if the input was a single complete value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_suspect",
}

# JSON grammar patterns: unescaped characters, the rest of a string after its opening quote, and a number.
_UNESCAPED = r"[\]-\x{10FFFF}#-\[ !]*+"
STRING_TAIL = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED})*+"'
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"

# Group 1 captures everything before the next number with a fraction or exponent; group 2 captures that number.
_UP_TO_NEXT_FLOAT = rf'\G((?:[^"\d-]++|"{STRING_TAIL}|-?+\d++(?![.eE]))*+)({NUMBER})'


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def is_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one complete JSON value of any type. The result is never null."""
    sentinel = xxhash64(text).cast("string")
    items = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with the fields of ``schema``, or null unless it is exactly one JSON object.

    A field with a type mismatch becomes null without affecting the others. Spark flags both type mismatches
    and syntax errors it recovers from as corrupt records, so only flagged rows are parsed a second time.
    """
    sentinel = xxhash64(text)
    item_schema = StructType([*schema.fields, StructField("_seal", LongType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("_suspect", StringType()),
        ]
    )
    envelope_json = concat(
        lit('{"items":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )

    # Referenced several times in one expression, but Spark evaluates it only once per row.
    parsed = from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)
    is_valid = (get(parsed["items"], 1)["_seal"] == sentinel) & (
        parsed["_suspect"].isNull() | is_json_value(text)
    )
    return when(is_valid, get(parsed["items"], 0))


def preserve_number_literals(
    parsed: Column, text: Column, schema: StructType
) -> Column:
    """Restore the number literals in string fields of ``parsed``, the :func:`parse_json_object` result for ``text``.

    The parser converts 1.50 to 1.5 and 1e999 to "Infinity". The rare rows with a field that may have been
    reformatted are parsed again with their floating-point literals quoted.
    """

    def may_be_reformatted(field: Column) -> Column:
        return (
            (field < ":")
            & (field.contains(".") | field.contains("Infinity"))
            & ~field.contains(":")
        )

    needs_reparse = reduce(
        or_, map(may_be_reformatted, _iter_string_fields(parsed, schema)), lit(False)
    )
    reparsed = from_json(
        regexp_replace(text, _UP_TO_NEXT_FLOAT, '$1"$2"'), schema, _STRICT_JSON_OPTIONS
    )
    return when(needs_reparse, reparsed).otherwise(parsed.dropFields("_seal"))


def to_compact_json(document: Column) -> Column:
    """Serialize ``document`` as compact JSON, keeping null fields and using lowercase hex in Unicode escapes."""
    text = to_json(document, {"ignoreNullFields": "false"})
    normalized = text
    for digit in "ABCDEF":
        normalized = regexp_replace(
            normalized, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return when(text.contains("\\u00"), normalized).otherwise(text)


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap ``columns`` in a single-row generator to block predicate pushdown, which would reparse for each filter."""
    return inline(array(struct(*columns)))


def _iter_string_fields(struct_col: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(struct_col[field.name], field.dataType)
        elif isinstance(field.dataType, StringType):
            yield struct_col[field.name]
