"""Strict parsing of a single CSV record or JSON object from a string column.

``from_csv`` and ``from_json`` tolerate malformed input and cannot distinguish missing values from nulls.
Validation needs each record exactly as it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# One RFC 4180 field. The quantifiers are possessive, so long fields need no backtracking stack.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null unless it is exactly one valid record."""
    is_simple_line = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(is_simple_line, split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), transform(fields, _unquote)
    )


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map of variants; return null if it is invalid or has duplicate keys."""
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array with
    # its own hash as a sentinel, which is the second element only if the text was exactly one value.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = try_parse_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    )

    def extract_object(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(
            is_single_value, try_variant_get(parsed, "$[0]", "map<string,variant>")
        )

    return transform(array(wrapped_json), extract_object)[0]
