"""Row-level string and array column expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from cartilha.operators.frames import make_struct


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's value, or null if none matches."""
    return reduce(lambda acc, case: acc.when(*case), cases, when(lit(False), None))


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles at each step (Hillis-Steele). Appending to an accumulator array would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous_index = index - F.pow(2, step).cast("int")
            return when(
                previous_index >= 0, combine(acc[previous_index], value)
            ).otherwise(value)

        return transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches, each with ``value`` and exclusive ``end`` in code points."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        matches = zip_with(
            values, ends, lambda value, end: make_struct(value=value, end=end)
        )
        return when(size(values) > 0, matches).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each regex match with the corresponding element of the ``replacements`` array."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda gap, repl: concat_ws("", gap, repl.cast("string")),
    )
    return array_join(segments, "")
