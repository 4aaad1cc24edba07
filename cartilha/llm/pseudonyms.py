"""Format-preserving pseudonymisation of PII. Runs entirely in the JVM, without a shuffle.

Values that pass their format's validation go through a keyed permutation and have their check digits
recomputed. Equal values get equal pseudonyms across documents, even when formatted differently; distinct
values never collide; and the key reverses the mapping. Values that fail validation are left unchanged.

Every row is processed, including duplicates, regardless of ``doc_id``. Null text stays null with no
matches, and texts are not truncated. Empty input produces empty output.

The derived key appears as a literal in the job's query plans and event log, so anyone who can read them
can reverse the pseudonyms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from cartilha.llm.columns import case_when, let, replace_matches
from cartilha.llm.feistel import permute
from cartilha.llm.pii_formats import FORMATS, PiiFormat
from cartilha.operators.frames import make_struct

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# Each step ends the cycle walk with probability at least 1/2, so this limit is never reached in practice.
_MAX_CYCLE_WALK_STEPS = 64


def _find_format_index(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the index of the first format in which the value is valid, or null if there is none."""
    return case_when(
        (when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.valid(value)), index)
        for index, fmt in enumerate(formats)
    )


def _cycle_walk(
    value: Column,
    format_index: Column,
    formats: Sequence[PiiFormat],
    key: str,
    inverse: bool,
) -> Column:
    """Permute repeatedly until the result is valid in the same format. This is a bijection on the valid values."""

    def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
        return case_when(
            (format_index == index, build_expr(fmt))
            for index, fmt in enumerate(formats)
        )

    def step(state: Column, _: Column) -> Column:
        current = state["value"]
        tweak = dispatch(lambda fmt: lit(fmt.kind))
        digits = dispatch(lambda fmt: fmt.digits(current))
        radices = dispatch(lambda fmt: fmt.radices(current))
        permuted = let(
            radices,
            lambda radix_array: permute(digits, radix_array, key, tweak, inverse),
        )
        next_value = let(
            permuted,
            lambda new_digits: dispatch(lambda fmt: fmt.rebuilt(current, new_digits)),
        )
        next_state = let(
            next_value,
            lambda candidate: make_struct(
                value=candidate,
                arrived=_find_format_index(candidate, formats).eqNullSafe(format_index),
            ),
        )
        return when(state["arrived"], state).otherwise(next_state)

    initial_state = make_struct(value=value, arrived=format_index.isNull())
    return aggregate(
        sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
        initial_state,
        step,
        lambda state: state["value"],
    )


def _rewrite_pii(
    docs: DataFrame, key: str, kinds: Sequence[str], inverse: bool
) -> DataFrame:
    if not key or not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(
            f"Pseudonyms need a key, and kinds from {', '.join(PII_KINDS)}"
        )
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    derived_key = hashlib.sha256(key.encode()).hexdigest()
    alternatives = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    # A match must not be adjacent to an ASCII letter or digit, unless it is the date part of a timestamp.
    pattern = rf"(?<![0-9A-Za-z])(?:{alternatives})(?:(?![0-9A-Za-z])|(?=T\d\d:))"
    text = col("row.text")

    def rewrite_match(value: Column) -> Column:
        def build_entry(format_index: Column) -> Column:
            kind = lit([fmt.kind for fmt in formats])[format_index]
            return make_struct(
                kind=kind,
                value=_cycle_walk(value, format_index, formats, derived_key, inverse),
            )

        return let(_find_format_index(value, formats), build_entry)

    def build_output_row(entries: Column) -> Column:
        valid_entries = F.filter(entries, lambda entry: entry["kind"].isNotNull())
        new_text = when(
            size(valid_entries) > 0, replace_matches(text, pattern, entries["value"])
        ).otherwise(text)
        return col("row").withField("text", new_text).withField("pii", valid_entries)

    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    rows = docs.select(struct("*").alias("row"))
    return rows.select(
        inline(array(let(transform(matches, rewrite_match), build_output_row)))
    )


def pseudonymise(
    docs: DataFrame, key: str, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymise the PII in ``text``, and add or replace ``pii`` with each pseudonym's ``kind`` and ``value``."""
    return _rewrite_pii(docs, key, kinds, inverse=False)


def depseudonymise(
    docs: DataFrame, key: str, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and kinds."""
    return _rewrite_pii(docs, key, kinds, inverse=True)
