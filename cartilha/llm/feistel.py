"""Keyed permutation of mixed-radix digit arrays: an alternating Feistel network built as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
)

from cartilha.llm.columns import let

_NUM_ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a format-preserving permutation to ``digits``, each of which must be below its entry in ``radices``.

    Each round shifts one half by a keyed SHA-256 of the other. The hashed half is unchanged, so the inverse
    runs the rounds in reverse order and subtracts the same shifts. Each ``tweak`` selects a different permutation.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_in_active_half(position: Column) -> Column:
            return (2 * position < size(state)) == (round_index % 2 == 0)

        def shift_active_half(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                offset = conv(
                    sha2(concat_ws("|", seed, position), 256).substr(1, 15), 16, 10
                ).cast("long")
                shifted = pmod(
                    digit - offset if inverse else digit + offset, radices[position]
                ).cast("int")
                return when(is_in_active_half(position), shifted).otherwise(digit)

            return transform(state, shift_digit)

        fixed_half = F.filter(
            state, lambda _, position: ~is_in_active_half(position)
        ).cast("array<string>")
        return let(
            sha2(
                concat_ws("|", lit(key), tweak, round_index, size(state), fixed_half),
                256,
            ),
            shift_active_half,
        )

    return aggregate(
        lit(sorted(range(_NUM_ROUNDS), reverse=inverse)),
        digits.cast("array<int>"),
        apply_round,
    )
