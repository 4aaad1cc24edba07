"""Test secret scanning. All credentials are fake."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline, lit

from cartilha.llm import randomness
from cartilha.llm.columns import prefix_scan
from cartilha.operators.frames import create_local_df
from tests.llm.support import documents
from tests.support.spark import values

# Maps each secret type to (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

NON_RANDOM_TOKENS = [
    "getUserAccountByIdentifier2024",
    "src/main/java/org/example/Service2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "release-candidate-2026-final-version",
    "Donaudampfschifffahrtsgesellschaft",
    "3141592653589793238462643383279",
]


def _collect_spans(scanned_df):
    return [
        [tuple(span.values()) for span in spans]
        for _, spans in values(scanned_df, "doc_id", "spans")
    ]


def _reference_scan(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _generate_tokens(rng, encoding, length, n_tokens):
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for _ in range(n_tokens)
    ]


def test_prefix_scan_matches_itertools_accumulate(spark):
    df = create_local_df(
        spark, [(list(range(1, size + 1)),) for size in range(19)], "numbers array<int>"
    )
    sums_df = df.select(prefix_scan(col("numbers"), lambda a, b: a + b).alias("sums"))
    assert values(sums_df, "sums") == [
        list(accumulate(range(1, size + 1))) for size in range(19)
    ]


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_p_values_are_calibrated_on_random_tokens(spark, encoding):
    results = randomness.run_randomness_tests(
        col("text"), lit(randomness.ALPHABETS[encoding])
    )
    p_values_df = documents(
        spark, _generate_tokens(random.Random(14), encoding, 64, 1_000)
    ).select(inline(array(results)))
    for p_values in p_values_df.toArrow().columns:
        assert 0.02 < np.mean(p_values.to_numpy() < 0.05) < 0.09


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "00700F0A00C00E000B00090D000800A0",
        "0F1E2D3C4B5A6978" * 2,
        "0123456789ABCDEFFEDCBA9876543210",
    ]
    results = randomness.run_randomness_tests(
        col("text"), randomness.get_alphabet(randomness.infer_encoding(col("text")))
    )
    skewed, alternating, sequential = (
        documents(spark, tokens).select(inline(array(results))).collect()
    )
    assert max(skewed.uniformity, alternating.runs, sequential.serial) < 1e-4
    assert min(alternating.uniformity, sequential.uniformity) > 0.9
