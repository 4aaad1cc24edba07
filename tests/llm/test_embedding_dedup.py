from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm.embedding_dedup import find_near_duplicate_vectors, quantise
from cartilha.operators.frames import create_local_df
from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support.spark import values


def _run_dedup(spark, rows, **options):
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )
    return values(
        find_near_duplicate_vectors(embeddings_df, 0.93, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def _cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimension", [2, 64, 1_500])
def test_quantisation_error_bound_holds_for_all_pairs(dimension):
    vectors = np.random.default_rng(1).standard_cauchy((200, dimension))
    quantised = quantise(pa.record_batch({"embedding": vectors.tolist()}))
    dequantised = (
        np.array([np.frombuffer(codes, np.int8) for codes in quantised["codes"]])
        * quantised["scale"][:, None]
    )
    error_bound = np.outer(1 + quantised["error"], 1 + quantised["error"]) - 1
    assert (
        np.abs(dequantised @ dequantised.T - _cosine_similarities(vectors))
        <= error_bound + 1e-12
    ).all()


def test_dedup_matches_brute_force_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6, 24))[rng.integers(6, size=400)] + 0.36 * rng.normal(
        size=(400, 24)
    )
    vectors[300:] = vectors[7]
    labels = np.minimum(rng.integers(4, size=400), 1)
    adjacency = (
        (_cosine_similarities(vectors) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    assert (np.abs(_cosine_similarities(vectors) - 0.93) < 0.001).sum() > 50
    component_ids = compute_component_ids(range(400), np.argwhere(adjacency).tolist())
    actual = _run_dedup(
        spark,
        zip(range(400), vectors.tolist(), labels.tolist(), strict=True),
        block_size=50,
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(400)
    ]


def test_invalid_vectors_never_match_and_extreme_magnitudes_match_normally(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)]
    near_duplicates = [
        (20, [1e300, 1e300], 1),
        (21, [3e-320, 3e-320], 1),
        (22, [1.0, 1.1], 1),
        (22, [1.0, 1.1], 1),
    ]
    assert _run_dedup(spark, [*rows, *near_duplicates, (None, [1.0, 1.0], 1)]) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert _run_dedup(spark, []) == []
