from __future__ import annotations

import random
from itertools import pairwise

import numpy as np

from cartilha.llm.components import connected_components, merge_roots
from cartilha.llm.corpus import one_per_id, sample_per_class
from cartilha.operators.frames import create_local_df
from tests.llm.support import documents, compute_component_ids
from tests.support.spark import values


def _make_edges() -> list[tuple[int, int]]:
    """Build a shuffled path, a star centred on its largest ID, and random edges with self-loops and duplicates."""
    rng = random.Random(1)
    path = pairwise(rng.sample(range(40), 40))
    star = ((leaf, 199) for leaf in range(100, 199))
    return [
        *path,
        *star,
        *((rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(50)),
        (300, 300),
    ]


def test_connected_components_match_brute_force_without_broadcast(
    spark, nothing_is_small
):
    components_df = connected_components(
        create_local_df(spark, _make_edges(), "a long, b long")
    )
    expected = compute_component_ids(range(301), _make_edges())
    assert values(components_df, "id", "component_id") == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_merge_roots_matches_brute_force():
    roots = np.arange(301)
    for edges in np.array_split(np.array(_make_edges()), 3):
        merge_roots(roots, *edges.T)
    assert dict(enumerate(roots.tolist())) == compute_component_ids(
        range(301), _make_edges()
    )


def test_dedup_by_id_keeps_max_row_and_drops_null_ids(spark):
    docs_df = documents(
        spark, rows=[(1, "a"), (1, "b"), (1, "b"), (1, None), (None, "c"), (2, None)]
    )
    deduplicated_df = one_per_id(docs_df, "doc_id", "text")
    assert (
        values(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, None)]
        and deduplicated_df.columns == docs_df.columns
    )


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("id", "id < 7 AS rare")
    sampled_ids = values(sample_per_class(df, "rare", "id", 20), "id")
    assert len(sampled_ids) == 27 and sampled_ids[:7] == list(range(7))
    assert (
        values(sample_per_class(df.repartition(3), "rare", "id", 20), "id")
        == sampled_ids
    )


def test_sample_includes_classes_with_only_duplicate_rows(spark):
    df = spark.range(3_000).selectExpr("id % 3 AS id", "id % 3 AS kind")
    sample_df = sample_per_class(df, "kind", "id", 2)
    assert values(sample_df, "kind", "weight") == [
        (kind, 500) for kind in (0, 0, 1, 1, 2, 2)
    ]
