from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.jaccard_join import JaccardJoin
from cartilha.llm.shingles import compute_shingle_sets
from tests.llm.support import documents, prose, compute_component_ids
from tests.support.spark import losing_executors, values


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def _make_near_duplicate_chains():
    """Generate texts by slightly editing earlier ones, so that components are chains rather than cliques."""
    rng = random.Random(3)
    footer = prose(rng, 15)
    texts = [prose(rng, length) for length in (4, 12, 30, 60, 60, 200)]
    for _ in range(300):
        words = rng.choice(texts).removesuffix(footer).split()
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(3)] = rng.choices(
            ["mi", "ta"], k=rng.randrange(3)
        )
        texts.append(" ".join(words) + rng.choice(["", " ", f" {footer}"]))
    return texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\v\x1c\N{NO-BREAK SPACE}", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts), width)
    hashed = [set(part) for part in np.split(hashes, offsets[1:-1])]
    expected = [_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "least_hot"), [(4, 85, 1_000), (2, 70, 20)]
)
def test_edges_and_components_match_brute_force(spark, width, percent, least_hot):
    shingles = [_shingles(text, width) for text in _make_near_duplicate_chains()]
    edges = [
        (i, j, len(shingles[i] & shingles[j]))
        for i in range(len(shingles))
        for j in range(i)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j])
        >= percent * len(shingles[i] | shingles[j])
    ]
    with patch("cartilha.llm.shingles._LEAST_HOT_HOLDERS", least_hot), losing_executors(
        spark, every_seconds=3
    ):
        join = JaccardJoin(
            documents(spark, _make_near_duplicate_chains()), width, percent / 100
        )
        actual = values(join.components(), "doc_id", "n_shingles", "component_id")
    component_ids = compute_component_ids(
        range(len(shingles)), (edge[:2] for edge in edges)
    )
    assert actual == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in component_ids
    ]
    representative_edges = [
        edge
        for edge in edges
        if all(shingles.index(shingles[node]) == node for node in edge[:2])
    ]
    assert values(join.links(), "doc_id", "other_id", "overlap") == representative_edges


def test_candidate_pairs_stay_linear_for_large_component_when_excerpts_sort_first(
    spark,
):
    words = [f"w{n}" for n in range(200)]
    excerpts = [" ".join(words[start : start + 110]) for start in (0, 90)]
    near_duplicates = [" ".join([*words, f"copy{n}"]) for n in range(600)]
    with patch.object(
        JaccardJoin, "_confirmed", autospec=True, side_effect=JaccardJoin._confirmed
    ) as confirmed_spy:
        components_df = JaccardJoin(
            documents(spark, [*excerpts, *near_duplicates])
        ).components()
    assert values(components_df, "component_id") == [0, 1, *[2] * 600]
    assert (
        sum(call.args[1].distinct().count() for call in confirmed_spy.call_args_list)
        < 2 * 600
    )


def test_handles_edge_case_texts_and_similarity_exactly_at_threshold(spark):
    words = [f"w{n}" for n in range(40)]
    long_text = prose(random.Random(4), 150_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        " one\tTWO ",
        "one two three",
        long_text,
        long_text + " more",
    ]
    texts += [
        " ".join(words[:14]),
        " ".join(words[:12]),
        " ".join(words[20:33]),
        " ".join(words[20:31]),
    ]
    components_df = JaccardJoin(
        documents(spark, texts, rows=[(3, "One two"), (None, "one two")])
    ).components()
    assert values(components_df, "doc_id", "component_id") == list(
        enumerate([0, 1, 2, 3, 3, 5, 6, 6, 8, 8, 10, 11])
    )
    assert values(components_df.filter("doc_id < 6"), "n_shingles") == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_link_counts_include_duplicates_of_both_endpoints(spark):
    chain = [" ".join(f"w{n}" for n in range(length)) for length in (8, 10, 12)]
    texts = [chain[0], chain[0].upper(), chain[1], *[chain[2]] * 3, "apart", None, None]
    counts_df = JaccardJoin(documents(spark, texts), width=1).link_counts()
    assert values(counts_df, "doc_id", "n_links") == list(
        enumerate([2, 2, 5, 3, 3, 3, 0, 0, 0])
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark)).components().collect() == []
