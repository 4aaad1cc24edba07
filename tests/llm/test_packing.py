from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pytest

from cartilha.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from cartilha.llm.packing import assemble_sequences, split_into_pieces, pack
from cartilha.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support.spark import values

CAPACITY = 30


def _as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def _expand_patterns(patterns):
    return [
        sorted(Counter(dict(pattern.content)).elements())
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


def _generate_instances(n_instances, n_items):
    rng = random.Random(6)
    for _ in range(n_instances):
        min_size, max_size = rng.randint(1, 9), rng.randint(12, CAPACITY)
        yield sorted(rng.randint(min_size, max_size) for _ in range(n_items))


@cache
def _min_bin_count(sizes):
    if not sizes:
        return 0
    first, *rest = sizes
    feasible = {
        subset
        for n in range(len(sizes))
        for subset in combinations(rest, n)
        if first + sum(subset) <= CAPACITY
    }
    return 1 + min(
        _min_bin_count(tuple((Counter(rest) - Counter(subset)).elements()))
        for subset in feasible
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    bins_by_item_count = Counter()
    for sizes in _generate_instances(400, 9):
        counts = np.bincount(sizes, minlength=CAPACITY + 1)
        fixed_bins = _expand_patterns(reduce_by_dominance(counts))
        remaining = tuple(np.repeat(np.arange(CAPACITY + 1), counts).tolist())
        assert len(fixed_bins) + _min_bin_count(remaining) == _min_bin_count(
            tuple(sizes)
        )
        assert (
            sorted([*remaining, *sum(fixed_bins, [])]) == sizes
            and max(map(sum, fixed_bins), default=0) <= CAPACITY
        )
        bins_by_item_count.update(map(len, fixed_bins))
    assert bins_by_item_count.keys() == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    for sizes in _generate_instances(50, 200):
        loads = []
        for size in reversed(sizes):
            best_load = max(
                (load for load in loads if load + size <= CAPACITY), default=0
            )
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(
                sum,
                _expand_patterns(
                    best_fit_decreasing(np.bincount(sizes, minlength=CAPACITY + 1))
                ),
            )
        ) == sorted(loads)


def test_plan_for_billions_of_documents_has_few_patterns_and_minimal_padding():
    histogram = {size: 10**11 // (size + 300) for size in range(1, 2_049)}
    patterns = plan_bins(histogram, 2_048)
    assert len(patterns) < 10_000
    assert sum(pattern.bins for pattern in patterns) * 2_048 < 1.0001 * sum(
        size * n for size, n in histogram.items()
    )


def test_packs_each_token_once_without_gaps_regardless_of_partitioning(spark):
    rng = random.Random(7)
    lengths = [
        0,
        28,
        29,
        30,
        59,
        3_000,
        *[6] * 150,
        *(rng.randrange(40) for _ in range(200)),
    ]
    rows = [
        (doc_id, rng.choices(range(1, 99), k=length))
        for doc_id, length in enumerate(lengths)
    ]
    rows += [(None, None), rows[1]]
    binary_rows = [
        (doc_id, None if ids is None else _as_bytes(ids)) for doc_id, ids in rows
    ]
    encoded_df = with_conflicting_columns(
        create_local_df(spark, binary_rows, "doc_id long, tokens binary")
    )
    pieces_df = split_into_pieces(
        encoded_df.withColumn("ids", encoded_df["tokens"]), CAPACITY, separator=0
    )
    packed_df = pack(pieces_df, CAPACITY)
    expected = [
        (
            doc_id,
            start // CAPACITY,
            start,
            _as_bytes([*(ids or ()), 0][start : start + CAPACITY]),
        )
        for doc_id, ids in rows
        for start in range(0, len(ids or ()) + 1, CAPACITY)
    ]
    assert sorted(
        values(packed_df, "doc_id", "piece", "start", "ids"), key=str
    ) == sorted(expected, key=str)
    placements = values(packed_df, "sequence_id", "offset", "ids")
    for sequence_id, ids, offsets in values(
        assemble_sequences(packed_df), "sequence_id", "ids", "offsets"
    ):
        pieces = [
            piece
            for piece_sequence_id, _, piece in placements
            if piece_sequence_id == sequence_id
        ]
        assert ids == b"".join(pieces) and len(ids) <= 4 * CAPACITY
        assert offsets == [0, *accumulate(len(piece) // 4 for piece in pieces)][:-1]
    assert (
        values(pack(pieces_df.repartition(3), CAPACITY), "sequence_id", "offset", "ids")
        == placements
    )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    schema = "doc_id long, piece int, length long"
    assert pack(create_local_df(spark, [], schema), CAPACITY).collect() == []
    with pytest.raises(ValueError, match="between 1 and 30"):
        pack(create_local_df(spark, [(1, 0, 31)], schema), CAPACITY)
