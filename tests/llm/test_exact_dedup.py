from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from cartilha.llm.cuckoo import CuckooFilter, FilterOverflow, Shard
from cartilha.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tests.llm.support import documents
from tests.support.spark import values

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
NO_KEYS = np.empty(0, np.int64)


def test_nearly_full_filter_has_no_false_negatives_and_supports_deletion():
    cuckoo = CuckooFilter.with_room_for(30_000)
    cuckoo.add(KEYS[:30_000])
    assert 30_000 / cuckoo.capacity > 0.9 and cuckoo.contains(KEYS[:30_000]).all()
    assert cuckoo.contains(KEYS[30_000:]).mean() < 3e-4
    cuckoo.remove(KEYS[:20_000])
    assert (
        cuckoo.contains(KEYS[20_000:30_000]).all()
        and cuckoo.contains(KEYS[:20_000]).mean() < 3e-4
    )
    with pytest.raises(FilterOverflow):
        cuckoo.add(KEYS[30_000:60_000])


def test_shard_resizes_from_stored_keys_and_records_all_duplicates():
    shard = Shard(CuckooFilter.with_room_for(0), NO_KEYS, NO_KEYS)
    shard.admit(np.concatenate([KEYS[:5_000], KEYS[:100]]))
    shard.admit(KEYS[4_950:9_000])
    assert (
        sorted(shard.keys) == sorted(KEYS[:9_000])
        and shard.cuckoo.contains(KEYS[:9_000]).all()
    )
    assert {*KEYS[:100], *KEYS[4_950:5_000]} <= set(shard.hits) and len(
        shard.hits
    ) < 160


def test_false_positive_key_remains_after_deleting_colliding_key():
    colliding_keys = KEYS[0] ^ np.array([0, 1 << 50])
    shard = Shard(CuckooFilter.with_room_for(10), NO_KEYS, NO_KEYS)
    shard.admit(colliding_keys)
    shard.retire(colliding_keys[:1])
    assert shard.cuckoo.contains(colliding_keys[1:]).all()
    shard.retire(colliding_keys)
    assert not shard.cuckoo.contains(colliding_keys).any()


def test_dedup_ignores_only_ascii_case_and_keeps_highest_id(spark, nothing_is_small):
    long_text = "Long é " * 300_000
    texts = [
        "Été",
        "ÉTé",
        "été",
        None,
        "",
        " ",
        long_text,
        long_text.replace("L", "l"),
        long_text + ".",
    ]
    result_df = find_exact_duplicates(
        documents(spark, texts, rows=[(0, "Été"), (None, "été")])
    )
    expected_groups = [
        (1, 2),
        (1, 2),
        (2, 1),
        (4, 2),
        (4, 2),
        (5, 1),
        (7, 2),
        (7, 2),
        (8, 1),
    ]
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in enumerate(expected_groups)
    ]
    assert values(result_df.filter("doc_id = 1"), "text_sha256") == [
        sha256("Été".encode()).hexdigest()
    ]


def test_index_supports_insert_and_delete_after_save_and_load(spark, tmp_path):
    DigestIndex.of(documents(spark, ["a", "A", "b", "c"]), n_shards=2).save(
        str(tmp_path / "index")
    )
    new_rows = [(10 + n, f"text {n}") for n in range(500)]
    index = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        documents(spark, rows=[(3, "B"), *new_rows])
    )
    index = index.delete(documents(spark, rows=[(1, ""), (10, ""), (999, "")]))
    assert values(
        index.groups().filter("doc_id < 12"), "doc_id", "keep_id", "group_size"
    ) == [
        (0, 0, 1),
        (2, 3, 2),
        (3, 3, 2),
        (11, 11, 1),
    ]
    query_df = documents(spark, ["A", "b", "c", "text 0", "TEXT 499"])
    assert values(index.find(query_df), "doc_id", "keep_id") == [
        (0, 0),
        (1, 3),
        (4, 509),
    ]
    occupied_slots = sum(
        np.count_nonzero(np.frombuffer(slots, np.uint16))
        for slots in values(index.shards, "slots")
    )
    assert occupied_slots == 2 + 499


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark)).collect() == []
