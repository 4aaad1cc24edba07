"""Tests for compaction and retention, and their effect on consumers, replays and live tables."""

from __future__ import annotations

from datetime import date

import pytest

from cartilha.bronze.compaction import compact_events, profile_event_partitions
from cartilha.bronze.store import Bronze, event_table
from cartilha.plans.housekeeping import apply_retention, list_obsolete_folders
from cartilha.schema import EVENTS, INBOX
from cartilha.sources.lake import Lake
from cartilha.streaming.consumer import Consumer, read_dead_letters
from cartilha.streaming.following import follow_live_table
from cartilha.streaming.replay import replay_dead_letters
from tests.support.rows import (
    add_file,
    make_event,
    make_dataframe,
    make_message,
    payload,
    write_tables,
)
from tests.support.spark import list_data_files, stopping_at, values


def _consume(lake, first_id, *payloads):
    messages = [
        make_message(first_id + offset, payload, f"b{first_id}")
        for offset, payload in enumerate(payloads)
    ]
    add_file(lake.history.folder, INBOX, messages)
    return Consumer(lake).consume(lake.history.stream(INBOX))


def test_compaction_preserves_events_for_readers_consumers_and_live_tables(
    spark, tmp_path
):
    lake = Lake.scratch(spark, write_tables(tmp_path))
    table = event_table(lake)
    _consume(lake, 0, payload("a"), payload("b", event_date="2026-03-02"))
    _consume(lake, 10, payload("a"), payload("c"))
    assert values(follow_live_table(lake, "latency-percentiles"), "deliveries") == [4]
    already_compact_files = {
        file for file in list_data_files(table.path) if "2026-03-02" in str(file)
    }

    with stopping_at("cartilha.bronze.store.EventTable.publish"):
        compact_events(table)
    assert values(profile_event_partitions(table), "row_count", "files") == [
        (1, 1),
        (3, 2),
    ]
    assert (compact_events(table), compact_events(table)) == (1, 0)
    lake.own_folder.remove_inside(list_obsolete_folders(lake))
    assert values(profile_event_partitions(table), "row_count", "files") == [
        (1, 1),
        (3, 1),
    ]
    assert (
        already_compact_files < list_data_files(table.path)
        and len(list_data_files(table.path)) == 2
    )

    assert _consume(lake, 20, payload("d")) == 1
    assert values(table.read(), "message_id") == [0, 1, 10, 11, 20]
    assert values(follow_live_table(lake, "latency-percentiles"), "deliveries") == [5]
    new_live_table_df = follow_live_table(lake, "events")
    assert values(new_live_table_df, "event_id", "deliveries") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_large_date_partition_in_single_folder_compacts_to_multiple_files(spark, lake):
    table = event_table(lake)
    events_df = make_dataframe(
        spark, EVENTS, [make_event(str(n)) for n in range(1_200)]
    )
    table.partition("many", gathered=False).replace(
        events_df.selectExpr("*", "0L AS message_id").repartition(20)
    )
    assert compact_events(table, rows_per_file=100) == 1
    assert values(profile_event_partitions(table), "events", "row_count", "files") == [
        (1_200, 1_200, 3)
    ]


def test_expired_date_partition_is_never_restored(spark, tmp_path):
    recent_fields = {"event_date": "2026-09-01"}
    history = [
        make_event("old", id_aluno="1"),
        make_event("recent", id_aluno="2", event_date=date(2026, 9, 1)),
    ]
    lake = Lake.scratch(spark, write_tables(tmp_path, alunos_stream=history))
    _consume(
        lake,
        0,
        payload("late", extra=1),
        payload("landed", id_aluno="3", **recent_fields),
        payload(None, **recent_fields),
        "{",
    )
    assert values(replay_dead_letters(lake), "outcome") == [
        "recovered",
        "still_invalid",
        "still_invalid",
    ]
    assert values(follow_live_table(lake, "events"), "event_id") == [
        "landed",
        "late",
        "old",
        "recent",
    ]

    with stopping_at("cartilha.plans.housekeeping.follow_live_table"):
        apply_retention(lake, date(2027, 3, 1))
    lake.own_folder.remove_inside(apply_retention(lake, date(2026, 1, 1)))
    assert not [
        file for file in list_data_files(lake.root) if "=2026-03-01" in str(file)
    ]
    assert values(read_dead_letters(lake), "message_id") == [2]

    _consume(lake, 10, payload("late", extra=1, **recent_fields))
    assert values(replay_dead_letters(lake), "outcome") == [
        "already_landed",
        "still_invalid",
    ]
    for df in (
        Bronze(lake).read(EVENTS),
        lake.silver.read("alunos"),
        follow_live_table(lake, "events"),
    ):
        assert values(df, "event_id") == ["landed", "recent"]


def test_scratch_lake_rejects_deletes_outside_its_root(spark, tmp_path):
    lake = Lake.scratch(spark, str(tmp_path))
    for external_path in (str(tmp_path), lake.path("../other"), f"{lake.root}-other"):
        with pytest.raises(ValueError, match="does not lie in"):
            lake.own_folder.remove_inside([external_path])
