"""Check that live table results are independent of event order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from cartilha.operators.frames import create_local_df
from cartilha.schema import EVENTS, INBOX
from cartilha.silver.build import silver_table, with_processed_at
from cartilha.silver.tables import (
    DIMENSION,
    SilverView,
    current_students,
    snapshot_versions,
)
from cartilha.sources.dataset import Dataset
from cartilha.sources.lake import Lake
from cartilha.streaming import health, students, traffic
from cartilha.streaming.changelog import ChangeLog
from cartilha.streaming.strict import StrictConsumer
from tests.support.awkward import with_edge_case_rows
from tests.support.rows import (
    add_file,
    timestamp_at,
    make_event,
    make_dataframe,
    make_message,
    write_tables,
)
from tests.support.spark import SimulatedCrash, rows_read, run_selected, values
from tests.support.sql import assert_same_rows, query_sql_definition


def _stream_validation_results(lake, messages):
    consumer = StrictConsumer(lake)
    consumer.consume(messages)
    return consumer.verdicts()


def _stream_students(lake, events, snapshots):
    silver = silver_table(lake, "alunos")
    if not lake.silver.exists():
        silver.replace(
            with_processed_at(current_students(snapshot_versions(snapshots)))
        )
    return students.follow_students(lake, events, silver).filter("deliveries > 0")


# Maps each live table's SQL definition name to (job, source stream, *static tables).
JOBS = {
    "stream_dedup_events": (traffic.follow_events, EVENTS),
    "stream_hourly_volume": (traffic.follow_hourly_volume, EVENTS, DIMENSION),
    "stream_upload_sessions": (traffic.follow_upload_sittings, EVENTS),
    "stream_latency_slo": (traffic.follow_latency_objective, EVENTS),
    "stream_to_silver_upsert": (_stream_students, EVENTS, "alunos"),
    "stream_live_monitor": (students.follow_monitor, EVENTS, DIMENSION),
    "stream_target_status": (students.follow_target_status, EVENTS, "meta_municipio"),
    "stream_stale_overwrites": (students.follow_stale_overwrites, EVENTS),
    "stream_backlog_alerts": (health.follow_backlog, INBOX),
    "stream_reject_rates": (health.follow_outcomes, INBOX),
    "stream_batch_verdicts": (_stream_validation_results, INBOX),
}


@pytest.fixture(scope="module")
def rows(data_root):
    return with_edge_case_rows(data_root / "sf0.001")


@pytest.fixture(scope="module")
def tables(rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("live"), **rows)


def _read_static_inputs(bronze, static_tables):
    return [
        (bronze if table == "alunos" else SilverView(bronze)).read(table)
        for table in static_tables
    ]


def _run_with_restarts(spark, folder, rows, run_jobs):
    """Feed each stream's rows in random order in three chunks, crashing every job during the second."""
    source = Dataset(spark, str(folder))

    def process_chunk(chunk_index):
        for name, stream_rows in rows.items():
            add_file(
                folder,
                name,
                random.Random(3).sample(stream_rows, len(stream_rows))[chunk_index::3],
            )
        return run_jobs(partial(source.stream, files_per_batch=1))

    assert not any(future.exception() for future in process_chunk(0).values())
    with patch(
        "cartilha.streaming.changelog.ChangeLog._announce", side_effect=SimulatedCrash
    ):
        assert all(
            isinstance(future.exception(), SimulatedCrash)
            for future in process_chunk(1).values()
        )
    return process_chunk(2)


@pytest.fixture(scope="module")
def followed(request, spark, rows, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("followed")
    bronze = Dataset(spark, tables)

    def run_job(read_stream, name):
        job, stream, *static_tables = JOBS[name]
        return job(
            Lake(spark, str(folder / name)),
            read_stream(stream),
            *_read_static_inputs(bronze, static_tables),
        )

    streams = {name: rows[name] for name in (EVENTS, INBOX)}
    return _run_with_restarts(
        spark,
        folder / "feed",
        streams,
        lambda read_stream: run_selected(request, partial(run_job, read_stream)),
    )


@pytest.mark.parametrize(
    "name", ["stream_hourly_volume", "stream_upload_sessions", "stream_latency_slo"]
)
def test_out_of_order_delivery_retracts_event_from_previous_group(
    spark, lake, tmp_path, name
):
    job, _, *static_tables = JOBS[name]
    later_delivery = make_event(
        "e",
        id_escola="other",
        event_ts=timestamp_at(hours=5),
        _ingested_at=timestamp_at(days=9),
    )
    bronze = Dataset(
        spark, write_tables(tmp_path / "tables", alunos_stream=[later_delivery])
    )
    static_dfs = list(map(SilverView(bronze).read, static_tables))
    job(lake, bronze.stream(EVENTS), *static_dfs)
    add_file(bronze.folder, EVENTS, [make_event("e")])
    assert_same_rows(
        job(lake, bronze.stream(EVENTS), *static_dfs),
        query_sql_definition(bronze.folder, name),
    )


@pytest.mark.parametrize(
    "name", ["stream_to_silver_upsert", "stream_live_monitor", "stream_latency_slo"]
)
def test_rows_read_per_micro_batch_stay_bounded_when_table_grows_tenfold(
    spark, tmp_path, name
):
    def count_rows_read(table_size):
        existing_events = [
            make_event(
                str(n), id_aluno=str(n), event_ts=timestamp_at(seconds=-n % 600 - 600)
            )
            for n in range(table_size)
        ]
        bronze = Dataset(
            spark,
            write_tables(tmp_path / str(table_size), alunos_stream=existing_events),
        )
        lake, (job, _, *static_tables) = (
            Lake(spark, f"{bronze.folder}/lake"),
            JOBS[name],
        )
        job(lake, bronze.stream(EVENTS), *_read_static_inputs(bronze, static_tables))
        new_events = [
            event | dict.fromkeys(("event_id", "id_aluno"), f"{event['id_aluno']}-new")
            for event in existing_events
        ]
        add_file(
            bronze.folder,
            EVENTS,
            [*new_events[:: table_size // 300], *existing_events[:: table_size // 2]],
        )
        with rows_read(spark) as counts:
            job(
                lake, bronze.stream(EVENTS), *_read_static_inputs(bronze, static_tables)
            )
        return sum(counts)

    assert count_rows_read(30_000) < 1.5 * count_rows_read(3_000)


def test_latency_percentile_rank_error_is_bounded_across_restarts(
    spark, lake, tmp_path
):
    rng = random.Random(4)
    event_times = [timestamp_at(seconds=-rng.expovariate(0.01)) for _ in range(3_000)]
    events = [
        make_event("e", event_ts=ts, _ingested_at=timestamp_at(hours=n % 2))
        for n, ts in enumerate(event_times)
    ]

    def run_job(read_stream):
        with ThreadPoolExecutor() as pool:
            return {
                "hours": pool.submit(
                    traffic.follow_latency_percentiles, lake, read_stream(EVENTS)
                )
            }

    hourly_df = _run_with_restarts(spark, tmp_path / "feed", {EVENTS: events}, run_job)[
        "hours"
    ].result()
    actual = values(
        hourly_df,
        "hour_start",
        "deliveries",
        "p50_seconds",
        "p95_seconds",
        "p99_seconds",
    )
    assert [row[:2] for row in actual] == [
        (timestamp_at(), 1_500),
        (timestamp_at(hours=1), 1_500),
    ]
    for hour, delivery_count, *estimates in actual:
        latencies = sorted(
            (hour - event["event_ts"]).total_seconds()
            for event in events
            if event["_ingested_at"] == hour
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                abs(latencies.index(estimate) + 1 - quantile * delivery_count)
                <= 0.005 * delivery_count + 1
            )


def test_backlog_alert_requires_five_full_minutes_even_across_midnight(spark, tmp_path):
    publish_times = [timestamp_at(minutes=-3, seconds=n % 50) for n in range(1_000)]
    messages = [
        make_message(n, "", published_at=ts, received_at=timestamp_at(minutes=4))
        for n, ts in enumerate(publish_times)
    ]
    backlog_df = health.backlog_by_minute(
        health.compute_backlog_deltas(make_dataframe(spark, INBOX, messages))
    ).drop("day")
    assert values(backlog_df.filter("alert"), "minute_ts") == [
        timestamp_at(minutes=2),
        timestamp_at(minutes=3),
    ]
    assert_same_rows(
        backlog_df,
        query_sql_definition(
            write_tables(tmp_path, alunos_inbox=messages), "stream_backlog_alerts"
        ),
    )


def test_change_log_matches_dict_after_repeated_commits_and_compaction(spark, tmp_path):
    log, expected = ChangeLog(spark, str(tmp_path), ("key",), check_every=2), {}
    commits = [
        ((None, 1, 2), ()),
        ((1, 3), (1, 2)),
        ((2,), (None,)),
        ((), ()),
        ((None,), (3,)),
    ]
    for batch_id, (upserted_keys, deleted_keys) in enumerate(commits):
        upserts_df = create_local_df(
            spark, [(key, batch_id) for key in upserted_keys], "key int, version int"
        )
        for _ in range(2):
            log.commit(
                batch_id,
                upserts_df,
                create_local_df(spark, [(key,) for key in deleted_keys], "key int"),
            )
        expected = {
            key: version for key, version in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, batch_id)
        assert sorted(map(tuple, log.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert values(
        log.read(1, lambda rows: rows.filter(col("key") < 3)), "key", "version"
    ) == [(1, 1)]
    assert log.superseded_folders() == [f"{tmp_path}/since=0"]
