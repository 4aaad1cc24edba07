"""Streaming jobs exposed as queries. Each streams all available rows of an input table into a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.bronze.store import event_table
from cartilha.schema import EVENTS, INBOX, STUDENTS
from cartilha.silver.build import silver_table, with_processed_at
from cartilha.silver.tables import (
    DIMENSION,
    SilverView,
    current_students,
    snapshot_versions,
)
from cartilha.sources.lake import Lake
from cartilha.streaming import health, students, traffic
from cartilha.streaming.consumer import Consumer, read_dead_letters
from cartilha.streaming.replay import replay_dead_letters
from cartilha.streaming.retries import RetryingConsumer
from cartilha.streaming.strict import StrictConsumer


def _open_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Lake, DataFrame]:
    lake = Lake.scratch(spark, data_dir)
    return lake, lake.history.stream(table)


def _consume_inbox(spark: SparkSession, data_dir: str) -> Lake:
    lake, messages = _open_stream(spark, data_dir, INBOX)
    Consumer(lake).consume(messages)
    return lake


def consume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inbox, and return the events that landed in Bronze."""
    return event_table(_consume_inbox(spark, data_dir)).read().drop("_source", "commit")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inbox, and return the dead-lettered messages with their rejection reasons."""
    return read_dead_letters(_consume_inbox(spark, data_dir)).select(
        "message_id", "batch_id", "reason", "payload"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inbox, replay its dead letters under the widened schema, and return the outcome of each."""
    return replay_dead_letters(_consume_inbox(spark, data_dir))


def stream_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inbox in all-or-nothing mode, and return the validation result of each delivery batch."""
    lake, messages = _open_stream(spark, data_dir, INBOX)
    consumer = StrictConsumer(lake)
    consumer.consume(messages)
    return consumer.verdicts()


def stream_delivery_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the inbox, run each retry immediately as if at its due time, and return every message's outcome."""
    lake, messages = _open_stream(spark, data_dir, INBOX)
    consumer = RetryingConsumer(lake)
    consumer.consume(messages)
    while (next_retry_at := consumer.next_due()) is not None:
        consumer.retry_due(next_retry_at)
    return consumer.outcomes()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate at-least-once deliveries to one row per event."""
    return traffic.follow_events(*_open_stream(spark, data_dir, EVENTS))


def stream_to_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the Silver students built from snapshots, and return the students that had events."""
    lake, events = _open_stream(spark, data_dir, EVENTS)
    silver = silver_table(lake, STUDENTS.name)
    silver.replace(
        with_processed_at(
            current_students(snapshot_versions(lake.history.read(STUDENTS.name)))
        )
    )
    return students.follow_students(lake, events, silver).filter(col("deliveries") > 0)


def stream_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the municipal monitor incrementally from events alone."""
    lake, events = _open_stream(spark, data_dir, EVENTS)
    return students.follow_monitor(
        lake, events, SilverView(lake.history).read(DIMENSION)
    )


def stream_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipal network's live literacy rate to its target for the year."""
    lake, events = _open_stream(spark, data_dir, EVENTS)
    return students.follow_target_status(
        lake, events, SilverView(lake.history).read("meta_municipio")
    )


def stream_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students whose latest event was overwritten by an older, late-arriving event."""
    return students.follow_stale_overwrites(*_open_stream(spark, data_dir, EVENTS))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count, attendance and mean score by event-time hour and state."""
    lake, events = _open_stream(spark, data_dir, EVENTS)
    return traffic.follow_hourly_volume(
        lake, events, SilverView(lake.history).read(DIMENSION)
    )


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each school's events into upload sessions."""
    return traffic.follow_upload_sittings(*_open_stream(spark, data_dir, EVENTS))


def stream_latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily latency SLO: 95 percent of events reach Bronze within five minutes."""
    return traffic.follow_latency_objective(*_open_stream(spark, data_dir, EVENTS))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery latency percentiles per hour."""
    return traffic.follow_latency_percentiles(*_open_stream(spark, data_dir, EVENTS))


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered messages per minute, and alert on a sustained high backlog."""
    return health.follow_backlog(*_open_stream(spark, data_dir, INBOX))


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of each message outcome, to help detect a faulty producer."""
    return health.follow_outcomes(*_open_stream(spark, data_dir, INBOX))
