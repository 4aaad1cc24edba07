"""Live tables for inbox health: message backlog and rejection rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)

from cartilha.functions.indicators import percent
from cartilha.functions.instants import MICROS_PER_SECOND, period_number, utc_hour
from cartilha.operators.frames import make_struct, explode_records
from cartilha.operators.versions import first_by
from cartilha.sources.lake import Lake
from cartilha.streaming.live import LiveSummary
from cartilha.streaming.messages import DELIVERY_KEY, DUPLICATE, is_valid, judge

# Alert when at least this many messages are pending for this many consecutive minutes.
BACKLOG_LIMIT = 1_000
BACKLOG_MINUTES = 5

LANDED = "landed"

_MINUTES_PER_DAY = 24 * 60


def _minute_at_or_after(timestamp_col: str) -> Column:
    offset_micros = pmod(unix_micros(timestamp_col), lit(60 * MICROS_PER_SECOND))
    return period_number(timestamp_col, 60) + (offset_micros > 0).cast("int")


def compute_backlog_deltas(
    messages: DataFrame, minutes: int = BACKLOG_MINUTES
) -> DataFrame:
    """Compute the net backlog ``change`` at each whole ``minute`` of each ``day``.

    A wait interval contributes +1 at its first minute and -1 after its last. It is clipped to each day
    it overlaps, including enough lookback to evaluate the day's first alert, so that days can be
    aggregated independently.
    """
    start = col("first")
    end = col("end")
    lookback = minutes - 1
    wait_intervals = messages.select(
        _minute_at_or_after("published_at").alias("first"),
        _minute_at_or_after("received_at").alias("end"),
    ).filter(start < end)
    days = sequence(
        floor(start / _MINUTES_PER_DAY), floor((end - 1 + lookback) / _MINUTES_PER_DAY)
    )
    day_start = col("day") * _MINUTES_PER_DAY
    deltas = [
        make_struct(minute=greatest(start, day_start - lookback), change=lit(1)),
        make_struct(minute=least(end, day_start + _MINUTES_PER_DAY), change=lit(-1)),
    ]
    deltas_by_day = wait_intervals.withColumn("day", explode(days)).select(
        "day", explode_records(deltas)
    )
    return deltas_by_day.groupBy("day", "minute").agg(F.sum("change").alias("change"))


def backlog_by_minute(
    changes: DataFrame, limit: int = BACKLOG_LIMIT, minutes: int = BACKLOG_MINUTES
) -> DataFrame:
    """Return the ``backlog`` size and ``alert`` flag for each minute with pending messages."""
    day_window = Window.partitionBy("day").orderBy("minute")
    minutes_over_limit = count_if(col("backlog") >= limit).over(
        day_window.rangeBetween(1 - minutes, 0)
    )
    return (
        changes.withColumns(
            {
                "backlog": F.sum("change").over(day_window),
                "next_change": lead("minute").over(day_window),
            }
        )
        .filter(col("backlog") > 0)
        .select(
            "day",
            explode(sequence("minute", col("next_change") - 1)).alias("minute"),
            "backlog",
        )
        .withColumn("alert", minutes_over_limit == minutes)
        .filter(col("minute") >= col("day") * _MINUTES_PER_DAY)
        .select(
            "day",
            timestamp_seconds(col("minute") * 60).alias("minute_ts"),
            "backlog",
            "alert",
        )
    )


def follow_backlog(lake: Lake, messages: DataFrame) -> DataFrame:
    """Maintain ``backlog_by_minute`` as a live table. The state holds one value per minute, not per message."""
    summary = LiveSummary(
        lake, "backlog", ("day", "minute"), ("day",), backlog_by_minute
    )
    return summary.follow(compute_backlog_deltas(messages)).drop("day")


def _outcomes_per_batch(tallies: DataFrame) -> DataFrame:
    """Count outcomes by treating all valid messages as duplicates, then reclassifying each event's first as landed."""
    outcome = coalesce("fault", lit(DUPLICATE)).alias("outcome")
    counts = tallies.select("batch_id", "hour_start", outcome, "messages")
    deltas = [
        make_struct(outcome=lit(LANDED), messages=lit(1)),
        make_struct(outcome=lit(DUPLICATE), messages=lit(-1)),
    ]
    first_occurrences = first_by(
        tallies.filter(is_valid()), DELIVERY_KEY, ["first_message"]
    )
    return (
        counts.unionByName(
            first_occurrences.select("batch_id", "hour_start", explode_records(deltas))
        )
        .groupBy("batch_id", "hour_start", "outcome")
        .agg(F.sum("messages").alias("messages"))
        .filter(col("messages") > 0)
    )


def follow_outcomes(lake: Lake, messages: DataFrame) -> DataFrame:
    """Maintain message counts and percentages by receipt hour and outcome: landed, blank or a rejection reason."""
    event_id = when(is_valid(), col("event_id")).alias("event_id")
    counts = (
        judge(messages)
        .groupBy(
            event_id, "batch_id", utc_hour("received_at").alias("hour_start"), "fault"
        )
        .agg(count("*").alias("messages"), F.min("message_id").alias("first_message"))
    )
    summary = LiveSummary(
        lake,
        "outcomes",
        (*DELIVERY_KEY, "hour_start", "fault"),
        ("batch_id",),
        _outcomes_per_batch,
    )
    hourly_counts = (
        summary.follow(counts)
        .groupBy("hour_start", "outcome")
        .agg(F.sum("messages").alias("messages"))
    )
    hourly_total = F.sum("messages").over(Window.partitionBy("hour_start"))
    return hourly_counts.withColumn("share_pct", percent(col("messages"), hourly_total))
