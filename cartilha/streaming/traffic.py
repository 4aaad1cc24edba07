"""Live tables of event traffic: volume, timing and delivery latency.

Delivery is at-least-once and a redelivery may be months late, so deduplication keeps an event's first delivery ever.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    percentile_approx,
    struct,
    timestamp_seconds,
    when,
)

from cartilha.functions.cleaning import cleaned, finite_or_null
from cartilha.functions.indicators import is_present, is_yes
from cartilha.functions.instants import (
    period_number,
    seconds_between,
    utc_date,
    utc_hour,
)
from cartilha.operators.joins import join_lookup
from cartilha.schema import EVENT_FIELDS
from cartilha.silver.tables import with_state
from cartilha.sources.lake import Lake
from cartilha.streaming.latency import LiveLatency
from cartilha.streaming.live import LiveSummary, follow

# Latency SLO: this percentage of events reaches Bronze within this many seconds of their event time.
LATENCY_PERCENTILE = 95
LATENCY_LIMIT = 300

# An inactivity gap longer than this many seconds ends a school's upload session.
SESSION_GAP = 30 * 60

_EVENT_KEY = ("event_id",)
_ARRIVAL_COLUMNS = ("_ingested_at", "_run_id")


def latency() -> Column:
    """Return the seconds from event time to ingestion time, which can be negative if the producer's clock is ahead."""
    return seconds_between("event_ts", "_ingested_at")


def get_first_deliveries(deliveries: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each event's earliest delivery, unmodified, with its delivery count and last ingestion time.

    Any extra ``aggregates`` over the event's deliveries are added as columns named after their keywords.
    """
    earliest = F.min(
        struct(
            *_ARRIVAL_COLUMNS,
            *(field for field in EVENT_FIELDS if field not in _EVENT_KEY),
        )
    )
    metrics = {
        "deliveries": count("*"),
        "last_ingested_at": F.max("_ingested_at"),
        **aggregates,
    }
    return (
        deliveries.groupBy(*_EVENT_KEY)
        .agg(
            earliest.alias("first"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .select("*", "first.*")
        .select(*EVENT_FIELDS, *_ARRIVAL_COLUMNS, *metrics)
    )


def _has_conflicting_values(field: str) -> Column:
    """Return an aggregate that is true if the field has more than one distinct value, counting null as a value."""
    return F.min(struct(field)) != F.max(struct(field))


def follow_events(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Maintain the result of ``get_first_deliveries`` as a stored table."""
    return follow(lake, "events", get_first_deliveries(deliveries), _EVENT_KEY)


def hourly_volume(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate event count, attendance, literate students and mean score by ``hour`` (since the epoch) and state."""
    return (
        with_state(events, dimension)
        .groupBy("hour", "sigla_uf")
        .agg(
            count("*").alias("events"),
            count_if(is_present()).alias("present"),
            count_if(is_yes("alfabetizado")).alias("literate"),
            avg(when(is_present(), col("proficiencia"))).alias("mean_score"),
        )
    )


def follow_hourly_volume(
    lake: Lake, deliveries: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Maintain ``hourly_volume`` by event-time hour, including arbitrarily late events."""
    events = get_first_deliveries(
        deliveries, disputed=_has_conflicting_values("event_ts")
    ).select(
        *_EVENT_KEY,
        "disputed",
        period_number("event_ts", 3_600).alias("hour"),
        *map(cleaned, ("id_municipio", "presenca", "alfabetizado")),
        finite_or_null(col("proficiencia")).alias("proficiencia"),
    )
    aggregate_by_state = partial(hourly_volume, dimension=dimension)
    summary = LiveSummary(
        lake,
        "hourly-volume",
        _EVENT_KEY,
        ("hour",),
        aggregate_by_state,
        may_have_moved="disputed",
    )
    hour_start = timestamp_seconds(col("hour") * 3_600).alias("hour_start")
    return summary.follow(events).select(hour_start, "*").drop("hour")


def upload_sittings(events: DataFrame) -> DataFrame:
    """Sessionize each school's events by inactivity gap, and count the events and students per session.

    Events are bucketed into time slots of ``SESSION_GAP`` seconds, so events in the same slot always
    share a session. The window sorts only one row per slot, however many events a school sends.
    """
    slot_key = ["id_escola", "slot"]
    bucketed_events = events.filter(col("id_escola") != "").withColumn(
        "slot", period_number("event_ts", SESSION_GAP)
    )
    school_window = Window.partitionBy("id_escola").orderBy("slot")
    continues_session = (
        seconds_between(lag("last").over(school_window), "first") <= SESSION_GAP
    )
    session_starts = (
        bucketed_events.groupBy(*slot_key)
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
        .withColumn("opening", when(continues_session, None).otherwise(col("first")))
        .select(*slot_key, F.max("opening").over(school_window).alias("session_start"))
    )
    return (
        join_lookup(bucketed_events, session_starts, slot_key)
        .groupBy("id_escola", "session_start")
        .agg(
            F.max("event_ts").alias("session_end"),
            count("*").alias("events"),
            count_distinct(struct("ano", "id_aluno")).alias("students"),
        )
    )


def follow_upload_sittings(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Recompute ``upload_sittings`` for each school with a new event, since a late event may merge two sessions."""
    events = get_first_deliveries(
        deliveries, disputed=_has_conflicting_values("id_escola")
    ).select(
        *_EVENT_KEY,
        "disputed",
        "event_ts",
        *map(cleaned, ("ano", "id_escola", "id_aluno")),
    )
    summary = LiveSummary(
        lake,
        "upload-sittings",
        _EVENT_KEY,
        ("id_escola",),
        upload_sittings,
        may_have_moved="disputed",
    )
    return summary.follow(events)


def follow_latency_objective(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Maintain the exact p95 latency, and whether it met the SLO, by date of first ingestion."""
    events = get_first_deliveries(deliveries).select(
        *_EVENT_KEY,
        utc_date("_ingested_at").alias("ingest_date"),
        latency().alias("latency"),
        (col("deliveries") > 1).alias("resent"),
    )
    return LiveLatency(lake, LATENCY_PERCENTILE, LATENCY_LIMIT).follow(events)


def follow_latency_percentiles(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Maintain approximate latency percentiles of all deliveries per ingestion hour. The state is one sketch per hour."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        latency(), [p / 100 for p in percentiles], accuracy=10_000
    )
    hourly_latency = (
        deliveries.groupBy(utc_hour("_ingested_at").alias("hour_start"))
        .agg(count("*").alias("deliveries"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{p}_seconds": col("estimates")[index]
                for index, p in enumerate(percentiles)
            }
        )
    )
    return follow(
        lake, "latency-percentiles", hourly_latency.drop("estimates"), ("hour_start",)
    )
