"""Maintain a lake's live tables from both historical and newly ingested events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartilha.bronze.daily import is_scheduled
from cartilha.bronze.store import Bronze, event_table, last_expired
from cartilha.schema import STUDENTS
from cartilha.silver.build import silver_table
from cartilha.silver.tables import DIMENSION
from cartilha.sources import storage
from cartilha.sources.lake import Lake
from cartilha.streaming import students, traffic

# Maps each live table to its job and the Silver tables it reads in addition to the events.
LIVE_TABLES = {
    "students": (students.follow_students,),
    "events": (traffic.follow_events,),
    "hourly-volume": (traffic.follow_hourly_volume, DIMENSION),
    "upload-sittings": (traffic.follow_upload_sittings,),
    "latency-objective": (traffic.follow_latency_objective,),
    "latency-percentiles": (traffic.follow_latency_percentiles,),
    "monitor": (students.follow_monitor, DIMENSION),
    "target-status": (students.follow_target_status, "meta_municipio"),
    "stale-overwrites": (students.follow_stale_overwrites,),
}

_LIVE_VERSIONS_DIR = "following"


def get_live_version(lake: Lake) -> Lake:
    """Return the lake that holds the current version of the live tables and their state.

    Aggregates such as max cannot retract an event, so each expiration starts a new version.
    """
    day = last_expired(lake)
    return Lake(
        lake.spark,
        lake.path(
            f"{_LIVE_VERSIONS_DIR}/after-{day}"
            if day
            else f"{_LIVE_VERSIONS_DIR}/all-days"
        ),
    )


def follow_live_table(lake: Lake, name: str) -> DataFrame:
    """Refresh one live table from the unexpired events and return it."""
    (job, *silver_tables), live_version = LIVE_TABLES[name], get_live_version(lake)
    inputs = list(map(lake.silver.read, silver_tables))
    if job is students.follow_students:
        if is_scheduled(lake):
            raise ValueError(
                "This lake is kept by the daily cycle, whose students rank by event time"
            )
        inputs = [silver_table(lake, STUDENTS.name)]
    start_path = f"starts/{name}.json"
    if not live_version.has(start_path):
        live_version.write_json(start_path, event_table(lake).layout())
    return job(
        live_version,
        Bronze(lake).stream_events(live_version.read_json(start_path)),
        *inputs,
    )


def list_live_tables(lake: Lake) -> list[str]:
    """List the live tables started in the current version or an earlier one."""
    start_paths = storage.glob_paths(
        lake.spark, lake.path(f"{_LIVE_VERSIONS_DIR}/*/starts/*.json")
    )
    return [
        name
        for name in LIVE_TABLES
        if any(path.endswith(f"/{name}.json") for path in start_paths)
    ]


def list_superseded_versions(lake: Lake) -> list[str]:
    current = storage.qualify_path(lake.spark, get_live_version(lake).root)
    return [
        folder
        for folder in storage.glob_paths(
            lake.spark, lake.path(f"{_LIVE_VERSIONS_DIR}/*")
        )
        if folder != current
    ]
