"""Event retention. Events are pseudonymised personal data and are kept for a limited time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from cartilha.bronze.store import RETENTION_CUTOFF_PATH, is_day_up_to, last_expired
from cartilha.schema import EVENTS, INPUT_SCHEMAS, STUDENTS
from cartilha.sources import storage
from cartilha.sources.lake import Lake
from cartilha.sources.table import Table

RETENTION_DAYS = 365


def last_expired_day(today: date, retention_days: int = RETENTION_DAYS) -> date:
    if retention_days < 1:
        raise ValueError("Events must be retained for at least one day")
    return today - timedelta(days=retention_days)


def is_expired(today: date, retention_days: int = RETENTION_DAYS) -> Column:
    """True if the event is past retention, based only on the producer's ``event_date``. Future dates are retained."""
    return col("event_date") <= last_expired_day(today, retention_days)


def list_partitions_up_to(table: Table, cutoff_date: date | None) -> list[str]:
    """List date partition paths on or before ``cutoff_date``, using folder names without reading data."""
    depth = next(
        position
        for position, name in enumerate(table.split_by, 1)
        if table.schema[name].dataType == DateType()
    )
    paths = storage.glob_paths(
        table.spark,
        "/".join([table.path, *(f"{column}=*" for column in table.split_by[:depth])]),
    )
    return [
        path for path in paths if is_day_up_to(path.rpartition("=")[2], cutoff_date)
    ]


def list_expired_partitions(
    table: Table, today: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """List the date partitions of an event table that are past retention."""
    return list_partitions_up_to(table, last_expired_day(today, retention_days))


def advance_retention_cutoff(
    lake: Lake, today: date, retention_days: int = RETENTION_DAYS
) -> date:
    """Advance and return the cutoff, permanently hiding expired dates from all event and dead-letter readers."""
    cutoff_date = max(
        last_expired_day(today, retention_days), last_expired(lake) or date.min
    )
    lake.write_json(RETENTION_CUTOFF_PATH, cutoff_date.isoformat())
    return cutoff_date


class EventArchive:
    """A date-partitioned event archive in a new folder that can delete its own expired partitions.

    The library only deletes data it wrote in the same run. For events from earlier
    runs, use ``plans.housekeeping.apply_retention``.
    """

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._folder = storage.ManagedFolder(spark, parent_dir, "events")
        layout = {
            "split_by": ("event_date",),
            "sort_by": STUDENTS.clustering,
            "gathered": True,
        }
        self.table = Table(spark, self._folder.path, INPUT_SCHEMAS[EVENTS], **layout)

    def expire(self, today: date, retention_days: int = RETENTION_DAYS) -> int:
        """Delete expired partitions without rewriting the others and return the number deleted."""
        expired_partitions = list_expired_partitions(self.table, today, retention_days)
        self._folder.remove_inside(expired_partitions)
        return len(expired_partitions)
