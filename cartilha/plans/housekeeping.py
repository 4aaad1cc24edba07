"""Apply the event retention policy across a lake and list obsolete folders."""

from __future__ import annotations

from datetime import date

from cartilha.bronze.daily import is_scheduled, open_lake_bronze
from cartilha.bronze.retention import (
    RETENTION_DAYS,
    list_partitions_up_to,
    advance_retention_cutoff,
)
from cartilha.bronze.store import event_table, last_expired
from cartilha.gold.build import list_superseded_exports, write_product
from cartilha.gold.products import MONITOR
from cartilha.plans.journal import StageJournal
from cartilha.quality.gate import get_released_gold
from cartilha.quality.quarantine import quarantine_layer
from cartilha.schema import STUDENTS
from cartilha.session import map_concurrently
from cartilha.silver.build import rebuild_silver
from cartilha.sources.lake import Lake
from cartilha.streaming.consumer import dead_letter_table
from cartilha.streaming.following import (
    follow_live_table,
    list_live_tables,
    list_superseded_versions,
)
from cartilha.streaming.strict import altered_message_table


def apply_retention(
    lake: Lake, today: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Expire events and dead letters older than the retention period, and rebuild their downstream tables.

    The cutoff is advanced first and never moves back, so reads, replays and rebuilds never see expired days.
    Rerun to resume after an interruption. Returns the result of ``list_obsolete_folders``, which includes the
    expired data. If the quality gate is enabled, the rebuilt monitor is served from the next release onward.
    """
    journal = StageJournal(
        lake, f"expiry-{advance_retention_cutoff(lake, today, retention_days)}"
    )
    scheduled = is_scheduled(lake)
    if STUDENTS.name in lake.silver.versions():
        journal.once(
            "silver",
            lambda: rebuild_silver(
                lake, open_lake_bronze(lake), (STUDENTS.name,), scheduled
            ),
        )
    if MONITOR in lake.gold.versions():
        journal.once(
            "gold", lambda: write_product(lake, lake.silver, MONITOR, scheduled)
        )
    live_tables = list_live_tables(lake)
    journal.once(
        "live",
        lambda: list(
            map_concurrently(
                lake.spark, lambda name: follow_live_table(lake, name), live_tables
            )
        ),
    )
    return list_obsolete_folders(lake)


def list_obsolete_folders(lake: Lake) -> list[str]:
    """List expired or superseded folders. Delete them only when no job is running and no live table is lagging."""
    events = event_table(lake)
    release = get_released_gold(lake)
    partitioned_tables = (events, dead_letter_table(lake), altered_message_table(lake))
    versioned_stores = (events, lake.silver, lake.gold, quarantine_layer(lake))
    folders = {
        *(
            folder
            for table in partitioned_tables
            for folder in list_partitions_up_to(table, last_expired(lake))
        ),
        *(
            folder
            for store in versioned_stores
            for folder in store.superseded_folders()
        ),
        *list_superseded_versions(lake),
        *list_superseded_exports(lake),
    }
    return sorted(folders - set(release.folders() if release else ()))
