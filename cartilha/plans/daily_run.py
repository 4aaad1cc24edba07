"""Scheduled pipeline: daily snapshots, clustered Silver and Gold, the export and the daily checks."""

from __future__ import annotations

from datetime import UTC, datetime

from cartilha.bronze.daily import DailyBronze, snapshot_daily
from cartilha.gold.build import export_indicator, rebuild_gold
from cartilha.gold.products import INDICATOR
from cartilha.plans.journal import StageJournal
from cartilha.quality.gate import run_daily_checks, get_served_gold
from cartilha.silver.build import rebuild_silver
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake

STAGES = ("bronze", "silver", "gold", "export", "quality")


class DailyCycle:
    """Runs the daily pipeline for the UTC date of ``now``, loading the snapshot tables from ``source``.

    Each stage returns a count per table or check. Stages are idempotent: each overwrites its earlier
    output for the same day, so a rerun leaves the counts unchanged.
    """

    def __init__(self, lake: Lake, source: Tables, now: datetime | None = None) -> None:
        now = (now or datetime.now(UTC)).astimezone(UTC)
        self._journal = StageJournal(lake, f"daily-{now.date()}")
        self._actions = {
            "bronze": lambda: snapshot_daily(lake, source),
            "silver": lambda: rebuild_silver(lake, DailyBronze(lake), scheduled=True),
            "gold": lambda: rebuild_gold(lake, clustered=True),
            "export": lambda: {
                INDICATOR: export_indicator(lake, get_served_gold(lake))
            },
            "quality": lambda: {
                result.check_name: result.observed
                for result in run_daily_checks(lake, now)
            },
        }

    def run(self) -> dict[str, dict[str, int]]:
        """Resume from the day's first incomplete stage, or rerun every stage if all have completed."""
        if all(map(self._journal.has, STAGES)):
            self._journal.forget(STAGES)
        return {
            stage: self._journal.once(stage, self._actions[stage]) for stage in STAGES
        }

    def run_stage(self, stage: str) -> dict[str, int]:
        """Run a single stage and invalidate the downstream stages, since their input changes."""
        self._journal.forget(STAGES[STAGES.index(stage) :])
        return self._journal.once(stage, self._actions[stage])

    def finished(self) -> dict[str, dict[str, int]]:
        """Return the counts for the stages completed so far."""
        return {
            stage: self._journal.result(stage)
            for stage in STAGES
            if self._journal.has(stage)
        }
