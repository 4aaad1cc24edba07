"""On-demand pipelines that load new data or recover from a gate failure, producing a validated release and manifest."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from cartilha.bronze.drops import Drops
from cartilha.bronze.ingest import ingest_drops
from cartilha.bronze.store import Bronze
from cartilha.gold.build import export_indicator, rebuild_gold
from cartilha.gold.products import INDICATOR
from cartilha.plans.journal import StageJournal
from cartilha.quality import gate
from cartilha.quality.checks import CheckResult
from cartilha.quality.quarantine import rebuild_silver_with_quarantine
from cartilha.schema import EVENTS, SNAPSHOTS
from cartilha.silver.build import rebuild_silver
from cartilha.sources import storage
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake
from cartilha.streaming.consumer import Consumer


def _storage_bytes(lake: Lake) -> dict[str, int]:
    folders = {name: [lake.path(name)] for name in ("bronze", "bronze_stream")}
    folders |= {"silver": lake.silver.folders(), "gold": lake.gold.folders()}
    return {
        name: sum(storage.size_in_bytes(lake.spark, path) for path in paths)
        for name, paths in folders.items()
    }


class _GatedRun(StageJournal):
    """A pipeline run that releases Gold only if it passes the quality gate, and writes a manifest at the end."""

    def __init__(self, lake: Lake, run_id: str, source: str) -> None:
        super().__init__(lake, run_id)
        gate.enable_gate(lake)
        started_at = self.once("start", lambda: datetime.now(UTC).isoformat())
        self._heading = {"run_id": run_id, "source": source, "started_at": started_at}

    def check(self) -> list[CheckResult]:
        def run_quality_gate() -> list[dict]:
            return list(
                map(asdict, gate.check_and_release(self._lake, self._heading["run_id"]))
            )

        return [
            CheckResult(**result) for result in self.once("quality", run_quality_gate)
        ]

    def finish(
        self, row_counts: dict[str, dict[str, int]], stages: list[str]
    ) -> dict[str, Any]:
        results = self.check()
        stage_durations = {
            stage: self.seconds(stage) for stage in stages if self.has(stage)
        }
        manifest = {
            **self._heading,
            "finished_at": datetime.now(UTC).isoformat(),
            **gate.verdict(results),
            "row_counts": row_counts,
            "storage_bytes": _storage_bytes(self._lake),
            "seconds": stage_durations,
            "total_seconds": round(sum(stage_durations.values()), 3),
        }
        self._lake.write_evidence("run", manifest["run_id"], manifest)
        gate.raise_on_critical(results)
        return manifest


def run_pipeline(
    lake: Lake,
    run_id: str,
    drops: Drops | None = None,
    inbox_df: DataFrame | None = None,
) -> dict[str, Any]:
    """Run all stages in order and return the manifest, which is also saved as the run's audit record.

    Restarting an interrupted run with the same ID skips its completed stages. A critical
    quality failure raises ``QualityFailure`` after the manifest is written.
    """
    run = _GatedRun(lake, run_id, drops.source if drops else "bronze")
    consumer = Consumer(lake)
    initial_event_count = run.once("position", consumer.landed_so_far)

    def ingest_batch() -> dict[str, int]:
        return (
            ingest_drops(lake, drops).rows_per_table()
            if drops
            else dict.fromkeys(SNAPSHOTS, 0)
        )

    def ingest_stream() -> dict[str, int]:
        if inbox_df is not None:
            consumer.consume(inbox_df)
        return {EVENTS: consumer.landed_so_far() - initial_event_count}

    builders = {
        "bronze_batch": ingest_batch,
        "bronze_stream": ingest_stream,
        "silver": lambda: rebuild_silver(lake, Bronze(lake)),
        "gold": lambda: rebuild_gold(lake),
    }
    return run.finish(
        {layer: run.once(layer, build) for layer, build in builders.items()},
        [*builders, "quality"],
    )


def recover_from_gate_failure(lake: Lake, run_id: str) -> dict[str, Any]:
    """Quarantine invalid Silver rows, rebuild Gold from the remaining rows, then validate and release it.

    Resumes, raises and writes a manifest like ``run_pipeline``. The export runs only if Gold is released.
    """
    run = _GatedRun(lake, run_id, "bronze, less the quarantined rows")
    row_counts = run.once(
        "silver", lambda: rebuild_silver_with_quarantine(lake, Bronze(lake))
    )
    row_counts = row_counts | {"gold": run.once("gold", lambda: rebuild_gold(lake))}
    if gate.verdict(run.check())["status"] != gate.FAIL:
        run.once("export", lambda: export_indicator(lake, gate.get_served_gold(lake)))
    return run.finish(row_counts, ["silver", "gold", "quality", "export"])


def rebuild_served_layers(lake: Lake, bronze: Tables) -> dict[str, dict[str, int]]:
    """Rebuild Silver, Gold and the export without interrupting readers. Each layer is swapped atomically.

    If the quality gate is enabled, the export still reflects the latest release.
    """
    return {
        "silver": rebuild_silver(lake, bronze),
        "gold": rebuild_gold(lake),
        "export": {INDICATOR: export_indicator(lake, gate.get_served_gold(lake))},
    }
