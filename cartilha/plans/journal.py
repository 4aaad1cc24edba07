"""Checkpoint completed stages so that an interrupted run can resume."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from typing import Any

from cartilha.sources.lake import Lake, validate_run_id


class StageJournal:
    """Persists each completed stage's result and duration in the lake. Results must be JSON-serializable."""

    def __init__(self, lake: Lake, run_id: str) -> None:
        self._lake = lake
        self._location = f"journals/{validate_run_id(run_id)}.json"
        self._finished: dict[str, dict[str, Any]] = lake.read_json(self._location) or {}

    def has(self, stage: str) -> bool:
        return stage in self._finished

    def result(self, stage: str) -> Any:
        return self._finished[stage]["result"]

    def seconds(self, stage: str) -> float:
        return self._finished[stage]["seconds"]

    def once(self, stage: str, action: Callable[[], Any]) -> Any:
        """Return the stage's result, running ``action`` only if the stage has not already completed."""
        if not self.has(stage):
            start_time = time.perf_counter()
            result = action()
            self._finished[stage] = {
                "result": result,
                "seconds": round(time.perf_counter() - start_time, 3),
            }
            self._lake.write_json(self._location, self._finished)
        return self.result(stage)

    def forget(self, stages: Iterable[str]) -> None:
        """Invalidate the given stages so that they run again."""
        if invalidated := self._finished.keys() & set(stages):
            self._finished = {
                stage: entry
                for stage, entry in self._finished.items()
                if stage not in invalidated
            }
            self._lake.write_json(self._location, self._finished)
