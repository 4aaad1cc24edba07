"""Directory layout of the data lake that jobs write to."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from cartilha.session import tune_session
from cartilha.sources import storage
from cartilha.sources.dataset import Dataset
from cartilha.sources.layer import Layer
from cartilha.sources.table import Table

# Run IDs are used in directory and file names, so they are limited to path-safe characters.
RUN_ID_PATTERN = "[A-Za-z0-9_.-]+"

_HISTORY_PATH = "bronze/history.json"


def new_run_id() -> str:
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def validate_run_id(run_id: str) -> str:
    if not re.fullmatch(RUN_ID_PATTERN, run_id):
        raise ValueError(
            f"Run id {run_id!r} may hold only ASCII letters, digits, '_', '.' and '-'"
        )
    return run_id


@dataclass(frozen=True)
class Lake:
    """A data lake stored under ``root``.

    ``history`` is Bronze data that predates the lake. It is read in place as part of the Bronze
    layer and is never copied or modified. ``own_folder`` is set only for scratch lakes.
    """

    spark: SparkSession
    root: str
    history: Dataset | None = None
    own_folder: storage.ManagedFolder | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, history_dir: str | None = None
    ) -> Lake:
        """Open the lake at ``root``. The history path is persisted so that later rebuilds always include it."""
        lake = cls(tune_session(spark), root)
        if history_dir:
            lake.write_json(_HISTORY_PATH, storage.qualify_path(spark, history_dir))
        saved_history_dir = lake.read_json(_HISTORY_PATH)
        storage.scale_shuffle_partitions_for(
            spark, *filter(None, (root, saved_history_dir))
        )
        return (
            cls(spark, root, Dataset(spark, saved_history_dir))
            if saved_history_dir
            else lake
        )

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Lake:
        """Create an empty temporary lake with ``data_dir`` as its history. The lake is deleted on application exit."""
        scratch_dir = storage.ManagedFolder(
            spark, storage.get_checkpoint_dir(spark), "lake"
        ).until_exit()
        storage.scale_shuffle_partitions_for(tune_session(spark), data_dir)
        return cls(spark, scratch_dir.path, Dataset(spark, data_dir), scratch_dir)

    @property
    def silver(self) -> Layer:
        return Layer(self.spark, self.path("silver"))

    @property
    def gold(self) -> Layer:
        return Layer(self.spark, self.path("gold"))

    def path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"

    def has(self, relative_path: str) -> bool:
        return storage.exists(self.spark, self.path(relative_path))

    def table(self, relative_path: str, **layout: Any) -> Table:
        return Table(self.spark, self.path(relative_path), **layout)

    def read_json(self, relative_path: str) -> Any:
        return storage.read_json(self.spark, self.path(relative_path))

    def write_json(self, relative_path: str, document: Any) -> None:
        storage.write_json(self.spark, self.path(relative_path), document)

    def write_evidence(self, kind: str, run_id: str, document: dict[str, Any]) -> None:
        """Write a run's audit document, both under its run ID and as the latest for ``kind``."""
        self.write_json(f"evidence/{kind}_{validate_run_id(run_id)}.json", document)
        self.write_json(f"evidence/latest_{kind}.json", document)

    def latest_evidence(self, kind: str) -> dict[str, Any] | None:
        return self.read_json(f"evidence/latest_{kind}.json")
