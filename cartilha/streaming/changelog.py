"""A keyed, merge-on-read Parquet table where each micro-batch appends only the keys it changed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from cartilha.operators.joins import null_safe_join
from cartilha.sources import storage
from cartilha.sources.table import Table

# Files are sorted by key and have small pages, so a micro-batch reads little more than the keys it needs.
_ROWS_PER_PAGE = 256


@dataclass(frozen=True)
class ChangeLog:
    """A full snapshot of the table as of one commit, plus a directory of changes for each later commit.

    Commit IDs increase monotonically, and each key's rows come from the latest commit that contains it.
    A commit writes only to directories with its own ID and updates the head file last, so it can be
    retried after an interruption.

    Every ``check_every`` commits, the table is compacted into a new snapshot if the changes have reached
    a quarter of the old snapshot's size. This keeps reads cheap without rewriting a large table for a
    few changes.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    split_by: tuple[str, ...] = ()
    check_every: int = 32

    def exists(self, as_of: int | None = None) -> bool:
        """Return whether any commit exists, optionally at or before commit ``as_of``."""
        return storage.exists(self.spark, self._head_path) and (
            as_of is None or bool(self._copies(as_of))
        )

    def commit(
        self, commit_id: int, df: DataFrame, retired: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows of its keys, and delete the keys that appear only in ``retired``."""
        if not self.exists(commit_id - 1):
            snapshot_ids = [commit_id]
            self._folder(commit_id, "full").replace(df)
        else:
            snapshot_ids = self._copies(commit_id - 1)
            changes = df.withColumn("_retired", lit(False))
            if retired is not None:
                changes = changes.unionByName(
                    retired.withColumn("_retired", lit(True)), allowMissingColumns=True
                )
            self._folder(snapshot_ids[-1], f"changes/_commit={commit_id}").replace(
                changes
            )
            if commit_id % self.check_every == 0 and self._outgrown(snapshot_ids[-1]):
                self._folder(commit_id, "full").replace(
                    self._with_changes(snapshot_ids[-1], commit_id, None)
                )
                snapshot_ids.append(commit_id)
        self._announce(commit_id, snapshot_ids)

    def read(
        self,
        as_of: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table at commit ``as_of``, which defaults to the latest.

        ``key_filter`` filters on key columns. It is applied to the files before versions are merged.
        """
        latest_commit = self._head()["last"]
        as_of = latest_commit if as_of is None else min(as_of, latest_commit)
        return self._with_changes(self._copies(as_of)[-1], as_of, key_filter)

    def superseded_folders(self) -> list[str]:
        """List the directories their owner can delete: neither reads nor a retry of the last commit need them."""
        return [
            f"{self.path}/since={snapshot_id}"
            for snapshot_id in self._copies(self._head()["last"] - 1)[:-1]
        ]

    @property
    def _head_path(self) -> str:
        return f"{self.path}/_head.json"

    def _announce(self, commit_id: int, snapshot_ids: list[int]) -> None:
        storage.write_json(
            self.spark, self._head_path, {"last": commit_id, "copies": snapshot_ids}
        )

    def _head(self) -> dict:
        head = storage.read_json(self.spark, self._head_path)
        if head is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return head

    def _copies(self, as_of: int) -> list[int]:
        return [
            snapshot_id
            for snapshot_id in self._head()["copies"]
            if snapshot_id <= as_of
        ]

    def _folder(self, snapshot_id: int, name: str) -> Table:
        sort_cols = tuple(column for column in self.key if column not in self.split_by)
        path = f"{self.path}/since={snapshot_id}/{name}"
        return Table(
            self.spark,
            path,
            split_by=self.split_by,
            sort_by=sort_cols,
            rows_per_page=_ROWS_PER_PAGE,
        )

    def _outgrown(self, snapshot_id: int) -> bool:
        snapshot_path, changes_path = (
            self._folder(snapshot_id, name).path for name in ("full", "changes")
        )
        return 4 * storage.size_in_bytes(
            self.spark, changes_path
        ) >= storage.size_in_bytes(self.spark, snapshot_path)

    def _with_changes(
        self,
        snapshot_id: int,
        as_of: int,
        key_filter: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        key_filter = key_filter or (lambda df: df)
        snapshot = key_filter(self._folder(snapshot_id, "full").read())
        if as_of == snapshot_id:
            return snapshot
        schema = (
            StructType(list(snapshot.schema))
            .add("_retired", "boolean")
            .add("_commit", "long")
        )
        changes = self.spark.read.schema(schema).parquet(
            self._folder(snapshot_id, "changes").path
        )
        changes = key_filter(changes.filter(col("_commit") <= as_of))
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_commit"))
        )
        upserts = (
            changes.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .filter(~col("_retired"))
        )
        unchanged = null_safe_join(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(upserts.select(*snapshot.columns))
