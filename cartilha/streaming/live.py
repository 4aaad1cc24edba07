"""Materialized tables that are incrementally updated from a stream.

Spark's state store keeps one row per key, such as an event or a student, and each micro-batch emits
the keys that changed. Spark cannot chain a second aggregation onto these updates, because each one
must retract the key's previous contribution. ``LiveSummary`` provides that second aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import SemiJoinFilter
from cartilha.sources.lake import Lake
from cartilha.sources.storage import materialize
from cartilha.streaming.changelog import ChangeLog
from cartilha.streaming.runner import run_stream


def follow(
    lake: Lake, name: str, updates: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Upsert a streaming aggregation into ``live/<name>`` by ``key``, and return the table once it has caught up."""
    table = ChangeLog(lake.spark, lake.path(f"live/{name}"), key)
    run_stream(
        lake, name, updates, lambda batch, commit_id: table.commit(commit_id, batch)
    )
    return (
        table.read()
        if table.exists()
        else create_local_df(lake.spark, [], updates.schema)
    )


@dataclass(frozen=True)
class LiveSummary:
    """Materializes ``summarize(members)`` under ``live/<name>``, recomputing only the groups that change.

    Members are unique by ``key``, and each belongs to one ``group``. ``summarize`` must process groups
    independently and keep the group columns; it may return any number of rows per group.

    If members can change groups, ``may_have_moved`` names a boolean column that is true for at least
    those that did. Stored keys are scanned for previous groups only in micro-batches with such a member.
    """

    lake: Lake
    name: str
    key: tuple[str, ...]
    group: tuple[str, ...]
    summarize: Callable[[DataFrame], DataFrame]
    split_by: tuple[str, ...] = ()
    may_have_moved: str | None = None

    @property
    def table(self) -> ChangeLog:
        return ChangeLog(
            self.lake.spark,
            self.lake.path(f"live/{self.name}"),
            self.group,
            self.split_by,
        )

    @property
    def _members(self) -> ChangeLog:
        # The key includes the group so that one group can be read without scanning the others. Stored with
        # the stream's state rather than the summary, since members contain student and school IDs.
        key = tuple(dict.fromkeys((*self.group, *self.key)))
        return ChangeLog(
            self.lake.spark,
            self.lake.path(f"checkpoints/{self.name}/members"),
            key,
            self.split_by,
        )

    def apply(self, updates: DataFrame, commit_id: int) -> None:
        """Upsert the updated members and recompute the affected groups as commit ``commit_id``."""
        members = self._members
        if not members.exists(commit_id - 1):
            members.commit(commit_id, updates)
            self.table.commit(commit_id, self.summarize(members.read()))
            return
        updates = materialize(updates)
        groups = updates.select(*self.group)
        previous_keys = None
        if self.may_have_moved:
            previous = members.read(
                commit_id - 1,
                SemiJoinFilter(updates.filter(self.may_have_moved).select(*self.key)),
            )
            previous_keys = materialize(previous.select(*members.key))
            groups = groups.unionByName(previous_keys.select(*self.group))
        group_filter = SemiJoinFilter(groups)
        members.commit(commit_id, updates, retired=previous_keys)
        self.table.commit(
            commit_id,
            self.summarize(members.read(commit_id, group_filter)),
            retired=group_filter.values,
        )

    def follow(self, updates: DataFrame) -> DataFrame:
        """Apply a streaming aggregation by ``key``, and return the summary once it has caught up."""
        run_stream(self.lake, self.name, updates, self.apply)
        if self.table.exists():
            return self.table.read()
        return self.summarize(create_local_df(self.lake.spark, [], updates.schema))
