"""The event consumer: valid messages go to Bronze and rejected ones to the dead-letter table.

Deduplication needs a message's whole delivery batch, which Spark may split across several
micro-batches. Each micro-batch is therefore only validated and staged. Staged messages are committed
together once the available input is consumed, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Event
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cartilha.bronze.store import event_table, last_expired
from cartilha.functions.instants import utc_date
from cartilha.operators.frames import ensure_parallelism, union_all
from cartilha.operators.joins import SemiJoinFilter
from cartilha.schema import MESSAGE_FIELDS, raw_schema
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake
from cartilha.sources.storage import ManagedFolder
from cartilha.sources.table import Table
from cartilha.streaming.changelog import ChangeLog
from cartilha.streaming.inbox import with_message_ids
from cartilha.streaming.messages import (
    to_bronze_events,
    is_rejected,
    is_valid,
    judge,
    mark_duplicates,
)
from cartilha.streaming.runner import run_stream, get_stream_id

DEFAULT_NAME = "inbox"


def message_table(lake: Lake, name: str) -> Table:
    """Return a quarantine table of raw messages and reasons. Rows expire by ``day``: event date, else receipt date."""
    schema = raw_schema((*MESSAGE_FIELDS, "reason", "commit")).add("day", "date")
    return lake.table(
        f"quarantine/{name}", schema=schema, split_by=("commit", "day"), gathered=True
    )


def dead_letter_table(lake: Lake) -> Table:
    return message_table(lake, "dead_letters")


def read_dead_letters(lake: Lake) -> DataFrame:
    """Read the rejected messages that have not expired."""
    dead_letters = dead_letter_table(lake).read()
    last_expired_day = last_expired(lake)
    return (
        dead_letters.filter(col("day") > last_expired_day)
        if last_expired_day
        else dead_letters
    )


def write_messages(table: Table, validated: DataFrame, commit: str) -> int:
    day = coalesce("event_date", utc_date("received_at"))
    return table.partition(commit).replace(
        validated.withColumnRenamed("fault", "reason").withColumn("day", day)
    )


class Consumer:
    """Ingests, quarantines or skips each message exactly once. An invalid message never blocks the others.

    Consumers with the same ``name`` on the same lake share a checkpoint, regardless of class, so a new
    one resumes where the last one stopped. ``widened`` accepts unknown keys and missing optional
    fields. Subclasses change how messages are committed by overriding ``handle``.

    A message published after its delivery batch was committed cannot replace ingested events. If it
    repeats one, it is marked as the duplicate regardless of its message ID.
    """

    def __init__(
        self, lake: Lake, name: str = DEFAULT_NAME, widened: bool = False
    ) -> None:
        self.lake = lake
        self.name = name
        self.widened = widened
        self._identity = get_stream_id(lake, name)
        self._home = f"checkpoints/{name}"
        batch_log_path = lake.path(f"{self._home}/batches-{self._identity}")
        self._settled_batches = ChangeLog(lake.spark, batch_log_path, ("batch_id",))
        self._own_staging: list[ManagedFolder] = []
        self._stopped = Event()

    def consume(self, messages: DataFrame, every: float | None = None) -> int:
        """Process the new messages in the stream and return the number of events ingested.

        If ``every`` is set, keep polling with a pause of that many seconds until ``stop`` is called.
        """
        ingested_count = 0
        while True:
            ingested_count += self.catch_up()
            if self._position()["settling"]:
                ingested_count += self._settle()
            run_stream(self.lake, self.name, messages, self._stage)
            ingested_count += self._settle()
            if every is None or self._stopped.wait(every):
                return ingested_count

    def stop(self) -> None:
        """Signal ``consume`` to return after its current iteration. Safe to call from any thread."""
        self._stopped.set()

    def landed_so_far(self) -> int:
        """Return the number of events ingested by committing staged messages, across all runs."""
        return self._position()["landed"]

    def catch_up(self) -> int:
        """Run any work that is due even without new messages, and return the number of events ingested."""
        return 0

    def handle(self, validated: DataFrame, commit_id: int) -> int:
        """Write validated messages as commit ``commit_id`` and return the ingested event count. May be retried."""
        batch_ids = validated.select("batch_id").distinct()
        marked = mark_duplicates(validated, self._landed_earlier(batch_ids, commit_id))

        def record_batches() -> None:
            self._settled_batches.commit(commit_id, batch_ids)

        return self.store(
            marked.filter(is_valid()),
            marked.filter(is_rejected()),
            self.commit_name(commit_id),
            record_batches,
        )

    def commit_name(self, commit_id: int) -> str:
        return f"{self._identity}-{commit_id:010d}"

    def store(
        self,
        accepted: DataFrame,
        rejected: DataFrame,
        commit: str,
        *extra_tasks: Callable[[], object],
    ) -> int:
        writes = (
            lambda: self.land(accepted, commit),
            lambda: self.set_aside(rejected, commit),
        )
        return run_concurrently(self.lake.spark, *writes, *extra_tasks)[0]

    def land(self, validated: DataFrame, commit: str) -> int:
        """Write events to Bronze and return the number ingested.

        A commit completed by an earlier attempt is kept, since it may already have been read.
        Only the events missing from it are added.
        """
        events = to_bronze_events(validated)
        ingested_count = 0
        table = event_table(self.lake)
        while (partition := table.partition(commit)).is_complete():
            events = events.join(partition.read(), ["_run_id", "event_id"], "left_anti")
            ingested_count = ingested_count + partition.read().count()
            commit = f"{commit}-rest"
            if events.isEmpty():
                return ingested_count
        return ingested_count + partition.replace(events)

    def set_aside(self, validated: DataFrame, commit: str) -> int:
        return write_messages(dead_letter_table(self.lake), validated, commit)

    def _position(self) -> dict[str, Any]:
        return self.lake.read_json(f"{self._home}/position.json") or {
            "staged": {},
            "settling": False,
            "landed": 0,
        }

    def _record(self, **updates: Any) -> None:
        self.lake.write_json(f"{self._home}/position.json", self._position() | updates)

    def _stage(self, batch: DataFrame, micro_batch_id: int) -> None:
        folder = ManagedFolder(self.lake.spark, self.lake.path(self._home), "staged")
        self._own_staging.append(folder)
        validated = judge(
            ensure_parallelism(with_message_ids(batch), "message_id"), self.widened
        )
        Table(self.lake.spark, folder.path, compression="snappy").replace(validated)
        entry = {"folder": folder.path.rpartition("/")[2], "widened": self.widened}
        self._record(staged=self._position()["staged"] | {str(micro_batch_id): entry})

    def _staged(self, folder: str, widened: bool) -> DataFrame:
        validated = self.lake.table(f"{self._home}/{folder}").read()
        return (
            validated
            if widened == self.widened
            else judge(validated.select(*MESSAGE_FIELDS), self.widened)
        )

    def _settle(self) -> int:
        """Commit the staged messages and return the number of events ingested.

        A started commit must finish before anything else is staged, so a retry sees the same rows.
        """
        checkpoint = self._position()
        if not (staged := checkpoint["staged"]):
            return 0
        self._record(settling=True)
        ingested_count = self.handle(
            union_all(self._staged(**entry) for entry in staged.values()),
            max(map(int, staged)),
        )
        self._record(
            staged={}, settling=False, landed=checkpoint["landed"] + ingested_count
        )
        while self._own_staging:
            self._own_staging.pop().remove()
        return ingested_count

    def _landed_earlier(self, batch_ids: DataFrame, commit_id: int) -> DataFrame | None:
        """Return events previously ingested for these delivery batches, or None if all are new (the usual case)."""
        if not self._settled_batches.exists(commit_id - 1):
            return None
        seen_batches = self._settled_batches.read(
            commit_id - 1, SemiJoinFilter(batch_ids)
        )
        if seen_batches.isEmpty():
            return None
        previous_events = (
            event_table(self.lake)
            .read()
            .filter(~col("commit").startswith(self.commit_name(commit_id)))
        )
        return SemiJoinFilter(seen_batches)(
            previous_events.withColumnRenamed("_run_id", "batch_id")
        )
