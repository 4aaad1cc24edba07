"""A consumer that retries failed writes and dead-letters a message once its attempts are exhausted."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, try_element_at, when

from cartilha.operators.frames import persisted
from cartilha.operators.versions import latest_by
from cartilha.schema import MESSAGE_FIELDS, raw_schema
from cartilha.sources.lake import Lake
from cartilha.streaming.consumer import DEFAULT_NAME, Consumer
from cartilha.streaming.messages import BLANK, is_valid, judge

WRITE_FAILED = "write_failed"
DELIVERED = "delivered"
WAITING = "waiting"
DEAD_LETTERED = "dead_lettered"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff between a message's write attempts, in seconds."""

    max_attempts: int = 5
    shortest_wait: int = 10
    longest_wait: int = 600

    def wait_after(self, attempt: int) -> int:
        return min(self.longest_wait, self.shortest_wait * 2 ** (attempt - 1))


class RetryingConsumer(Consumer):
    """Attempts to write each message on arrival. Failures are queued in a table so they do not block the stream.

    A write fails when the event table rejects the message or on a storage error, which fails every
    message in that attempt. A retry can succeed once storage recovers or the schema has been ``widened``.
    Duplicate event ids are not a failure here: they are ingested, and deduplicated in Silver.
    """

    def __init__(
        self,
        lake: Lake,
        name: str = DEFAULT_NAME,
        policy: RetryPolicy | None = None,
        widened: bool = False,
        clock: Callable[[], float] = time.time,
    ) -> None:
        super().__init__(lake, name, widened)
        self._policy = policy or RetryPolicy()
        self._clock = clock
        self._schedule_location = f"checkpoints/{name}/retries.json"
        schema = raw_schema((*MESSAGE_FIELDS, "fault", "outcome", "commit")).add(
            "attempt", "integer"
        )
        self._attempts = lake.table(
            f"checkpoints/{name}/attempts",
            schema=schema,
            split_by=("commit", "attempt"),
        )

    def catch_up(self) -> int:
        return self.retry_due()

    def handle(self, validated_df: DataFrame, micro_batch_id: int) -> int:
        messages = validated_df.filter(~col("fault").eqNullSafe(BLANK))
        return (
            self._attempt(messages, self.commit_name(micro_batch_id), 1, self._clock())
            + self.retry_due()
        )

    def next_due(self) -> float | None:
        """Return the next retry time in epoch seconds, or None if no retry is pending."""
        return min((entry["due"] for entry in self._schedule().values()), default=None)

    def retry_due(self, now: float | None = None) -> int:
        """Retry the messages whose backoff has elapsed by ``now``, and return the number of events written."""
        now = self._clock() if now is None else now
        written_count = 0
        for commit, entry in self._schedule().items():
            if entry["due"] <= now:
                previous_attempt_df = (
                    self._attempts.partition(commit).partition(entry["attempts"]).read()
                )
                pending_df = previous_attempt_df.filter(
                    col("outcome") == WAITING
                ).select(*MESSAGE_FIELDS)
                with persisted(judge(pending_df, self.widened)) as validated_df:
                    written_count += self._attempt(
                        validated_df, commit, entry["attempts"] + 1, now
                    )
        return written_count

    def outcomes(self) -> DataFrame:
        """Return each message's current outcome, attempt count, total backoff and last failure reason."""
        delays = [
            self._policy.wait_after(attempt)
            for attempt in range(1, self._policy.max_attempts)
        ]
        cumulative_backoff = lit(
            [
                sum(delays[:retry_count])
                for retry_count in range(self._policy.max_attempts)
            ]
        )
        return latest_by(
            self._attempts.read(), ("message_id", "batch_id"), ("attempt",)
        ).select(
            "message_id",
            "batch_id",
            "outcome",
            col("attempt").alias("attempts"),
            try_element_at(cumulative_backoff, "attempt").alias("backoff_seconds"),
            col("fault").alias("reason"),
        )

    def _schedule(self) -> dict[str, dict]:
        """Return the attempt count and next retry time for each micro-batch with pending messages."""
        return self.lake.read_json(self._schedule_location) or {}

    def _attempt(
        self, validated_df: DataFrame, commit: str, attempt: int, now: float
    ) -> int:
        """Attempt to write one micro-batch's messages. The schedule is updated last, so the attempt is safe to rerun."""
        partition_name = commit if attempt == 1 else f"{commit}-{attempt}"
        written_count = 0
        any_valid, any_failed = validated_df.agg(
            bool_or(is_valid()), bool_or(~is_valid())
        ).first()
        try:
            if any_valid:
                written_count = self.land(
                    validated_df.filter(is_valid()), partition_name
                )
        except (OSError, Py4JJavaError, PySparkException):
            _log.warning(
                "Attempt %d to write %s failed", attempt, commit, exc_info=True
            )
            validated_df, any_failed = (
                validated_df.fillna(WRITE_FAILED, ["fault"]),
                True,
            )
        is_final_attempt = attempt >= self._policy.max_attempts
        if is_final_attempt:
            self.set_aside(validated_df.filter(~is_valid()), partition_name)
        outcome = when(is_valid(), DELIVERED).otherwise(
            DEAD_LETTERED if is_final_attempt else WAITING
        )
        attempt_df = validated_df.withColumns(
            {"outcome": outcome, "payload": when(outcome == WAITING, col("payload"))}
        )
        self._attempts.partition(commit).partition(attempt).replace(attempt_df)

        schedule = {
            other_commit: entry
            for other_commit, entry in self._schedule().items()
            if other_commit != commit
        }
        if any_failed and not is_final_attempt:
            schedule[commit] = {
                "attempts": attempt,
                "due": now + self._policy.wait_after(attempt),
            }
        self.lake.write_json(self._schedule_location, schedule)
        return written_count
