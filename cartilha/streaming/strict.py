"""An all-or-nothing consumer, for producers whose delivery batches must not be partially ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, greatest

from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import SemiJoinFilter, join_lookup
from cartilha.schema import INBOX, INPUT_SCHEMAS
from cartilha.sources.lake import Lake
from cartilha.sources.table import Table
from cartilha.streaming.consumer import (
    DEFAULT_NAME,
    Consumer,
    write_messages,
    message_table,
)
from cartilha.streaming.live import LiveSummary
from cartilha.streaming.messages import BLANK, MALFORMED, MISSING_FIELD, is_valid, judge

BATCH_REFUSED = "batch_refused"


class BatchRefused(RuntimeError):
    """The consumer stopped at a rejected delivery batch without advancing its checkpoint."""


def altered_message_table(lake: Lake) -> Table:
    """Return the table of messages ingested with their batch despite a field or type that does not fit the Bronze schema."""
    return message_table(lake, "altered_messages")


def batch_verdicts(judged: DataFrame) -> DataFrame:
    """Accept a delivery batch only if every message is a complete JSON object with a distinct event id.

    Types and unknown keys are not checked, and a null or missing id counts as a duplicate.
    """
    fault = col("fault")
    counts = judged.groupBy("batch_id").agg(
        count_if(~fault.eqNullSafe(BLANK)).alias("messages"),
        count_if(fault == MALFORMED).alias("malformed"),
        count_if(fault == MISSING_FIELD).alias("incomplete"),
        count_distinct("sent_event_id").alias("ids"),
    )
    counts = counts.withColumn(
        "surplus_ids", col("messages") - col("malformed") - col("ids")
    ).drop("ids")
    return counts.withColumn(
        "accepted", greatest("malformed", "incomplete", "surplus_ids") == 0
    )


class StrictConsumer(Consumer):
    """Ingests a delivery batch in full or not at all.

    A rejected batch goes to the dead-letter table or, with ``stop_on_refusal``, fails the run before any
    new events are written. Validation covers all of a batch's published messages, regardless of micro-batch
    boundaries. Types are not checked, so a value may be written as null; its message is then recorded as altered.
    """

    def __init__(
        self, lake: Lake, name: str = DEFAULT_NAME, stop_on_refusal: bool = False
    ) -> None:
        super().__init__(lake, name)
        self._stop_on_refusal = stop_on_refusal
        message_key = ("batch_id", "message_id")
        batch_key = ("batch_id",)
        self._verdicts = LiveSummary(
            lake, f"{name}-verdicts", message_key, batch_key, batch_verdicts
        )

    def verdicts(self) -> DataFrame:
        """Return the validation result of every delivery batch seen so far."""
        if self._verdicts.table.exists():
            return self._verdicts.table.read()
        return batch_verdicts(
            judge(create_local_df(self.lake.spark, [], INPUT_SCHEMAS[INBOX]))
        )

    def handle(self, judged: DataFrame, micro_batch_id: int) -> int:
        self._verdicts.apply(
            judged.select("batch_id", "message_id", "sent_event_id", "fault"),
            micro_batch_id,
        )
        batch_filter = SemiJoinFilter(judged.select("batch_id"))
        batch_results = self._verdicts.table.read(micro_batch_id, batch_filter).select(
            "batch_id", "accepted"
        )
        if self._stop_on_refusal:
            first_rejected_id = (
                batch_results.filter(~col("accepted")).agg(F.min("batch_id")).first()[0]
            )
            if first_rejected_id is not None:
                raise BatchRefused(
                    f"Delivery batch {first_rejected_id} has a broken message or a repeated event id"
                )
        messages = join_lookup(
            judged.filter(~col("fault").eqNullSafe(BLANK)), batch_results, ["batch_id"]
        )
        rejected_df = messages.filter(~col("accepted")).fillna(BATCH_REFUSED, ["fault"])
        accepted_df = messages.filter("accepted")
        commit = self.commit_name(micro_batch_id)

        def write_altered_messages() -> None:
            write_messages(
                altered_message_table(self.lake),
                accepted_df.filter(~is_valid()),
                commit,
            )

        return self.store(accepted_df, rejected_df, commit, write_altered_messages)
