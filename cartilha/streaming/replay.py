"""Dead-letter replay after a backward-compatible change to the event schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartilha.bronze.daily import is_scheduled, open_lake_bronze
from cartilha.bronze.store import Bronze, event_table
from cartilha.operators.joins import join_lookup, semi_join
from cartilha.operators.versions import first_by
from cartilha.schema import EVENTS, MESSAGE_FIELDS, STUDENTS, raw_schema
from cartilha.silver.build import rebuild_silver
from cartilha.sources.lake import Lake, new_run_id
from cartilha.sources.storage import materialize
from cartilha.streaming.consumer import read_dead_letters
from cartilha.streaming.messages import to_bronze_events, is_valid, judge

RECOVERED = "recovered"
ALREADY_LANDED = "already_landed"
STILL_INVALID = "still_invalid"

_MESSAGE_KEY = ["message_id", "batch_id", "commit"]


def revalidate_dead_letters(
    dead_letters: DataFrame, ingested_events: DataFrame
) -> DataFrame:
    """Validate dead letters against the widened schema and add an ``outcome`` column.

    Only the first valid message per event id is recovered, and only if the id is not already in
    ``ingested_events``. That table is only scanned for the candidate ids, not shuffled.
    """
    validated_df = materialize(
        judge(
            dead_letters.select(*MESSAGE_FIELDS, "reason", "commit"), widened=True
        ).drop("payload")
    )
    valid_df = validated_df.filter(is_valid())
    existing_ids = semi_join(
        ingested_events.select("event_id"), valid_df.select("event_id")
    ).distinct()
    recovered_df = first_by(valid_df, ["event_id"], _MESSAGE_KEY).join(
        existing_ids, "event_id", "left_anti"
    )
    outcome = (
        when(~is_valid(), STILL_INVALID)
        .when(col("_recovered"), RECOVERED)
        .otherwise(ALREADY_LANDED)
    )
    recovered_flags = recovered_df.select(*_MESSAGE_KEY, lit(True).alias("_recovered"))
    return (
        join_lookup(validated_df, recovered_flags, _MESSAGE_KEY)
        .withColumn("outcome", outcome)
        .drop("_recovered")
    )


def replay_dead_letters(lake: Lake) -> DataFrame:
    """Ingest the dead letters that are now valid, rebuild the Silver students, and return every outcome.

    Replay is idempotent because events keep their ids. Recovered ids are also stored separately so
    that they outlive the events' retention period. The dead-letter table is not modified.
    """
    recovered_ids = lake.table(
        "quarantine/recovered_ids", schema=raw_schema(["event_id"])
    )
    outcomes = revalidate_dead_letters(
        read_dead_letters(lake),
        Bronze(lake).read(EVENTS).select("event_id").union(recovered_ids.read()),
    )
    recovered_df = outcomes.filter(col("outcome") == RECOVERED)
    if not recovered_df.isEmpty():
        event_table(lake).partition(f"replay-{new_run_id()}").replace(
            to_bronze_events(recovered_df)
        )
        recovered_ids.append(recovered_df)
    rebuild_silver(lake, open_lake_bronze(lake), (STUDENTS.name,), is_scheduled(lake))
    event_id = when(is_valid(), col("event_id")).alias("event_id")
    return outcomes.select("message_id", "reason", "outcome", event_id)
