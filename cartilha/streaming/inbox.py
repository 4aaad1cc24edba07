"""Read messages from, and publish student rows to, an inbox of JSON Lines files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from cartilha.functions.cleaning import integer, number
from cartilha.schema import EVENT_FIELDS, MESSAGE_FIELDS, STUDENTS
from cartilha.sources import storage
from cartilha.sources.dataset import file_stream
from cartilha.sources.lines import block_start, with_line_numbers


def read_json_lines(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files under ``inbox_dir`` as a stream with one message per line.

    Each file is one delivery batch, identified by its relative path. The directory is created if it
    does not exist yet.
    """
    storage.make_folder(spark, inbox_dir)
    depth = len(
        [part for part in storage.qualify_path(spark, inbox_dir).split("/") if part]
    )
    lines = (
        file_stream(spark, files_per_batch)
        .option("recursiveFileLookup", True)
        .text(inbox_dir)
    )
    return lines.select(
        regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "").alias(
            "batch_id"
        ),
        block_start(),
        col("_metadata.file_modification_time").alias("published_at"),
        current_timestamp().alias("received_at"),
        col("value").alias("payload"),
    )


def with_message_ids(batch: DataFrame) -> DataFrame:
    """Return the micro-batch with a ``message_id`` that increases with position in the delivery batch.

    Log sources supply their own IDs. For file sources, the high 32 bits are a hash of the file name
    and the low 32 bits are the line number.
    """
    if "message_id" not in batch.columns:
        file_hash = shiftleft(shiftrightunsigned(xxhash64("batch_id"), 33), 32)
        batch = with_line_numbers(batch, "batch_id").withColumn(
            "message_id", file_hash + col("line_no")
        )
    return batch.select(*MESSAGE_FIELDS)


def publish_students(
    students: DataFrame, inbox_dir: str, event_time: datetime | None = None
) -> int:
    """Publish raw student rows to an inbox as new events and return the number published.

    Use this to send a snapshot through the event pipeline, for a backfill or to test a consumer.
    """
    event_time = (event_time or datetime.now(UTC)).astimezone(UTC)
    envelope = {
        "event_id": expr("uuid()"),
        "event_ts": lit(event_time.isoformat()),
        "event_date": lit(event_time.date().isoformat()),
    }
    numeric_cols = {field: number(col(field)) for field in STUDENTS.numbers}
    events = students.withColumns(
        {"ano": integer(col("ano").cast("string")), **numeric_cols, **envelope}
    )
    observation = Observation()
    lines = events.select(to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}))
    lines.observe(observation, count("*").alias("rows")).write.mode("append").text(
        inbox_dir
    )
    return observation.get["rows"]
