"""Parse JSON messages into student events and report validation errors."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
    when,
)

from cartilha.functions.cleaning import integer, number
from cartilha.functions.instants import iso_date, rfc3339_instant
from cartilha.functions.records import parse_json_object
from cartilha.operators.frames import with_columns_once, ensure_parallelism
from cartilha.operators.joins import join_lookup
from cartilha.operators.versions import first_by
from cartilha.schema import EVENT_FIELDS, STUDENTS

# Validation errors, in the order they are checked.
BLANK = "blank"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
UNKNOWN_FIELD = "unknown_field"
NULL_REQUIRED = "null_required"
BAD_TYPE = "bad_type"
DUPLICATE = "duplicate_event_id"

# Event fields that must not be null.
REQUIRED_FIELDS = (
    "ano",
    "id_municipio",
    "id_aluno",
    "event_id",
    "event_ts",
    "event_date",
)

# An event may appear once per delivery batch. Silver deduplicates across batches.
DELIVERY_KEY = ("batch_id", "event_id")

EVENT_SOURCE = "broker"

_FIELD_PARSERS = {
    "ano": integer,
    "event_ts": rfc3339_instant,
    "event_date": iso_date,
    **dict.fromkeys(STUDENTS.numbers, number),
}


def _json_type(field: str) -> Column:
    return col(f"_kind_{field}")


def _has_type_error(field: str) -> Column:
    """Check whether a non-null value has the wrong JSON type or cannot be parsed."""
    if field in STUDENTS.numbers:
        type_mismatch = _json_type(field) == "STRING"
    else:
        type_mismatch = _json_type(field) != ("BIGINT" if field == "ano" else "STRING")
    return (_json_type(field) != "VOID") & (type_mismatch | col(field).isNull())


@cache
def _extract_fields() -> dict[str, Column]:
    """Return columns with the string value and JSON type of each event field in the parsed ``_members``."""
    columns = {}
    for field in EVENT_FIELDS:
        value = col("_members")[field]
        columns[field] = try_variant_get(value, "$", "string")
        columns[f"_kind_{field}"] = coalesce(schema_of_variant(value), lit("VOID"))
    return columns


@cache
def _parse_fields() -> dict[str, Column]:
    sent_event_id = when(
        _json_type("event_id") != "VOID", to_json(col("_members")["event_id"])
    )
    return {field: parse(col(field)) for field, parse in _FIELD_PARSERS.items()} | {
        "sent_event_id": sent_event_id
    }


@cache
def _first_validation_error(widened: bool) -> Column:
    json_fields = col("_members")
    error = when(
        json_fields.isNull(),
        when(col("payload").rlike(r"\A\s*+\z"), BLANK).otherwise(MALFORMED),
    )
    if not widened:
        known_field_count = size(
            array_intersect(map_keys(json_fields), lit(list(EVENT_FIELDS)))
        )
        error = error.when(known_field_count < len(EVENT_FIELDS), MISSING_FIELD)
        error = error.when(size(json_fields) > len(EVENT_FIELDS), UNKNOWN_FIELD)
    error = error.when(
        reduce(or_, (_json_type(field) == "VOID" for field in REQUIRED_FIELDS)),
        NULL_REQUIRED,
    )
    return error.when(reduce(or_, map(_has_type_error, EVENT_FIELDS)), BAD_TYPE)


def judge(messages: DataFrame, widened: bool = False) -> DataFrame:
    """Parse each ``payload`` into event fields and add its first validation error as ``fault`` (null if valid).

    Invalid messages are still parsed on a best-effort basis. ``sent_event_id`` is the event ID as
    JSON, regardless of its type. The ``widened`` schema ignores unknown keys and treats missing
    fields as null. Also supports streaming DataFrames.
    """
    parsed = with_columns_once(messages, _members=parse_json_object(col("payload")))
    validated = with_columns_once(
        parsed.withColumns(_extract_fields()).withColumns(_parse_fields()),
        fault=_first_validation_error(widened),
    )
    return validated.select(*messages.columns, *EVENT_FIELDS, "sent_event_id", "fault")


def is_valid() -> Column:
    return col("fault").isNull()


def is_rejected() -> Column:
    """Check whether a message has a reportable error. Blank lines are skipped rather than rejected."""
    return col("fault") != BLANK


def mark_duplicates(
    validated: DataFrame, ingested: DataFrame | None = None
) -> DataFrame:
    """Flag valid messages that duplicate an event within their delivery batch.

    The lowest ``message_id`` stays valid, unless its batch and event are already in ``ingested``.
    Only duplicate keys are joined back, which normally avoids shuffling the messages.
    """
    occurrences = validated.filter(is_valid()).select(*DELIVERY_KEY, "message_id")
    if ingested is not None:
        occurrences = occurrences.unionByName(
            ingested.select(*DELIVERY_KEY), allowMissingColumns=True
        )
    all_new = count("message_id") == count("*")
    duplicate_keys = (
        occurrences.groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("_claims"),
            when(all_new, F.min("message_id")).alias("_kept"),
        )
        .filter(col("_claims") > 1)
    )
    is_duplicate = col("_claims").isNotNull() & ~col("message_id").eqNullSafe(
        col("_kept")
    )
    joined = join_lookup(validated, duplicate_keys, DELIVERY_KEY)
    return joined.withColumn(
        "fault", coalesce("fault", when(is_duplicate, DUPLICATE))
    ).select(*validated.columns)


def to_bronze_events(validated: DataFrame) -> DataFrame:
    """Convert validated messages to the Bronze event table schema."""
    return validated.select(
        "message_id",
        *EVENT_FIELDS,
        col("received_at").alias("_ingested_at"),
        col("batch_id").alias("_run_id"),
        lit(EVENT_SOURCE).alias("_source"),
    )


def get_accepted_events(messages: DataFrame) -> DataFrame:
    """Return the valid, deduplicated events that the consumer would ingest from a table of messages."""
    return to_bronze_events(
        first_by(
            judge(ensure_parallelism(messages, "message_id")).filter(is_valid()),
            DELIVERY_KEY,
            ["message_id"],
        )
    )
