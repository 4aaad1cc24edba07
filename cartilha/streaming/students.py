"""Live student tables, maintained from the stream of ingested events.

A student's current event is a max aggregate, so results do not depend on stream order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cartilha.functions.cleaning import cleaned
from cartilha.functions.indicators import STATUS_PENDING, STATUS_NO_TARGET, target_for
from cartilha.gold.products import enrich_monitor_metrics, with_gap_and_status
from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import null_safe_join
from cartilha.schema import NETWORK_YEAR_KEY, STUDENTS
from cartilha.silver.build import with_processed_at
from cartilha.silver.tables import STUDENT_COLUMNS, STUDENT_RANK, event_versions
from cartilha.sources.lake import Lake
from cartilha.sources.layer import ServedTable
from cartilha.sources.storage import materialize
from cartilha.streaming.changelog import ChangeLog
from cartilha.streaming.live import follow
from cartilha.streaming.monitor import LiveMonitor
from cartilha.streaming.runner import run_stream


def get_current_events(events: DataFrame) -> DataFrame:
    """Return each student's highest-ranking event, cleaned, with the number of ``deliveries`` for that student."""
    return (
        event_versions(events)
        .groupBy("id_aluno", "ano")
        .agg(F.max(struct(*STUDENT_RANK)).alias("best"), count("*").alias("deliveries"))
        .select(*STUDENTS.key, "best.*", "deliveries")
    )


def follow_students(lake: Lake, events: DataFrame, silver: ServedTable) -> DataFrame:
    """Upsert events into the Silver students table, and return its rows with their ``deliveries`` counts.

    Each micro-batch appends its students' highest-ranking events as a patch, without reading the table.
    An event takes effect only if it outranks the stored row, so the upsert is idempotent.
    """
    deliveries = ChangeLog(
        lake.spark, lake.path("checkpoints/students/deliveries"), STUDENTS.key
    )
    current_events = get_current_events(events)

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        candidates = materialize(batch_df)
        silver.patch(with_processed_at(candidates))
        deliveries.commit(
            micro_batch_id, candidates.select(*STUDENTS.key, "deliveries")
        )

    run_stream(lake, "students", current_events, upsert_batch)
    delivery_counts = (
        deliveries.read()
        if deliveries.exists()
        else create_local_df(lake.spark, [], current_events.schema)
    )
    students = silver.read().select(*STUDENT_COLUMNS)
    delivery_counts = delivery_counts.select(*STUDENTS.key, "deliveries")
    return null_safe_join(students, delivery_counts, STUDENTS.key, "left").fillna(
        0, ["deliveries"]
    )


def _maintain_network_metrics(
    lake: Lake,
    name: str,
    events: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain metrics over each municipal network's current students. A correction may move a student between networks."""
    required_columns = (
        "id_aluno",
        "presenca",
        "alfabetizado",
        "proficiencia",
        "event_ts",
    )
    students = get_current_events(events).select(
        *NETWORK_YEAR_KEY, *required_columns, (col("deliveries") > 1).alias("resent")
    )
    return LiveMonitor(lake, name, transform).follow(students)


def follow_monitor(lake: Lake, events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Maintain the municipal monitor from events alone, counting only the current version of each student."""
    return _maintain_network_metrics(
        lake,
        "monitor",
        events,
        lambda metrics: enrich_monitor_metrics(metrics, dimension),
    )


def compare_sample_to_targets(metrics: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare the monitor's sample literacy rate to the municipality's target for the year."""
    rate_col = "taxa_alfabetizacao_amostra"
    annual_targets = targets.select(
        *NETWORK_YEAR_KEY, target_for(col("ano")).alias("meta_ano")
    )
    rates = metrics.select(*NETWORK_YEAR_KEY, "alunos_presentes", rate_col)
    return with_gap_and_status(
        rates.join(annual_targets, list(NETWORK_YEAR_KEY), "left"),
        rate_col,
        "meta_ano",
        STATUS_NO_TARGET,
        STATUS_PENDING,
    )


def follow_target_status(
    lake: Lake, events: DataFrame, targets: DataFrame
) -> DataFrame:
    """Maintain the result of ``compare_sample_to_targets`` as events arrive."""
    return _maintain_network_metrics(
        lake,
        "target-status",
        events,
        lambda metrics: compare_sample_to_targets(metrics, targets),
    )


def follow_stale_overwrites(lake: Lake, events: DataFrame) -> DataFrame:
    """Return the students whose latest event was overwritten by an older, late-arriving event."""
    students = (
        events.withColumn("id_aluno", cleaned("id_aluno"))
        .filter(col("id_aluno") != "")
        .groupBy("id_aluno", "ano")
        .agg(
            F.max(struct("_ingested_at", "_run_id", "event_ts", "event_id")).alias(
                "winner"
            ),
            F.max("event_ts").alias("newest_event_ts"),
        )
        .select(
            *STUDENTS.key,
            "winner.event_id",
            "winner.event_ts",
            "winner._ingested_at",
            "newest_event_ts",
        )
    )
    return follow(lake, "stale-overwrites", students, STUDENTS.key).filter(
        col("event_ts") < col("newest_event_ts")
    )
