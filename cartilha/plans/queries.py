"""End-to-end pipelines exposed as queries over a folder of input tables, each writing to a scratch lake.

A pipeline raises on a critical quality failure. Its query returns the stored results either way.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartilha.bronze.drops import Drops
from cartilha.bronze.store import Bronze, event_table
from cartilha.functions.instants import utc_date
from cartilha.gold.build import write_product
from cartilha.gold.products import MONITOR, PRODUCTS
from cartilha.operators.frames import create_local_df, union_with_label
from cartilha.plans.daily_run import DailyCycle
from cartilha.plans.full_run import recover_from_gate_failure, run_pipeline
from cartilha.plans.housekeeping import apply_retention
from cartilha.quality.gate import QualityFailure, daily_results_table, get_released_gold
from cartilha.quality.quarantine import quarantine_layer
from cartilha.schema import CSV_LINES, EVENTS, INBOX, SNAPSHOTS, STUDENTS
from cartilha.session import map_concurrently, run_concurrently
from cartilha.silver.build import rebuild_silver
from cartilha.sources.lake import Lake, new_run_id
from cartilha.sources.storage import materialize
from cartilha.streaming.consumer import Consumer, dead_letter_table, read_dead_letters
from cartilha.streaming.following import follow_live_table


def _flatten_counts(counts: dict[str, dict[str, int]]) -> list[tuple[str, str, int]]:
    return [
        (stage, name, count)
        for stage, stage_counts in counts.items()
        for name, count in stage_counts.items()
    ]


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new file drops and events, rebuild and validate all layers, and return the manifest's row counts."""
    lake = Lake.scratch(spark, data_dir)
    with suppress(QualityFailure):
        run_pipeline(
            lake,
            new_run_id(),
            Drops.from_lines(lake.history.read(CSV_LINES)),
            lake.history.stream(INBOX),
        )
    manifest = lake.latest_evidence("run")
    counts_df = create_local_df(
        spark,
        _flatten_counts(manifest["row_counts"]),
        "layer string, table_name string, row_count long",
    )
    return counts_df.withColumns(
        {name: lit(manifest[name]) for name in ("status", "score_pct")}
    )


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return each table's row count and each check's observed value."""
    lake = Lake.scratch(spark, data_dir)
    cycle = DailyCycle(lake, lake.history)
    with suppress(QualityFailure):
        cycle.run()
    row_counts = {
        stage: counts
        for stage, counts in cycle.finished().items()
        if stage != "quality"
    }
    checks_df = (
        daily_results_table(lake)
        .read()
        .select(lit("quality"), "check_name", "observed")
    )
    return create_local_df(
        spark, _flatten_counts(row_counts), "stage string, name string, value long"
    ).union(checks_df)


def quarantine_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Silver rows, release Gold from the rest, and count quarantined, retained and released rows."""
    lake = Lake.scratch(spark, data_dir)
    with suppress(QualityFailure):
        recover_from_gate_failure(lake, new_run_id())
    manifest = lake.latest_evidence("run")
    release = get_released_gold(lake)
    null_check_name = lit(None).cast("string").alias("check_name")
    layers = {
        "quarantine": {
            name: quarantine_layer(lake).read(name).select("check_name")
            for name in SNAPSHOTS
        },
        "silver": {
            name: lake.silver.read(name).select(null_check_name) for name in SNAPSHOTS
        },
        "gold": {
            name: release.read(name).select(null_check_name)
            for name in PRODUCTS
            if release
        },
    }
    df = union_with_label(
        {layer: union_with_label(tables) for layer, tables in layers.items() if tables},
        "layer",
    )
    zero_counts = [("silver", name, None, 0) for name in SNAPSHOTS] + [
        ("gold", name, None, 0) for name in PRODUCTS
    ]
    zero_counts_df = create_local_df(
        spark,
        zero_counts,
        "layer string, table_name string, check_name string, rows int",
    )
    counts_df = (
        zero_counts_df.union(df.withColumn("rows", lit(1)))
        .groupBy(*df.columns)
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts_df.withColumns(
        {name: lit(manifest[name]) for name in ("status", "score_pct")}
    )


def _event_table_stats(lake: Lake) -> DataFrame:
    """Materialize the current row count and oldest event timestamp for each event-derived table and year."""
    live_tables = map_concurrently(
        lake.spark, lambda name: follow_live_table(lake, name), ("events", "monitor")
    )
    tables = {
        EVENTS: Bronze(lake).read(EVENTS),
        "stream_dead_letters": read_dead_letters(lake).selectExpr(
            "int(NULL) AS ano", "timestamp(NULL) AS event_ts"
        ),
        "stream_dedup_events": live_tables["events"],
        "stream_live_monitor": live_tables["monitor"],
        "silver_alunos": lake.silver.read(STUDENTS.name),
        f"gold_{MONITOR}": lake.gold.read(MONITOR),
    }
    event_times_by_table = {
        name: df.withColumnRenamed("ultimo_evento", "event_ts").select(
            "ano", "event_ts"
        )
        for name, df in tables.items()
    }
    grouped = union_with_label(event_times_by_table).groupBy("table_name", "ano")
    return materialize(
        grouped.agg(F.count("*").alias("rows"), F.min("event_ts").alias("oldest"))
    )


def lake_event_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event-derived tables, apply retention as of the latest ingestion, and count rows before and after."""
    scratch_lake = Lake.scratch(spark, data_dir)
    inbox_lake = Lake.scratch(spark, data_dir)
    lake = replace(
        scratch_lake, history=replace(scratch_lake.history, without=(EVENTS,))
    )
    events_df = scratch_lake.history.read(EVENTS)

    def write_event_tables() -> None:
        event_table(lake).partition("history").replace(
            events_df.withColumn("message_id", lit(None).cast("long"))
        )
        rebuild_silver(lake, Bronze(lake), PRODUCTS[MONITOR].inputs)
        write_product(lake, lake.silver, MONITOR)

    def write_dead_letters() -> None:
        Consumer(inbox_lake).consume(inbox_lake.history.stream(INBOX))
        dead_letter_table(lake).append(read_dead_letters(inbox_lake))

    run_concurrently(spark, write_event_tables, write_dead_letters)
    before_df = _event_table_stats(lake)
    as_of_date = (
        events_df.agg(F.max(utc_date("_ingested_at"))).first()[0] or date.today()
    )
    lake.own_folder.remove_inside(apply_retention(lake, as_of_date))
    is_after = col("moment") == "after"
    return (
        union_with_label(
            {"before": before_df, "after": _event_table_stats(lake)}, "moment"
        )
        .groupBy("table_name", "ano")
        .agg(
            F.sum(when(is_after, 0).otherwise(col("rows"))).alias("rows_before"),
            F.sum(when(is_after, col("rows")).otherwise(0)).alias("rows_after"),
            F.min(when(is_after, col("oldest"))).alias("oldest_event"),
        )
    )
