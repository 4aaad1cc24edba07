"""Silver jobs exposed as queries over a directory of input tables. All writes go to a scratch lake."""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cartilha.bronze.drops import Drops
from cartilha.functions.instants import utc_date
from cartilha.layers import open_bronze
from cartilha.operators.frames import create_local_df, union_with_label, union_all
from cartilha.operators.joins import join_lookup
from cartilha.schema import CSV_LINES, DIRECTORY, EVENTS, LINEAGE_COLUMNS, STUDENTS
from cartilha.silver import history
from cartilha.silver.build import (
    PROCESSED_AT,
    get_cluster_file_ranges,
    rebuild_silver,
    roll_back_students,
    silver_table,
    with_processed_at,
)
from cartilha.silver.tables import (
    DIMENSION,
    SILVER_TABLES,
    STUDENT_COLUMNS,
    SilverView,
    snapshot_versions,
    student_versions,
)
from cartilha.silver.upsert import merge_students
from cartilha.sources.lake import Lake

_INPUTS = {STUDENTS.name: (STUDENTS.name, EVENTS), DIMENSION: (DIRECTORY,)}


def _rebuild_and_read(
    spark: SparkSession, data_dir: str, name: str, scheduled: bool = False
) -> DataFrame:
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history, (name,), scheduled)
    return lake.silver.read(name).drop(PROCESSED_AT)


def silver_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published result for each state, grade and school network."""
    return _rebuild_and_read(spark, data_dir, "uf")


def silver_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published result for each municipality, grade and school network."""
    return _rebuild_and_read(spark, data_dir, "municipio")


def silver_meta_brasil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record of the national targets for each year."""
    return _rebuild_and_read(spark, data_dir, "meta_brasil")


def silver_meta_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record of the targets for each state and year."""
    return _rebuild_and_read(spark, data_dir, "meta_uf")


def silver_meta_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record of the targets for each municipality and year."""
    return _rebuild_and_read(spark, data_dir, "meta_municipio")


def silver_alunos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ingested, cleaned record per year and student across snapshots and events."""
    return _rebuild_and_read(spark, data_dir, STUDENTS.name)


def silver_alunos_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record per year and student, ordering events by event time."""
    return _rebuild_and_read(spark, data_dir, STUDENTS.name, scheduled=True).drop(
        *LINEAGE_COLUMNS
    )


def dim_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal directory, deduplicated by municipality code."""
    return _rebuild_and_read(spark, data_dir, DIMENSION)


def dim_municipio_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal dimension with each region derived from the state code."""
    return _rebuild_and_read(spark, data_dir, DIMENSION, scheduled=True)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver layer and return the input and output row counts of each table."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history)

    def build_row_flags(name: str) -> DataFrame:
        flagged_dfs = [
            (lake.history.read(source), False) for source in _INPUTS.get(name, (name,))
        ]
        flagged_dfs.append((lake.silver.read(name), True))
        return union_all(
            df.select(lit(is_stored).alias("stored")) for df, is_stored in flagged_dfs
        )

    flags_df = union_with_label({name: build_row_flags(name) for name in SILVER_TABLES})
    # A placeholder row with a null flag keeps empty tables in the result without affecting either count.
    placeholders_df = create_local_df(
        spark,
        [(name, None) for name in SILVER_TABLES],
        "table_name string, stored boolean",
    )
    return (
        flags_df.unionByName(placeholders_df)
        .groupBy("table_name")
        .agg(
            count_if(~col("stored")).alias("input_rows"),
            count_if("stored").alias("row_count"),
        )
    )


def silver_alunos_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the student file drops into Silver and return their students with the merge action taken."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history, (STUDENTS.name,))
    table = silver_table(lake, STUDENTS.name)
    incoming_df = (
        Drops.from_lines(lake.history.read(CSV_LINES)).accepted().rows(STUDENTS)
    )
    actions_df = merge_students(table, snapshot_versions(incoming_df)).select(
        *STUDENTS.key, "action"
    )
    return join_lookup(
        table.read().select(*STUDENT_COLUMNS),
        actions_df,
        STUDENTS.key,
        "inner",
        match_nulls=True,
    )


def silver_alunos_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the student table to the start of the latest snapshot day without modifying Bronze."""
    lake = Lake.scratch(spark, data_dir)
    latest_date = (
        lake.history.read(STUDENTS.name).agg(utc_date(F.max("_ingested_at"))).first()[0]
    )
    if latest_date is None:
        return student_versions(lake.history).limit(0)
    roll_back_students(lake, lake.history, datetime.combine(latest_date, time(), UTC))
    return lake.silver.read(STUDENTS.name).drop(PROCESSED_AT)


def silver_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student table clustered by municipality and network, and list the files for each cluster key."""
    lake = Lake.scratch(spark, data_dir)
    table = silver_table(lake, STUDENTS.name, clustered=True)
    table.replace(with_processed_at(SilverView(lake.history).read(STUDENTS.name)))
    return get_cluster_file_ranges(table)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students added, removed or changed between the two latest snapshots of each year."""
    return history.diff_latest_snapshots(
        open_bronze(spark, data_dir).read(STUDENTS.name)
    )


def student_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's record history with the validity period of each version."""
    return history.build_version_history(student_versions(open_bronze(spark, data_dir)))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot-only, event-only and mismatched students per municipality."""
    return history.reconcile_sources(student_versions(open_bronze(spark, data_dir)))
