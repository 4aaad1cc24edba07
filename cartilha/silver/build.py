"""Build and publish the Silver layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, row_number

from cartilha.operators.joins import join_lookup
from cartilha.schema import SNAPSHOTS, STUDENTS
from cartilha.session import map_concurrently, scans_sized_for
from cartilha.silver.history import students_as_of
from cartilha.silver.tables import (
    DIMENSION,
    SILVER_TABLES,
    STUDENT_RANK,
    SilverView,
    student_versions,
)
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake
from cartilha.sources.layer import ServedTable
from cartilha.sources.storage import materialize
from cartilha.sources.table import part_file_sort_keys

PROCESSED_AT = "_processed_at"


def silver_table(lake: Lake, name: str, clustered: bool = False) -> ServedTable:
    """Return a Silver table. Snapshots are partitioned by year and optionally clustered by geography and network."""
    if name == DIMENSION:
        partition_cols = ()
        cluster_cols = ("id_municipio",)
    else:
        partition_cols = ("ano",)
        cluster_cols = SNAPSHOTS[name].clustering
    merge_args = (STUDENTS.key, STUDENT_RANK) if name == STUDENTS.name else ()
    return ServedTable(
        lake.silver,
        name,
        partition_cols,
        cluster_cols if clustered else (),
        *merge_args,
    )


def with_processed_at(df: DataFrame) -> DataFrame:
    return df.withColumn(PROCESSED_AT, current_timestamp())


def rebuild_silver(
    lake: Lake,
    bronze: Tables,
    names: tuple[str, ...] = SILVER_TABLES,
    scheduled: bool = False,
) -> dict[str, int]:
    """Atomically rebuild Silver tables from the full Bronze history, and return the row count per table."""
    view = SilverView(bronze, scheduled)
    # Build the plans up front, so that a missing input fails the job before anything is written.
    plans = map_concurrently(
        lake.spark, lambda name: with_processed_at(view.read(name)), names
    )
    # Daily snapshots are clustered, and compress so well that a size-based split holds too many rows for one sort.
    clustered_row_count = (
        bronze.read(STUDENTS.name).count()
        if scheduled and STUDENTS.name in names
        else 0
    )
    with scans_sized_for(lake.spark, clustered_row_count):
        staged = map_concurrently(
            lake.spark,
            lambda name: silver_table(lake, name, scheduled).stage(plans[name]),
            names,
        )
    return lake.silver.publish(staged)


def roll_back_students(lake: Lake, bronze: Tables, cutoff: datetime) -> int:
    """Rebuild Silver students from data ingested before ``cutoff``, and return the row count. Bronze is unchanged."""
    return silver_table(lake, STUDENTS.name).replace(
        with_processed_at(students_as_of(student_versions(bronze), cutoff))
    )


def get_cluster_file_ranges(table: ServedTable) -> DataFrame:
    """Return the row count and the first and last file of each cluster within its partition.

    Files are numbered from 1 in row order. Narrower ranges let queries skip more files.
    """
    partition_cols = table.split_by
    cluster_key = (*table.split_by, *table.cluster_by)
    row_counts_df = materialize(
        table.read()
        .groupBy(*cluster_key, col("_metadata.file_name").alias("file"))
        .count()
    )
    file_no = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*part_file_sort_keys("file"))
    )
    files_df = (
        row_counts_df.select(*partition_cols, "file")
        .distinct()
        .withColumn("file_no", file_no)
    )
    return (
        join_lookup(
            row_counts_df, files_df, [*partition_cols, "file"], match_nulls=True
        )
        .groupBy(*cluster_key)
        .agg(
            F.sum("count").alias("row_count"),
            F.min("file_no").alias("first_file"),
            F.max("file_no").alias("last_file"),
        )
    )
