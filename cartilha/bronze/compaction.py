"""Compaction of the small files that frequent consumer commits write to the event table."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from cartilha.bronze.store import COMPACTED_PREFIX, EventTable, own_folder
from cartilha.schema import STUDENTS

# A partition needs no compaction if its files average this many rows. Compacted files hold several times as many.
ROWS_PER_FILE = 100_000

_PARTITION_COLUMNS = ("event_date", "ano")


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _get_partition_sizes(
    table: EventTable, folders: list[str]
) -> dict[str, tuple[int, int]]:
    """Return the file count and row count of each leaf directory without reading any data columns."""
    if not folders:
        return {}
    file_stats = (
        table.read_folders(folders)
        .groupBy("_metadata.file_path")
        .agg(count("*").alias("rows"))
    )
    by_folder = file_stats.select(
        struct("file_path").alias("_metadata"), "rows"
    ).groupBy(own_folder())
    return {
        folder: (n_files, n_rows)
        for folder, n_files, n_rows in by_folder.agg(
            count("*"), F.sum("rows")
        ).collect()
    }


def _cluster_events(
    events: DataFrame, large_partitions: list[str], num_tasks: int
) -> DataFrame:
    """Range-partition events, keeping each small table partition in a single task.

    Large partitions are split by location and network, and skewed locations are further split by hash.
    """
    is_large = (
        substring_index(own_folder(), "/", -2).isin(large_partitions)
        if large_partitions
        else lit(False)
    )
    cluster_key = when(
        is_large,
        struct(*STUDENTS.clustering, xxhash64(*events.columns, spark_partition_id())),
    )
    return events.withColumn("within", cluster_key).repartitionByRange(
        num_tasks, *_PARTITION_COLUMNS, "within"
    )


def compact_events(table: EventTable, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Compact partitions that have too many files for their row count, and return the number compacted.

    Only commits since the last compaction and the partitions they affect are scanned. Readers switch
    to the compacted files atomically. No files are deleted, and a consumer can run concurrently.
    """
    manifest = table.layout()
    completed_commits = table.commits("/_SUCCESS")
    sizes = _get_partition_sizes(
        table, sorted(set(completed_commits) - set(manifest["absorbs"]))
    )
    affected_partitions = set(map(_get_partition_path, sizes))
    current_folders = table.unexpired(manifest["folders"])
    sizes |= _get_partition_sizes(
        table,
        [
            folder
            for folder in current_folders
            if _get_partition_path(folder) in affected_partitions
        ],
    )

    partition_folders: dict[str, list[str]] = defaultdict(list)
    for folder in table.unexpired(list(sizes)):
        partition_folders[_get_partition_path(folder)].append(folder)
    row_counts = {
        p: sum(sizes[folder][1] for folder in folders)
        for p, folders in partition_folders.items()
    }
    file_counts = {
        p: sum(sizes[folder][0] for folder in folders)
        for p, folders in partition_folders.items()
    }
    to_compact = [
        p
        for p in partition_folders
        if file_counts[p] > math.ceil(row_counts[p] / rows_per_file)
    ]
    replaced = [folder for p in to_compact for folder in partition_folders[p]]
    commit_id = f"{COMPACTED_PREFIX}{uuid.uuid4().hex}"
    if to_compact:
        large_partitions = [p for p in to_compact if row_counts[p] > 10 * rows_per_file]
        num_tasks = sum(row_counts[p] for p in to_compact) // (5 * rows_per_file) + 1
        if not large_partitions:
            num_tasks = max(num_tasks, table.spark.sparkContext.defaultParallelism)
        table.partition(commit_id, gathered=False).append(
            _cluster_events(table.read_folders(replaced), large_partitions, num_tasks)
        )
    retained = {*current_folders, *table.unexpired(list(sizes))} - set(replaced)
    table.publish(
        completed_commits,
        sorted([*retained, *(f"commit={commit_id}/{p}" for p in to_compact)]),
    )
    return len(to_compact)


def profile_event_partitions(table: EventTable) -> DataFrame:
    """Return the row count, distinct event, run and file counts, and latest ingestion time per visible partition."""
    events = table.read()
    file_path = col("_metadata.file_path") if events.inputFiles() else lit(None)
    return events.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("events"),
        count_distinct("_run_id").alias("runs"),
        F.max("_ingested_at").alias("last_ingested_at"),
        count_distinct(file_path).alias("files"),
    )
