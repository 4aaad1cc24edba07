"""Incrementally refresh the monitor table from new student record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cartilha.gold.build import gold_table, with_processed_at
from cartilha.gold.products import (
    MONITOR,
    MONITOR_COUNTS,
    MONITOR_METRICS,
    compute_monitor_metrics,
    enrich_monitor_metrics,
)
from cartilha.operators.joins import SemiJoinFilter, null_safe_join
from cartilha.schema import NETWORK_YEAR_KEY, STUDENTS
from cartilha.silver.build import silver_table
from cartilha.silver.tables import DIMENSION
from cartilha.silver.upsert import Merge
from cartilha.sources.lake import Lake
from cartilha.sources.storage import materialize


def _affected_groups(merge: Merge) -> DataFrame:
    """Return the new and previous group keys of inserted or updated students."""
    new_keys_df = merge.winners.select(*NETWORK_YEAR_KEY)
    old_keys_df = merge.decisions.filter(col("action") == "update").select(
        "ano", "stored.id_municipio", "stored.rede"
    )
    return new_keys_df.unionByName(old_keys_df)


def compute_monitor_changes(
    monitor: DataFrame, students: DataFrame, merge: Merge
) -> DataFrame:
    """Return the monitor rows to insert, update or delete once ``merge`` is applied to ``students``.

    Affected groups are fully re-aggregated, because a maximum event time cannot be retracted incrementally.
    """
    group_filter = SemiJoinFilter(_affected_groups(merge))
    metrics_df = compute_monitor_metrics(merge.applied_to(group_filter(students)))
    existing_df = monitor.select(*NETWORK_YEAR_KEY, lit(True).alias("existed"))
    action = (
        when(col("alunos_recebidos").isNull(), "delete")
        .when(col("existed"), "update")
        .otherwise("insert")
    )
    return (
        null_safe_join(
            null_safe_join(group_filter.values, metrics_df, NETWORK_YEAR_KEY, "left"),
            existing_df,
            NETWORK_YEAR_KEY,
            "left",
        )
        .select(*NETWORK_YEAR_KEY, action.alias("action"), *MONITOR_METRICS)
        .fillna(0, list(MONITOR_COUNTS))
    )


def refresh_monitor(lake: Lake, versions: DataFrame) -> DataFrame:
    """Merge cleaned student versions into the monitor and student tables, and return the monitor changes.

    The student table is upserted last, and the versions count as new until then. This makes the refresh
    idempotent: a rerun completes an interrupted refresh and is a no-op after a successful one.
    """
    students_table = silver_table(lake, STUDENTS.name)
    monitor_table = gold_table(lake, MONITOR)
    merge = Merge(students_table, versions)
    changes_df = materialize(
        compute_monitor_changes(monitor_table.read(), students_table.read(), merge)
    )
    if not changes_df.isEmpty():
        is_delete = col("action") == "delete"
        upserts_df = enrich_monitor_metrics(
            changes_df.filter(~is_delete), lake.silver.read(DIMENSION)
        )
        monitor_table.patch(
            with_processed_at(upserts_df),
            retired=changes_df.filter(is_delete).select(*NETWORK_YEAR_KEY),
        )
        merge.apply()
    return changes_df
