"""Gold freshness checks based on the daily scheduler's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from cartilha.functions.instants import seconds_between, utc_midnight
from cartilha.gold.products import PRODUCTS
from cartilha.operators.joins import join_lookup
from cartilha.schema import SNAPSHOTS

_CYCLE_KEY = ["site_id", "cycle_date"]


def check_gold_freshness(runs_df: DataFrame, deadline_hour: int = 6) -> DataFrame:
    """Return, per site and day, when all Gold products first had that day's data, and the resulting SLO status.

    Stages are time-triggered regardless of the upstream outcome, so a run may succeed on stale input.
    A Silver run counts only if it started after its table's Bronze run finished, and a Gold run only if it
    started after all Silver tables finished. Successful runs without an end timestamp are ignored.
    """

    def get_successful_runs(stage: str, tasks: list[str]) -> DataFrame:
        is_stage_task = (col("stage") == stage) & col("task").isin(tasks)
        return runs_df.filter(
            is_stage_task & (col("outcome") == "SUCCEEDED") & isnotnull("ended_at")
        )

    def get_first_completion(completed_df: DataFrame) -> DataFrame:
        return completed_df.groupBy(*_CYCLE_KEY, "task").agg(
            F.min("ended_at").alias("ready_at")
        )

    def get_completion_after(
        upstream_df: DataFrame, join_key: list[str], completed_df: DataFrame
    ) -> DataFrame:
        return get_first_completion(
            join_lookup(completed_df, upstream_df, join_key, "inner").filter(
                "started_at >= ready_at"
            )
        )

    def get_stage_completion(tasks_df: DataFrame, expected_count: int) -> DataFrame:
        return tasks_df.groupBy(*_CYCLE_KEY).agg(
            when(count("*") == expected_count, F.max("ready_at")).alias("ready_at")
        )

    bronze_ready_df = get_first_completion(
        get_successful_runs("bronze", list(SNAPSHOTS))
    )
    silver_ready_df = get_stage_completion(
        get_completion_after(
            bronze_ready_df,
            [*_CYCLE_KEY, "task"],
            get_successful_runs("silver", list(SNAPSHOTS)),
        ),
        len(SNAPSHOTS),
    )
    gold_runs_df = get_successful_runs("gold", list(PRODUCTS))
    gold_ready_df = get_stage_completion(
        get_completion_after(silver_ready_df, _CYCLE_KEY, gold_runs_df), len(PRODUCTS)
    )
    gold_built_df = get_stage_completion(
        get_first_completion(gold_runs_df), len(PRODUCTS)
    ).withColumnRenamed("ready_at", "built_at")
    is_on_time = (
        seconds_between(utc_midnight("cycle_date"), "ready_at") <= deadline_hour * 3_600
    )
    status = (
        when(is_on_time, "in_time")
        .when(isnotnull("ready_at"), "late")
        .when(isnotnull("built_at"), "built_from_stale_input")
        .otherwise("not_built")
    )
    cycles_df = (
        runs_df.select(*_CYCLE_KEY)
        .distinct()
        .join(gold_built_df, _CYCLE_KEY, "left")
        .join(gold_ready_df, _CYCLE_KEY, "left")
    )
    return cycles_df.withColumn("standing", status)
