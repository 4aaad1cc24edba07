"""Change history of student records, derived from the versions in Bronze."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cartilha.functions.instants import period_number, utc_date
from cartilha.operators.frames import matching_condition_names, make_struct
from cartilha.operators.skew import HotKeys
from cartilha.operators.versions import latest_by
from cartilha.schema import STUDENTS
from cartilha.silver.tables import STUDENT_RANK, current_students, snapshot_versions
from cartilha.sources.storage import materialize

# A student key with more versions than this is a hot key, and is split into hourly buckets across several tasks.
VERSIONS_PER_TASK = 100_000

_STUDENT_KEY = ("id_aluno", "ano")


def _filter_valid_keys(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(col("ano").isNotNull() & (col("id_aluno") != ""))


def _best_version(condition: Column) -> Column:
    """Aggregate to the highest-ranked version matching ``condition``, as a struct, or null if none matches."""
    return F.max(when(condition, struct(*STUDENT_RANK)))


def students_as_of(versions_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the current record for each student, using only versions ingested before ``cutoff``."""
    return current_students(versions_df.filter(col("_ingested_at") < cutoff))


def _latest_snapshot_day_pairs(snapshots_df: DataFrame, day: Column) -> list[Row]:
    """Return each year's two latest snapshot dates, with the ``years`` sharing each pair. Skip single-date years."""
    recency = row_number().over(Window.partitionBy("ano").orderBy(desc("day")))
    latest_df = (
        snapshots_df.select("ano", day.alias("day"))
        .distinct()
        .withColumn("recency", recency)
        .filter("recency <= 2")
    )
    date_pairs_df = latest_df.groupBy("ano").agg(
        F.min("day").alias("old_date"), F.max("day").alias("new_date")
    )
    grouped_pairs = date_pairs_df.filter("old_date < new_date").groupBy(
        "old_date", "new_date"
    )
    return grouped_pairs.agg(collect_list("ano").alias("years")).collect()


def diff_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the students added, removed or changed between the two latest snapshot dates of each year.

    The dates are inlined as literal predicates, so the scan prunes the partitions or row groups of other dates.
    """
    is_date_partitioned = "ingest_date" in snapshots_df.columns

    def is_ingested_on(day: date) -> Column:
        start = datetime.combine(day, time(), UTC)
        is_within_day = (col("_ingested_at") >= start) & (
            col("_ingested_at") < start + timedelta(days=1)
        )
        return col("ingest_date") == day if is_date_partitioned else is_within_day

    scan_filter, comparison_dates = lit(False), lit(None).cast(
        "struct<old_date: date, new_date: date>"
    )
    ingest_date = (
        col("ingest_date") if is_date_partitioned else utc_date("_ingested_at")
    )
    for old_date, new_date, years in _latest_snapshot_day_pairs(
        snapshots_df, ingest_date
    ):
        scan_filter |= col("ano").isin(years) & (
            is_ingested_on(old_date) | is_ingested_on(new_date)
        )
        date_pair = make_struct(old_date=lit(old_date), new_date=lit(new_date))
        comparison_dates = when(col("ano").isin(years), date_pair).otherwise(
            comparison_dates
        )
    is_old, is_new = (
        utc_date("_ingested_at") == col(name) for name in ("old_date", "new_date")
    )
    version_pairs_df = (
        _filter_valid_keys(snapshot_versions(snapshots_df.filter(scan_filter)))
        .withColumns(
            {name: comparison_dates[name] for name in ("old_date", "new_date")}
        )
        .groupBy(*_STUDENT_KEY, "old_date", "new_date")
        .agg(_best_version(is_old).alias("old"), _best_version(is_new).alias("new"))
    )
    old, new = col("old"), col("new")
    changed_fields = matching_condition_names(
        {field: ~old[field].eqNullSafe(new[field]) for field in STUDENTS.values}
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return version_pairs_df.select(
        *STUDENTS.key,
        "old_date",
        "new_date",
        change_type.alias("change"),
        when(change_type == "changed", changed_fields).alias("changed_fields"),
    ).filter(~col("changed_fields").eqNullSafe(""))


def _assign_periods(
    versions_df: DataFrame, partition_cols: list[str], initial_values: Column
) -> DataFrame:
    """Drop unchanged versions and number the rest. A partition's first version is compared with ``initial_values``."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    return (
        versions_df.withColumn(
            "previous", coalesce(lag("values").over(window), initial_values)
        )
        .filter(~col("values").eqNullSafe(col("previous")))
        .withColumns(
            {
                "version_no": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
    )


def _assign_periods_by_hour(versions_df: DataFrame) -> DataFrame:
    """Run ``_assign_periods`` per hourly bucket for hot keys, then link the buckets using one summary row per hour."""
    bucket_key = [*_STUDENT_KEY, "hour"]
    student_window = Window.partitionBy(*_STUDENT_KEY).orderBy("hour")
    versions_df = materialize(
        versions_df.withColumn("hour", period_number("valid_from", 3_600))
    )
    last_values_df = versions_df.groupBy(*bucket_key).agg(
        max_by("values", "valid_from").alias("closing")
    )
    initial_values_df = last_values_df.select(
        *bucket_key, lag("closing").over(student_window).alias("inherited")
    )
    periods_df = materialize(
        _assign_periods(
            versions_df.join(initial_values_df, bucket_key),
            bucket_key,
            col("inherited"),
        )
    )
    bucket_stats_df = periods_df.groupBy(*bucket_key).agg(
        count("*").alias("opened"), F.min("valid_from").alias("first_opening")
    )
    offsets_df = bucket_stats_df.select(
        *bucket_key,
        (F.sum("opened").over(student_window) - col("opened"))
        .cast("int")
        .alias("opened_before"),
        lead("first_opening").over(student_window).alias("next_opening"),
    )
    return periods_df.join(offsets_df, bucket_key).withColumns(
        {
            "version_no": col("version_no") + col("opened_before"),
            "valid_to": coalesce("valid_to", "next_opening"),
        }
    )


def build_version_history(
    versions_df: DataFrame, versions_per_task: int = VERSIONS_PER_TASK
) -> DataFrame:
    """Build the SCD Type 2 student history, one row per validity period. Unchanged redeliveries add no period."""

    def select_timeline(df: DataFrame) -> DataFrame:
        values = struct(*STUDENTS.values).alias("values")
        return df.select(*_STUDENT_KEY, col("_ingested_at").alias("valid_from"), values)

    def select_output(periods_df: DataFrame) -> DataFrame:
        return periods_df.select(
            *STUDENTS.key, "version_no", "valid_from", "valid_to", "values.*"
        )

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        return latest_by(df, (*_STUDENT_KEY, "_ingested_at"), STUDENT_RANK[1:])

    def build_unbucketed_history(df: DataFrame) -> DataFrame:
        # Repartition by student so that deduplication and version numbering share one shuffle.
        return select_output(
            _assign_periods(
                select_timeline(
                    deduplicate_by_timestamp(df.repartition(*_STUDENT_KEY))
                ),
                list(_STUDENT_KEY),
                lit(None),
            )
        )

    versions_df = _filter_valid_keys(versions_df)
    hot_keys = HotKeys(versions_df, _STUDENT_KEY, at_least=versions_per_task)
    if not hot_keys:
        return build_unbucketed_history(versions_df)
    hot_history_df = select_output(
        _assign_periods_by_hour(
            select_timeline(
                deduplicate_by_timestamp(versions_df.filter(hot_keys.is_hot()))
            )
        )
    )
    return build_unbucketed_history(versions_df.filter(~hot_keys.is_hot())).unionByName(
        hot_history_df
    )


def reconcile_sources(versions_df: DataFrame) -> DataFrame:
    """Count students found in snapshots, events or both, and conflicts between the two, per year and municipality."""
    is_event = col("event_id").isNotNull()
    latest_by_source_df = (
        _filter_valid_keys(versions_df)
        .groupBy(*_STUDENT_KEY)
        .agg(
            _best_version(~is_event).alias("snapshot"),
            _best_version(is_event).alias("event"),
        )
    )
    snapshot = col("snapshot")
    event = col("event")
    in_both = snapshot.isNotNull() & event.isNotNull()

    def count_conflicts(field: str) -> Column:
        return count_if(in_both & ~snapshot[field].eqNullSafe(event[field]))

    return latest_by_source_df.groupBy(
        "ano", greatest(snapshot, event)["id_municipio"].alias("id_municipio")
    ).agg(
        count_if(event.isNull()).alias("snapshot_only"),
        count_if(snapshot.isNull()).alias("stream_only"),
        count_if(in_both).alias("in_both"),
        count_if(event > snapshot).alias("stream_wins"),
        count_conflicts("alfabetizado").alias("label_conflicts"),
        count_conflicts("proficiencia").alias("score_conflicts"),
    )
