"""Data profiling of Bronze, used to trace a defect back to the source and the load that introduced it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from cartilha.functions.cleaning import (
    LABELS,
    cleaned,
    is_blank,
    normalize_label,
    number,
)
from cartilha.functions.geography import region_of
from cartilha.functions.indicators import percent
from cartilha.functions.instants import seconds_between, utc_date, utc_midnight
from cartilha.operators.frames import matching_condition_names, union_with_label
from cartilha.operators.joins import null_safe_join
from cartilha.quality.checks import has_blank_key
from cartilha.schema import DIRECTORY_FIELDS, EVENTS, SNAPSHOTS, STUDENTS, SnapshotSpec
from cartilha.silver.tables import build_municipal_dimension
from cartilha.sources.dataset import Tables

# Freshness SLO: the hour (UTC) by which each day's data should be available to consumers.
FRESHNESS_DEADLINE_HOUR = 6

# Possible outcomes of parsing a numeric string.
_MISSING, _UNPARSABLE, _WITH_COMMA, _WITH_DOT = range(4)


def _keys_per_run(raw_df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    cleaned_df = raw_df.select(
        col("_run_id").alias("run_id"),
        has_blank_key(spec.key).alias("blank"),
        *map(cleaned, spec.key),
        struct(*map(cleaned, spec.values)).alias("values"),
    )
    key_stats_df = cleaned_df.groupBy(*reversed(spec.key), "run_id").agg(
        count("*").alias("rows"),
        count_if("blank").alias("blank"),
        (F.min("values") != F.max("values")).alias("conflicting"),
    )
    return key_stats_df.drop(*spec.key)


def count_key_defects(bronze: Tables) -> DataFrame:
    """Count blank keys, duplicate keys and keys with conflicting values per table and load."""
    key_stats_df = union_with_label(
        {
            name: _keys_per_run(bronze.read(name), spec)
            for name, spec in SNAPSHOTS.items()
        }
    )
    return key_stats_df.groupBy("table_name", "run_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("blank").alias("blank_key_rows"),
        count("*").alias("distinct_keys"),
        F.sum(col("rows") - 1).alias("surplus_rows"),
        count_if("conflicting").alias("conflicting_keys"),
    )


def _parse_outcome(field: str) -> Column:
    text = col(field)
    separator = when(text.contains(","), _WITH_COMMA).otherwise(_WITH_DOT)
    outcome = (
        when(number(text).isNotNull(), separator)
        .when(is_blank(text), _MISSING)
        .otherwise(_UNPARSABLE)
    )
    return outcome.alias(field)


def parse_losses(bronze: Tables) -> DataFrame:
    """Count missing, parsed and unparsable values per table, load and numeric column."""

    def unpivot_outcomes(spec: SnapshotSpec) -> DataFrame:
        df = bronze.read(spec.name).select(
            col("_run_id").alias("run_id"), *map(_parse_outcome, spec.numbers)
        )
        return df.unpivot("run_id", list(spec.numbers), "column_name", "fate")

    outcome = col("fate")
    return (
        union_with_label(
            {name: unpivot_outcomes(spec) for name, spec in SNAPSHOTS.items()}
        )
        .groupBy("table_name", "run_id", "column_name")
        .agg(
            count_if(outcome == _MISSING).alias("missing"),
            count_if(outcome.isin(_WITH_DOT, _WITH_COMMA)).alias("parsed"),
            count_if(outcome == _UNPARSABLE).alias("unparsable"),
            count_if(outcome == _WITH_COMMA).alias("comma_decimals"),
        )
    )


def profile_label_values(bronze: Tables) -> DataFrame:
    """Return each raw value of the yes/no fields with its normalized value and its snapshot and event counts."""
    labels_df = union_with_label(
        {name: bronze.read(name).select(*LABELS) for name in (STUDENTS.name, EVENTS)}
    )
    normalized = coalesce(
        *(
            when(col("column_name") == field, normalize_label(col("raw_value"), field))
            for field in LABELS
        )
    )
    is_event = col("table_name") == EVENTS
    return (
        labels_df.unpivot("table_name", list(LABELS), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            normalized.alias("cleaned"),
            count_if(~is_event).alias("snapshot_rows"),
            count_if(is_event).alias("stream_rows"),
        )
    )


def find_directory_defects(directory_df: DataFrame) -> DataFrame:
    """Return municipalities with conflicting entries, or whose selected entry has an invalid name, state or region."""
    variants_df = (
        directory_df.select(*map(cleaned, DIRECTORY_FIELDS))
        .distinct()
        .groupBy("id_municipio")
        .count()
    )
    expected_region = region_of(col("sigla_uf"))
    defect_conditions = {
        "conflicting_entries": col("count") > 1,
        "no_name": is_blank(col("nome_municipio")),
        "unknown_state": expected_region.isNull(),
        "wrong_region": expected_region != coalesce("regiao", lit("")),
    }
    output_cols = (
        "id_municipio",
        "nome_municipio",
        "sigla_uf",
        "regiao",
        col("count").alias("variants"),
    )
    entries_df = null_safe_join(
        build_municipal_dimension(directory_df), variants_df, ["id_municipio"]
    )
    return entries_df.select(
        *output_cols, matching_condition_names(defect_conditions).alias("defects")
    ).filter(col("defects") != "")


def _count_rows_per_load(bronze: Tables, *extra_cols: str) -> DataFrame:
    """Count ``rows`` per table and load, additionally grouped by ``extra_cols``."""
    group_cols = ("_ingested_at", "_run_id", *extra_cols)
    df = union_with_label(
        {name: bronze.read(name).select(*group_cols) for name in SNAPSHOTS}
    )
    ingest_date = utc_date("_ingested_at").alias("ingest_date")
    return df.groupBy("table_name", *group_cols).agg(
        count("*").alias("rows"), ingest_date
    )


def compute_volume_drift(bronze: Tables) -> DataFrame:
    """Compare the daily row count of each table and year with that of its previous load date."""
    date_window = Window.partitionBy("table_name", "ano").orderBy("ingest_date")
    return (
        _count_rows_per_load(bronze, "ano")
        .groupBy("table_name", "ano", "ingest_date")
        .agg(F.sum("rows").alias("row_count"), count_distinct("_run_id").alias("runs"))
        .withColumn("previous_date", lag("ingest_date").over(date_window))
        .withColumn("previous_rows", lag("row_count").over(date_window))
        .withColumn(
            "change_pct",
            percent(col("row_count") - col("previous_rows"), col("previous_rows")),
        )
    )


def check_load_freshness(
    bronze: Tables, deadline_hour: int = FRESHNESS_DEADLINE_HOUR
) -> DataFrame:
    """Check, for each load date, whether all six tables received their final load by the deadline."""
    hours_since_midnight = (
        seconds_between(utc_midnight("ingest_date"), "ready_at") / 3_600
    )
    return (
        _count_rows_per_load(bronze)
        .groupBy("ingest_date")
        .agg(
            count_distinct("table_name").alias("tables"),
            count_distinct("_run_id").alias("runs"),
            F.sum("rows").alias("row_count"),
            F.max("_ingested_at").alias("ready_at"),
        )
        .withColumn(
            "minutes_late",
            greatest(hours_since_midnight - deadline_hour, lit(0.0)) * 60,
        )
        .withColumn(
            "on_time", (col("tables") == len(SNAPSHOTS)) & (col("minutes_late") == 0)
        )
    )


def compute_student_coverage(snapshots_df: DataFrame) -> DataFrame:
    """Count student rows and non-null scores and weights per load and year. A dropped column shows as 0."""
    return snapshots_df.groupBy(col("_run_id").alias("run_id"), "ano").agg(
        count("*").alias("row_count"),
        count("proficiencia").alias("scores"),
        count("peso_aluno").alias("weights"),
    )
