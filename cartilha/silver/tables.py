"""Transformations that derive each Silver table from Bronze.

Keys are normalised before deduplication, so differently formatted values of the same key match. Ties on
the lineage columns are broken by the value columns, so results do not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cartilha.functions.cleaning import cleaned, finite_or_null
from cartilha.functions.geography import region_of
from cartilha.operators.joins import join_lookup
from cartilha.operators.versions import latest_by
from cartilha.schema import (
    DIRECTORY,
    DIRECTORY_FIELDS,
    EVENTS,
    LINEAGE_COLUMNS,
    SNAPSHOTS,
    STUDENTS,
    SnapshotSpec,
)
from cartilha.sources.dataset import Tables

DIMENSION = "dim_municipio"
SILVER_TABLES = (*SNAPSHOTS, DIMENSION)

STUDENT_COLUMNS = (*STUDENTS.fields, "event_id", "event_ts", *LINEAGE_COLUMNS)
# All non-key student columns, in order of precedence for selecting the current version.
STUDENT_RANK = (
    "_ingested_at",
    "_run_id",
    "event_ts",
    "event_id",
    *STUDENTS.values,
    "_source",
)


def clean_snapshot(raw_df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Cast and normalise every record version in a Bronze snapshot table."""
    return raw_df.select(*map(cleaned, spec.fields), *LINEAGE_COLUMNS)


def get_latest_records(raw_df: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the latest record for each key. Keys missing from later loads are retained."""
    return latest_by(
        clean_snapshot(raw_df, spec),
        spec.key,
        ("_ingested_at", "_run_id", *spec.values, "_source"),
    )


def snapshot_versions(snapshots_df: DataFrame) -> DataFrame:
    """Convert Bronze student snapshots to cleaned record versions with null event columns."""
    null_event_columns = {
        "event_id": lit(None).cast("string"),
        "event_ts": lit(None).cast("timestamp"),
    }
    return (
        clean_snapshot(snapshots_df, STUDENTS)
        .withColumns(null_event_columns)
        .select(*STUDENT_COLUMNS)
    )


def event_versions(events_df: DataFrame) -> DataFrame:
    """Convert student events to cleaned record versions. Their numeric fields are already typed."""
    columns = (
        finite_or_null(col(f)).alias(f) if f in STUDENTS.numbers else cleaned(f)
        for f in STUDENTS.fields
    )
    return events_df.select(*columns, "event_id", "event_ts", *LINEAGE_COLUMNS)


def student_versions(bronze: Tables) -> DataFrame:
    """Return the union of all student record versions from snapshots and events."""
    return snapshot_versions(bronze.read(STUDENTS.name)).unionByName(
        event_versions(bronze.read(EVENTS))
    )


def current_students(versions: DataFrame) -> DataFrame:
    """Deduplicate by year and student, keeping the most recently ingested version."""
    return latest_by(versions, STUDENTS.key, STUDENT_RANK, hashed=True)


def students_by_event_time(versions: DataFrame) -> DataFrame:
    """Deduplicate by year and student using event time, so late-arriving events cannot overwrite newer data."""
    timestamped_df = versions.withColumn(
        "effective_at", coalesce("event_ts", "_ingested_at")
    )
    return latest_by(
        timestamped_df,
        STUDENTS.key,
        ("effective_at", *STUDENT_RANK[1:], "_ingested_at"),
        hashed=True,
    )


def build_municipal_dimension(directory_df: DataFrame) -> DataFrame:
    """Clean the municipal directory and deduplicate it by municipality code."""
    return latest_by(
        directory_df.select(*map(cleaned, DIRECTORY_FIELDS)),
        DIRECTORY_FIELDS[:1],
        DIRECTORY_FIELDS[1:],
    )


def with_derived_regions(dimension: DataFrame) -> DataFrame:
    """Derive the region from the state code, overriding the value in the municipal directory."""
    return dimension.select(
        "id_municipio",
        "nome_municipio",
        "sigla_uf",
        region_of(col("sigla_uf")).alias("regiao"),
    )


def with_location(df: DataFrame, dimension: DataFrame, *columns: str) -> DataFrame:
    """Add dimension columns to data that is already reduced to a few rows per municipality."""
    return df.join(dimension.select("id_municipio", *columns), "id_municipio", "left")


def with_state(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``sigla_uf`` to student or school rows, which may be heavily skewed by municipality."""
    return join_lookup(
        df, dimension.select("id_municipio", "sigla_uf"), ["id_municipio"]
    )


class SilverView:
    """The Silver tables, computed from Bronze on demand.

    With ``scheduled``, student versions are ordered by event time and regions are derived from state codes.
    """

    def __init__(self, bronze: Tables, scheduled: bool = False) -> None:
        self._bronze = bronze
        self._scheduled = scheduled
        self._plans: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(name)
        return self._plans[name]

    def _plan(self, name: str) -> DataFrame:
        if name == DIMENSION:
            dimension = build_municipal_dimension(self._bronze.read(DIRECTORY))
            return with_derived_regions(dimension) if self._scheduled else dimension
        if name == STUDENTS.name:
            deduplicate = (
                students_by_event_time if self._scheduled else current_students
            )
            return deduplicate(student_versions(self._bronze))
        return get_latest_records(self._bronze.read(name), SNAPSHOTS[name])
