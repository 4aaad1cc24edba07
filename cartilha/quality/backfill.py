"""Backfill point-in-time student checks to identify when a defect was introduced."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lead, lit
from pyspark.sql.types import StructType

from cartilha.functions.indicators import contradicts_cutoff
from cartilha.functions.instants import utc_date
from cartilha.operators.joins import join_lookup
from cartilha.operators.versions import latest_by
from cartilha.quality.checks import has_blank_key
from cartilha.schema import STUDENTS
from cartilha.silver.tables import DIMENSION, STUDENT_RANK, SilverView, student_versions
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake
from cartilha.sources.table import Table

_COUNT_COLUMNS = ("row_count", "null_keys", "orphans", "cutoff_conflicts")


def backfill_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        ", ".join(["as_of_date date", *(f"{column} long" for column in _COUNT_COLUMNS)])
    )
    return lake.table(
        "monitoring/student_checks", schema=schema, split_by=("as_of_date",)
    )


def student_checks_by_day(
    versions_df: DataFrame, dimension: DataFrame, as_of_dates: Iterable[date]
) -> DataFrame:
    """Evaluate the checks on the student records current at the end of each UTC date in ``as_of_dates``.

    To avoid rebuilding the student table for every date, each version is assigned a validity interval.
    Counts are aggregated per interval first, and only those aggregates are exploded to individual dates.
    """
    version_window = Window.partitionBy("id_aluno", "ano").orderBy("since")
    daily_df = latest_by(
        versions_df.withColumn("since", utc_date("_ingested_at")),
        (*STUDENTS.key, "since"),
        STUDENT_RANK,
    )
    interval_counts_df = (
        join_lookup(
            daily_df,
            dimension.select("id_municipio", lit(True).alias("listed")),
            ["id_municipio"],
        )
        .select(
            *STUDENTS.key, "since", "listed", contradicts_cutoff().alias("conflict")
        )
        .withColumn("until", lead("since").over(version_window))
        .groupBy("since", "until")
        .agg(
            count("*").alias("row_count"),
            count_if(has_blank_key(STUDENTS.key)).alias("null_keys"),
            count_if(isnull("listed")).alias("orphans"),
            count_if("conflict").alias("cutoff_conflicts"),
        )
    )
    as_of_date = col("as_of_date")
    return (
        interval_counts_df.withColumn(
            "as_of_date", explode(lit(sorted(set(as_of_dates))).cast("array<date>"))
        )
        .filter(
            (as_of_date >= col("since"))
            & (isnull("until") | (as_of_date < col("until")))
        )
        .groupBy(as_of_date)
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )


def backfill_student_checks(
    lake: Lake, bronze: Tables, as_of_dates: Iterable[date] | None = None
) -> int:
    """Recompute and overwrite the results for ``as_of_dates``, and return the number of dates written.

    Defaults to every date with a student load. Partitions for other dates are preserved.
    """
    if as_of_dates is None:
        as_of_dates = [
            row[0]
            for row in bronze.read(STUDENTS.name)
            .select(utc_date("_ingested_at"))
            .distinct()
            .collect()
        ]
    results_df = student_checks_by_day(
        student_versions(bronze), SilverView(bronze).read(DIMENSION), as_of_dates
    )
    return backfill_table(lake).replace_partitions(results_df)
