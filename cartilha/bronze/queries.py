"""Bronze jobs exposed as queries over a folder of input tables. All writes go to a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit

from cartilha.bronze.daily import (
    write_daily_snapshots,
    profile_column_completeness,
    daily_table,
    snapshot_daily,
)
from cartilha.bronze.drops import Drops
from cartilha.bronze.extract import extract_tables, read_extract
from cartilha.bronze.ingest import ingest_drops
from cartilha.bronze.retention import EventArchive, is_expired
from cartilha.functions.instants import utc_date
from cartilha.operators.frames import create_local_df, union_with_label
from cartilha.schema import (
    CSV_LINES,
    EVENTS,
    FIRST_YEAR,
    LAST_YEAR,
    SNAPSHOTS,
    STUDENTS,
)
from cartilha.session import map_concurrently, tune_session
from cartilha.sources.dataset import Dataset
from cartilha.sources.lake import Lake

EXTRACT_YEARS = (2023, 2024)
REHEARSAL_STUDENTS = 100_000


def csv_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV drop has a safe run id, all six files and every required column."""
    return Drops.from_lines(
        Dataset(tune_session(spark), data_dir).read(CSV_LINES)
    ).verdicts()


def bronze_alunos_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse student lines from accepted drops into the Bronze schema, regardless of each file's column order."""
    return (
        Drops.from_lines(Dataset(tune_session(spark), data_dir).read(CSV_LINES))
        .accepted()
        .rows(STUDENTS, "line_id")
    )


def ingest_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted drops into Bronze and report landed and rejected line counts per file."""
    lake = Lake.scratch(spark, data_dir)
    return ingest_drops(lake, Drops.from_lines(lake.history.read(CSV_LINES))).loaded


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 2023 and 2024 to CSV and return row and character counts per table and year."""
    lake = Lake.scratch(spark, data_dir)
    extract_dir = lake.path("extract")
    extract_tables(spark, lake.history, extract_dir, *EXTRACT_YEARS)

    def measure_row_sizes(name: str) -> DataFrame:
        row_text = concat_ws(
            "", *(field for field in SNAPSHOTS[name].fields if field != "ano")
        )
        return read_extract(spark, extract_dir, name).select(
            "ano", lit(1).alias("rows"), length(row_text).alias("chars")
        )

    sizes_df = union_with_label({name: measure_row_sizes(name) for name in SNAPSHOTS})
    zeros_df = create_local_df(
        spark,
        [(name, year, 0, 0) for name in SNAPSHOTS for year in EXTRACT_YEARS],
        sizes_df.schema,
    )
    return (
        sizes_df.unionByName(zeros_df)
        .groupBy("table_name", "ano")
        .agg(F.sum("rows").alias("row_count"), F.sum("chars").alias("char_count"))
    )


def extract_students_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract at most 100,000 student rows from 2023 and 2024 for a trial run and return them as written."""
    lake = Lake.scratch(spark, data_dir)
    extract_dir = lake.path("extract")
    extract_tables(
        spark,
        lake.history,
        extract_dir,
        *EXTRACT_YEARS,
        REHEARSAL_STUDENTS,
        names=(STUDENTS.name,),
        mark_empty=True,
    )
    return read_extract(spark, extract_dir, STUDENTS.name)


def extract_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all programme years to CSV, load the files into Bronze and return the ledger entries."""
    lake = Lake.scratch(spark, data_dir)
    extract_dir = lake.path("extract")
    extract_tables(spark, lake.history, extract_dir, FIRST_YEAR, LAST_YEAR)
    return ingest_drops(lake, Drops.from_folder(spark, extract_dir, "extract")).loaded


def bronze_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest load for each ingestion date and count the stored rows per date and year."""
    lake = Lake.scratch(spark, data_dir)
    snapshot_daily(lake, lake.history)
    load_columns = ("ingest_date", "ano", "_run_id")
    snapshots_df = union_with_label(
        {
            name: daily_table(lake, name).read().select(*load_columns)
            for name in SNAPSHOTS
        }
    )
    grouped = snapshots_df.groupBy(
        "table_name", "ingest_date", "ano", col("_run_id").alias("run_id")
    )
    return grouped.agg(count("*").alias("row_count"))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the drops to the daily history with all their columns and report column completeness per day."""
    lake = Lake.scratch(spark, data_dir)
    accepted_drops = Drops.from_lines(lake.history.read(CSV_LINES)).accepted()

    def load_and_profile(table_name: str) -> DataFrame:
        for loads_df in (
            lake.history.read(table_name),
            accepted_drops.whole_rows(SNAPSHOTS[table_name]),
        ):
            write_daily_snapshots(lake, table_name, loads_df)
        return profile_column_completeness(lake, table_name)

    return union_with_label(map_concurrently(spark, load_and_profile, SNAPSHOTS))


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events, apply retention as of the latest ingestion date and count rows per day before and after."""
    lake = Lake.scratch(spark, data_dir)
    events_df = lake.history.read(EVENTS)
    as_of_date = (
        events_df.agg(F.max(utc_date("_ingested_at"))).first()[0] or date.today()
    )
    archive = EventArchive(spark, lake.root)
    archive.table.replace(events_df)
    archive.expire(as_of_date)
    before_df = events_df.groupBy("event_date").agg(count("*").alias("rows_before"))
    after_df = (
        archive.table.read().groupBy("event_date").agg(count("*").alias("rows_after"))
    )
    return (
        before_df.withColumn("expired", is_expired(as_of_date))
        .join(after_df, "event_date", "left")
        .fillna(0, ["rows_after"])
    )
