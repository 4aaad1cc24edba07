"""Ingest CSV drops into the append-only Bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, substring_index
from pyspark.sql.types import StructType

from cartilha.bronze.drops import Drops, to_bronze_rows
from cartilha.bronze.store import directory_table, run_table
from cartilha.operators.frames import create_local_df
from cartilha.schema import DIRECTORY_FIELDS, SNAPSHOTS, raw_schema
from cartilha.session import run_concurrently
from cartilha.sources.csv_files import read_columns
from cartilha.sources.lake import Lake
from cartilha.sources.storage import ManagedFolder, materialize, get_checkpoint_dir
from cartilha.sources.table import Table

_LEDGER_SCHEMA = "run_id string, table_name string, landed_rows long, rejected_lines long, null_years long"


@dataclass(frozen=True)
class IngestReport:
    """Ledger entries for accepted drops and validation results for rejected drops."""

    loaded: DataFrame
    refused: DataFrame

    def rows_per_table(self) -> dict[str, int]:
        entries = self.loaded.collect()
        return {
            name: sum(
                entry.landed_rows for entry in entries if entry.table_name == name
            )
            for name in SNAPSHOTS
        }


def ledger_table(lake: Lake) -> Table:
    """Return the load ledger, which has one row per table for each fully loaded drop."""
    return lake.table(
        "monitoring/loads",
        schema=StructType.fromDDL(_LEDGER_SCHEMA),
        split_by=("run_id",),
    )


def rejected_line_table(lake: Lake) -> Table:
    schema = raw_schema(("run_id", "file_name", "data_line"))
    return lake.table(
        "quarantine/csv_lines", schema=schema, split_by=("run_id",), gathered=True
    )


def refused_drop_table(lake: Lake) -> Table:
    """Return the table of validation results for drops rejected by the latest load."""
    return lake.table("quarantine/refused_drops")


def _ledger_entries(run_ids: Sequence[str], parsed_df: DataFrame) -> DataFrame:
    """Count landed rows, rejected lines and null years per file, including empty files."""
    file_keys = ["run_id", "table_name"]
    is_valid = col("sound")
    lines_df = parsed_df.select(
        "run_id",
        substring_index("file_name", ".", 1).alias("table_name"),
        is_valid,
        "ano",
    )
    files_df = create_local_df(
        parsed_df.sparkSession, product(run_ids, SNAPSHOTS), raw_schema(file_keys)
    )
    return (
        lines_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy(*file_keys)
        .agg(
            count_if(is_valid).alias("landed_rows"),
            count_if(~is_valid).alias("rejected_lines"),
            count_if(is_valid & isnull("ano")).alias("null_years"),
        )
    )


def _load_drops(lake: Lake, drops: Drops, run_ids: Sequence[str]) -> None:
    """Write valid rows to Bronze, quarantine malformed lines, then record the drops in the ledger.

    Each line is read and parsed once, into a staging table partitioned by file that feeds every target table.
    """
    if not run_ids:
        return
    staging_dir = ManagedFolder(lake.spark, get_checkpoint_dir(lake.spark), "parsed")
    try:
        staging_table = Table(
            lake.spark,
            staging_dir.path,
            split_by=("sound", "file_name"),
            compression="snappy",
        )
        staging_table.replace(drops.reader(run_ids).parsed())
        parsed_df = staging_table.read()

        def write_bronze_table(table_name: str) -> int:
            bronze_df = to_bronze_rows(
                parsed_df, SNAPSHOTS[table_name]
            ).withColumnRenamed("_run_id", "run_id")
            return run_table(lake, table_name).replace_partitions(bronze_df)

        def quarantine_lines() -> int:
            return rejected_line_table(lake).replace_partitions(
                parsed_df.filter("NOT sound")
            )

        run_concurrently(
            lake.spark,
            *(partial(write_bronze_table, name) for name in SNAPSHOTS),
            quarantine_lines,
        )
        ledger_table(lake).replace_partitions(_ledger_entries(run_ids, parsed_df))
    finally:
        staging_dir.remove()


def ingest_drops(lake: Lake, drops: Drops) -> IngestReport:
    """Validate the drops, append the accepted ones to Bronze and quarantine their malformed lines.

    The ledger is written last. Run ids already in it are skipped, so a loaded run is immutable.
    Retrying an interrupted load overwrites the partitions it had written.
    """
    drops, ledger, rejected_table = (
        drops.scanned(),
        ledger_table(lake),
        refused_drop_table(lake),
    )
    validation_df = drops.verdicts()
    # Safe to collect: one row per file in each drop, regardless of file size.
    results = validation_df.collect()
    accepted_ids = {row.run_id for row in results if row.drop_accepted}
    is_accepted = col("run_id").isin(sorted(accepted_ids))
    loaded_ids = (
        {entry.run_id for entry in ledger.read().filter(is_accepted).collect()}
        if ledger.exists()
        else set()
    )
    rejected_df = create_local_df(
        lake.spark,
        [row for row in results if not row.drop_accepted],
        validation_df.schema,
    )
    run_concurrently(
        lake.spark,
        lambda: _load_drops(lake, drops, sorted(accepted_ids - loaded_ids)),
        lambda: rejected_table.replace(rejected_df),
    )
    return IngestReport(ledger.read().filter(is_accepted), rejected_df)


def ingest_directory(lake: Lake, path: str) -> int:
    """Overwrite the municipal directory with the CSV file at ``path`` and return the row count."""
    return directory_table(lake).replace(
        materialize(read_columns(lake.spark, path, DIRECTORY_FIELDS))
    )
