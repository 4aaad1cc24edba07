"""Read-only sources: a directory with one Parquet file or subdirectory per table, or an upstream database."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cartilha.operators.frames import create_local_df
from cartilha.schema import EVENTS, INPUT_SCHEMAS, SNAPSHOTS
from cartilha.session import scale_stream_partitions
from cartilha.sources import storage

# Process a backlog in micro-batches of this many bytes per core, so an interruption loses little progress.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batches to ``files_per_batch`` if set, otherwise by size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


class Tables(Protocol):
    """Interface for reading tables by name from an input directory, a persisted layer or a computed layer."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at ``<folder>/<name>.parquet``, read with their declared schemas.

    With ``all_columns``, undeclared columns are read too. Tables listed in ``without`` are treated as missing.
    """

    spark: SparkSession
    folder: str
    all_columns: bool = False
    without: tuple[str, ...] = ()

    def has(self, name: str) -> bool:
        return name not in self.without and storage.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        """Read a full table. Only the events table is optional, since not every school system sends events."""
        if name == EVENTS and not self.has(name):
            return create_local_df(self.spark, [], INPUT_SCHEMAS[name])
        self._require(name)
        reader = self.spark.read
        reader = (
            reader.option("mergeSchema", True)
            if self.all_columns
            else reader.schema(INPUT_SCHEMAS[name])
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files that are added later."""
        self._require(name)
        scale_stream_partitions(
            self.spark,
            storage.size_in_bytes(self.spark, f"{self.folder}/{name}.parquet"),
        )
        reader = file_stream(self.spark, files_per_batch).schema(INPUT_SCHEMAS[name])
        # The file source requires a directory unless given a glob pattern, which can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _require(self, name: str) -> None:
        if not self.has(name):
            raise FileNotFoundError(f"Table {name} is missing from {self.folder}")


@dataclass(frozen=True)
class Database:
    """Snapshot tables of an upstream database in any of the session's catalogs, resolved by name or alias."""

    spark: SparkSession
    name: str

    def read(self, name: str) -> DataFrame:
        for candidate_name in SNAPSHOTS[name].names:
            if self.spark.catalog.tableExists(
                qualified_name := f"{self.name}.{candidate_name}"
            ):
                return self.spark.table(qualified_name)
        raise FileNotFoundError(f"Table {name} is missing from {self.name}")
