"""A Parquet table stored in a directory, with its read and write operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, length, regexp_extract, spark_partition_id
from pyspark.sql.types import StructType

from cartilha.operators.frames import create_local_df, quoted
from cartilha.sources import storage


def part_file_sort_keys(file_col: str) -> list[Column]:
    """Return sort keys that put the part files of a single write in row order."""
    # Sort numerically rather than by name: task numbers are only zero-padded to five digits.
    return [
        regexp_extract(file_col, r"^part-(\d+)", 1).cast("long"),
        length(file_col),
        col(file_col),
    ]


@dataclass(frozen=True)
class Table:
    """A plain Parquet table, partitioned by the ``split_by`` columns.

    An incrementally written table declares its ``schema`` and reads as empty until the first write.
    Otherwise, the schema is saved at the end of each ``replace``, so the table is readable when empty
    but not after an interrupted build. Tables with downstream readers belong in a ``Layer``.

    ``cluster_by`` sorts rows across all files of a partition, so a filter on one value skips most
    files. ``sort_by`` only sorts within each file, which avoids a shuffle. ``gathered`` rebalances
    each partition into as few files as its size allows. A point lookup on a sorted table reads
    ``rows_per_page`` rows per key.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    split_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    gathered: bool = False
    compression: str = "zstd"
    rows_per_page: int = 20_000

    def exists(self) -> bool:
        return storage.exists(
            self.spark, self.path if self.schema else self._schema_path
        )

    def is_complete(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
        return storage.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read all rows. Columns are resolved by name, and missing columns are null."""
        return self.read_folders([] if self.schema and not self.exists() else [""])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given subdirectories without listing the others."""
        schema = self.schema or self._recorded_schema()
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*map(quoted, schema.names))

    def partition(self, value: object, gathered: bool | None = None) -> Table:
        """Return the partition for one value of the first partition column as its own table."""
        partition_col, *remaining_cols = self.split_by
        schema = StructType(
            [
                field
                for field in self.schema or self._recorded_schema()
                if field.name != partition_col
            ]
        )
        layout = (
            tuple(remaining_cols),
            self.cluster_by,
            self.sort_by,
            self.gathered if gathered is None else gathered,
        )
        return Table(
            self.spark,
            f"{self.path}/{partition_col}={value}",
            schema,
            *layout,
            self.compression,
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._write(self.read(), "append")

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        row_count = self._write(df, "overwrite")
        if self.schema is None:
            storage.write_json(self.spark, self._schema_path, df.schema.jsonValue())
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""
        return self._write(df, "overwrite", scope="dynamic")

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"

    def _recorded_schema(self) -> StructType:
        schema_json = storage.read_json(self.spark, self._schema_path)
        if schema_json is None:
            raise FileNotFoundError(
                f"{self.path} has not been built, or its last build did not finish"
            )
        return StructType.fromJson(schema_json)

    def _write(self, df: DataFrame, mode: str, scope: str = "static") -> int:
        if self.schema:
            df = df.selectExpr(*map(quoted, self.schema.names))
        if self.cluster_by:
            # Break ties by input partition ID so that a heavily skewed key spans several files.
            df = df.repartitionByRange(
                *self.split_by, *self.cluster_by, spark_partition_id()
            )
        elif self.gathered:
            df = df.hint("rebalance", *self.split_by)
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if sort_cols := self.cluster_by or self.sort_by:
            df = df.sortWithinPartitions(*self.split_by, *sort_cols)
        writer = df.write.mode(mode).options(
            compression=self.compression, partitionOverwriteMode=scope
        )
        writer.option("parquet.page.row.count.limit", self.rows_per_page).partitionBy(
            *self.split_by
        ).parquet(self.path)
        return observation.get["rows"]
