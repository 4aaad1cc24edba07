"""Validation and parsing of CSV drops. A drop has one run id and one file for each of the six snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    array_sort,
    arrays_zip,
    bool_and,
    col,
    collect_set,
    count,
    flatten,
    lit,
    lower,
    map_from_entries,
    nullif,
    transform,
    transform_values,
    try_element_at,
    when,
)

from cartilha.functions.cleaning import integer
from cartilha.functions.records import csv_cells
from cartilha.operators.frames import with_columns_once, make_struct, explode_records
from cartilha.operators.joins import LookupTable
from cartilha.schema import EXTRA, SNAPSHOTS, SnapshotSpec
from cartilha.sources import storage
from cartilha.sources.csv_files import header_names, read_records, require_headers
from cartilha.sources.lake import RUN_ID_PATTERN, validate_run_id

# Records that match on these columns have the same fields in the same positions.
_LAYOUT_COLUMNS = ("run_id", "file_name", "header_line")

_FIELDS = tuple(
    dict.fromkeys(field for table in SNAPSHOTS.values() for field in table.fields)
)


def file_name(table: SnapshotSpec) -> str:
    return f"{table.name}.csv"


@cache
def _parse_field(field: str) -> Column:
    raw_value = nullif(try_element_at("_cells", col(f"_at_{field}")), lit(""))
    return (integer(raw_value) if field == "ano" else raw_value).alias(field)


def _find_file(spark: SparkSession, folder: str, table: SnapshotSpec) -> str:
    for name in table.names:
        if storage.exists(spark, path := f"{folder}/{name}.csv"):
            return path
    raise FileNotFoundError(f"{folder} lacks the file {file_name(table)}")


@dataclass(frozen=True)
class Drops:
    """A set of CSV drops: their raw ``records``, distinct header ``layouts`` and ``source`` description.

    Headers are parsed once per layout rather than once per record.
    """

    records: DataFrame
    layouts: DataFrame
    source: str

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Drops:
        """Build drops from a DataFrame in which each row holds one CSV data line and its file's header."""
        return cls(
            lines,
            lines.groupBy(*_LAYOUT_COLUMNS).agg(count("*").alias("lines")),
            "a table of CSV lines",
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        run_id: str,
        delivered_at: datetime | None = None,
    ) -> Drops:
        """Read the drop in ``folder``, where ``<table>.csv`` is a file or a directory of part files with headers.

        Fails fast on an unsafe run id, a missing file or a missing column. Lines are not counted before loading.
        """
        metadata = {"run_id": lit(validate_run_id(run_id)), "file_name": col("source")}
        paths = {
            file_name(table): _find_file(spark, folder, table)
            for table in SNAPSHOTS.values()
        }
        files = read_records(spark, paths)
        require_headers(
            files.headers,
            {file_name(table): table.fields for table in SNAPSHOTS.values()},
        )
        records = files.lines.withColumns(
            metadata | {"delivered_at": lit(delivered_at or datetime.now(UTC))}
        )
        layouts = (
            files.headers.withColumns(metadata)
            .select(*_LAYOUT_COLUMNS, lit(0).cast("long").alias("lines"))
            .distinct()
        )
        return cls(records, layouts, folder)

    def verdicts(self) -> DataFrame:
        """Return one validation row per drop and table, with missing columns and whether the drop is accepted."""

        def build_file_check(table: SnapshotSpec) -> Column:
            is_table_file = col("file_name") == file_name(table)
            return make_struct(
                table_name=lit(table.name),
                lines=when(is_table_file, col("lines")).otherwise(0),
                missing=when(
                    is_table_file, array_except(lit(list(table.fields)), "header")
                ),
            )

        missing_columns = array_join(
            array_sort(array_distinct(flatten(collect_set("missing")))), ","
        )
        is_complete = bool_and(col("missing_columns").eqNullSafe("")).over(
            Window.partitionBy("run_id")
        )
        return (
            self.layouts.repartition("run_id")
            .withColumn("header", header_names())
            .select(
                "run_id", explode_records(map(build_file_check, SNAPSHOTS.values()))
            )
            .groupBy("run_id", "table_name")
            .agg(
                F.sum("lines").alias("line_count"),
                when(count("missing") > 0, missing_columns).alias("missing_columns"),
            )
            .withColumn("run_id_valid", col("run_id").rlike(rf"\A{RUN_ID_PATTERN}\z"))
            .withColumn("drop_accepted", col("run_id_valid") & is_complete)
        )

    def scanned(self) -> Drops:
        """Return a copy with ``layouts`` materialized for reuse."""
        return replace(self, layouts=storage.materialize(self.layouts))

    def reader(self, run_ids: Sequence[str]) -> DropReader:
        """Return a reader for the snapshot files of the given runs."""
        return self._reader_of(self.layouts.filter(col("run_id").isin(list(run_ids))))

    def accepted(self) -> DropReader:
        """Return a reader for the drops that pass validation."""
        return self._reader_of(
            self.layouts.join(
                self.verdicts().filter("drop_accepted"), "run_id", "left_semi"
            )
        )

    def _reader_of(self, layouts: DataFrame) -> DropReader:
        known_layouts = layouts.filter(
            col("file_name").isin(*map(file_name, SNAPSHOTS.values()))
        )
        positions = (
            f"nullif(int(array_position(header, '{field}')), 0) AS _at_{field}"
            for field in _FIELDS
        )
        indexed = known_layouts.withColumn("header", header_names()).selectExpr(
            *_LAYOUT_COLUMNS, "size(header) AS _width", *positions
        )
        return DropReader(self, LookupTable(indexed, _LAYOUT_COLUMNS))


@dataclass(frozen=True)
class DropReader:
    """Parses records matching the selected ``layouts`` into Bronze rows and rejected lines."""

    drops: Drops
    layouts: LookupTable

    def parsed(self) -> DataFrame:
        """Parse each record once into the fields of all tables, retaining ``data_line`` for malformed records.

        Malformed records have ``sound`` set to false. Fields are resolved by header name, empty values
        become null, and only the year is cast.
        """
        rejected_line = when(~col("sound"), col("data_line")).alias("data_line")
        return self._split().select(
            "run_id",
            "file_name",
            "delivered_at",
            "sound",
            rejected_line,
            *map(_parse_field, _FIELDS),
        )

    def rows(self, table: SnapshotSpec, *passthrough: str | Column) -> DataFrame:
        """Return a table's well-formed records in the Bronze schema, preceded by the ``passthrough`` columns."""
        return to_bronze_rows(
            self._split().withColumns(
                {field: _parse_field(field) for field in table.fields}
            ),
            table,
            *passthrough,
        )

    def whole_rows(self, table: SnapshotSpec) -> DataFrame:
        """Like ``rows``, but include undeclared columns as a map keyed by lowercase name.

        Empty and reserved names are skipped. For duplicate names, the first occurrence is kept.
        """

        def is_extra_column(entry: Column, index: Column) -> Column:
            name = entry["_names"]
            return ~name.isin("", *table.taken_names) & (
                array_position("_names", name) == index + 1
            )

        tokenized = with_columns_once(
            self._split(), _names=transform(header_names(), lambda name: lower(name))
        )
        raw_extra_map = map_from_entries(
            F.filter(arrays_zip("_names", "_cells"), is_extra_column)
        )
        extra_map = transform_values(
            raw_extra_map, lambda _, value: when(value != "", value)
        ).alias(EXTRA)
        return to_bronze_rows(
            tokenized.withColumns(
                {field: _parse_field(field) for field in table.fields}
            ),
            table,
            extra_map,
        )

    def _split(self) -> DataFrame:
        tokenized = with_columns_once(
            self.layouts.join(self.drops.records, "inner"),
            _cells=csv_cells(col("data_line")),
        )
        return tokenized.withColumn(
            "sound", array_size("_cells").eqNullSafe(col("_width"))
        )


def to_bronze_rows(
    parsed: DataFrame, table: SnapshotSpec, *passthrough: str | Column
) -> DataFrame:
    """Select a table's well-formed records from ``parsed`` and add lineage columns."""
    return parsed.filter((col("file_name") == file_name(table)) & col("sound")).select(
        *passthrough,
        *table.fields,
        col("delivered_at").alias("_ingested_at"),
        col("run_id").alias("_run_id"),
        lit(f"csv:{file_name(table)}").alias("_source"),
    )
