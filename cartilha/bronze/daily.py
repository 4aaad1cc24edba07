"""Bronze layer for scheduled runs: one snapshot of each table per ingestion date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    flatten,
    inline,
    length,
    lit,
    map_keys,
    unix_micros,
    when,
)

from cartilha.bronze.store import Bronze
from cartilha.functions.instants import utc_date
from cartilha.operators.frames import create_local_df, quoted, make_struct
from cartilha.operators.versions import latest_by
from cartilha.schema import EXTRA, FIRST_YEAR, LAST_YEAR, SNAPSHOTS, raw_schema
from cartilha.session import map_concurrently
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake, validate_run_id
from cartilha.sources.table import Table

_DAILY_DIR = "bronze_daily"


def get_extra_columns(lake: Lake, name: str) -> dict[str, list[str]]:
    """Return the columns ingested outside the table's declared schema, keyed by ingestion date."""
    return lake.read_json(f"{_DAILY_DIR}/{name}/_extra_columns.json") or {}


def daily_table(lake: Lake, name: str) -> Table:
    """Return all daily snapshots as one table with a merged schema. Columns missing from a snapshot are null."""
    spec = SNAPSHOTS[name]
    schema = raw_schema(spec.taken_names)
    for column in sorted(
        {
            column
            for columns in get_extra_columns(lake, name).values()
            for column in columns
        }
    ):
        schema.add(column, "string")
    layout = {"split_by": ("ingest_date",), "cluster_by": ("ano", *spec.clustering)}
    return lake.table(f"{_DAILY_DIR}/{name}", schema=schema, **layout)


def write_daily_snapshots(lake: Lake, name: str, loads: DataFrame) -> None:
    """Overwrite each UTC date's partition with its latest load, leaving dates absent from ``loads`` unchanged.

    A load is identified by ``_ingested_at`` and ``_run_id``. Each load replaces a whole partition, so
    earlier loads from the same date are skipped. Rows outside the programme's year range are dropped.
    Entries in the optional ``EXTRA`` map column are expanded into columns.
    """
    daily_table(lake, name).create()
    load_key = ["ingested_micros", "_run_id"]
    df = loads.withColumns(
        {
            "ingest_date": utc_date("_ingested_at"),
            load_key[0]: unix_micros("_ingested_at"),
        }
    )
    extra_map = (
        col(EXTRA) if EXTRA in loads.columns else lit(None).cast("map<string, string>")
    )
    in_year_range = col("ano").between(FIRST_YEAR, LAST_YEAR)
    by_header = df.groupBy(
        "ingest_date",
        *load_key,
        when(in_year_range, map_keys(extra_map)).alias("names"),
    )
    load_stats = by_header.agg(count_if(in_year_range).alias("kept")).groupBy(
        "ingest_date", *load_key
    )
    load_stats = load_stats.agg(
        F.sum("kept").alias("kept"),
        array_distinct(flatten(collect_list("names"))).alias("names"),
    )
    # Safe to collect: one row per date, regardless of load size.
    latest_loads = latest_by(load_stats, ["ingest_date"], load_key).collect()
    extras_by_day = get_extra_columns(lake, name) | {
        str(load.ingest_date): load.names for load in latest_loads
    }
    lake.write_json(
        f"{_DAILY_DIR}/{name}/_extra_columns.json",
        {day: names for day, names in extras_by_day.items() if names},
    )

    table = daily_table(lake, name)
    base_columns = SNAPSHOTS[name].taken_names
    latest_keys = broadcast(
        create_local_df(lake.spark, latest_loads, load_stats.schema).select(*load_key)
    )
    snapshots = df.filter(in_year_range).join(latest_keys, load_key, "left_semi")
    snapshots = snapshots.select(
        *base_columns,
        *(extra_map[c].alias(c) for c in table.schema.names[len(base_columns) :]),
    )
    table.replace_partitions(snapshots)
    for day in (load.ingest_date for load in latest_loads if load.kept == 0):
        table.partition(day).replace(snapshots.limit(0))


def snapshot_daily(lake: Lake, source: Tables) -> dict[str, int]:
    """Write daily snapshots for the six tables in ``source``, and return each table's resulting row count."""

    def snapshot_table(name: str) -> int:
        write_daily_snapshots(lake, name, source.read(name))
        return daily_table(lake, name).read().count()

    return map_concurrently(lake.spark, snapshot_table, SNAPSHOTS)


def profile_column_completeness(lake: Lake, name: str) -> DataFrame:
    """Return row, non-null and character counts per date and string column, flagging undeclared columns as ``extra``."""
    table = daily_table(lake, name)
    spec = SNAPSHOTS[name]
    columns = [*spec.fields[1:], *table.schema.names[len(spec.taken_names) :]]
    column_metrics = [
        make_struct(
            column_name=lit(column),
            extra=lit(column not in spec.fields),
            row_count=count("*"),
            filled=count(quoted(column)),
            char_count=coalesce(F.sum(length(quoted(column))), lit(0)),
        )
        for column in columns
    ]
    daily_metrics = (
        table.read().groupBy("ingest_date").agg(array(*column_metrics).alias("figures"))
    )
    return daily_metrics.select("ingest_date", inline("figures"))


@dataclass(frozen=True)
class SnapshotLoad:
    """Exposes the current tables of a source, such as an upstream catalog, as one full load with lineage added."""

    source: Tables
    origin: str
    run_id: str
    ingested_at: datetime

    def read(self, name: str) -> DataFrame:
        spec, df = SNAPSHOTS[name], self.source.read(name)
        extra_columns = [
            column for column in df.columns if column.lower() not in spec.taken_names
        ]
        entries = (
            expr
            for column in extra_columns
            for expr in (lit(column.lower()), df[quoted(column)].cast("string"))
        )
        return df.select(
            col("ano").try_cast("int"),
            *(col(field).cast("string") for field in spec.fields if field != "ano"),
            create_map(*entries).cast("map<string, string>").alias(EXTRA),
            lit(self.ingested_at).alias("_ingested_at"),
            lit(validate_run_id(self.run_id)).alias("_run_id"),
            lit(f"{self.origin}:{name}").alias("_source"),
        )


@dataclass(frozen=True)
class DailyBronze:
    """Table source for the daily snapshots. Delegates to ``Bronze`` for the event and directory tables."""

    lake: Lake

    def read(self, name: str) -> DataFrame:
        if name in SNAPSHOTS:
            return (
                daily_table(self.lake, name).read().select(*SNAPSHOTS[name].taken_names)
            )
        return Bronze(self.lake).read(name)


def is_scheduled(lake: Lake) -> bool:
    """Whether the lake is kept by the daily cycle."""
    return lake.has(_DAILY_DIR)


def open_lake_bronze(lake: Lake) -> Tables:
    """Return ``DailyBronze`` for a scheduled lake and ``Bronze`` otherwise."""
    return DailyBronze(lake) if is_scheduled(lake) else Bronze(lake)
