"""Bronze table definitions and readers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from cartilha.functions.instants import utc_date
from cartilha.operators.frames import create_local_df, union_all
from cartilha.schema import (
    DIRECTORY,
    EVENT_FIELDS,
    EVENTS,
    INPUT_SCHEMAS,
    LINEAGE_COLUMNS,
    SNAPSHOTS,
    STUDENTS,
    raw_schema,
    typed_schema,
)
from cartilha.session import scale_stream_partitions
from cartilha.sources import storage
from cartilha.sources.dataset import Tables, file_stream
from cartilha.sources.lake import Lake
from cartilha.sources.table import Table

RETENTION_CUTOFF_PATH = "bronze_stream/last_expired_day.json"

# Name prefix for commits that contain compacted copies of earlier events.
COMPACTED_PREFIX = "compacted."


def run_table(lake: Lake, table_name: str) -> Table:
    """Return the table of all loads of a snapshot, partitioned by run and year. Columns may differ between runs."""
    schema = raw_schema(
        (*SNAPSHOTS[table_name].fields, "_ingested_at", "run_id", "_source")
    )
    return lake.table(f"bronze/{table_name}", schema=schema, split_by=("run_id", "ano"))


def directory_table(lake: Lake) -> Table:
    return lake.table(f"bronze/{DIRECTORY}")


def last_expired(lake: Lake) -> date | None:
    """Return the lake's retention cutoff (the latest expired event date), or None if it is not set."""
    stored_cutoff = lake.read_json(RETENTION_CUTOFF_PATH)
    return date.fromisoformat(stored_cutoff) if stored_cutoff else None


def is_day_up_to(partition_value: str, cutoff_date: date | None) -> bool:
    """Check whether a date partition value is on or before ``cutoff_date``."""
    # Dates compare as strings. Years beyond 9999 start with '+', which sorts before digits; a null date sorts after.
    return cutoff_date is not None and "0" <= partition_value <= cutoff_date.isoformat()


def filter_retained_events(events_df: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Keep events after ``cutoff_date``. Undated events, which only a strict consumer writes, use their ingestion date."""
    if cutoff_date is None:
        return events_df
    is_retained_undated = isnull("event_date") & (
        utc_date("_ingested_at") > cutoff_date
    )
    return events_df.filter((col("event_date") > cutoff_date) | is_retained_undated)


def own_folder() -> Column:
    """Return the partition path of each row's source file, relative to the event table."""
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return regexp_extract(path, "(commit=[^/]+/[^/]+/[^/]+)/[^/]+$", 1)


@dataclass(frozen=True)
class EventTable(Table):
    """The Bronze event table. Each write has its own ``commit`` partition, which is immutable once complete.

    The layout manifest lists commits replaced by compaction in ``absorbs`` and their replacement date/year
    partitions in ``folders``. Each row is therefore read exactly once, even if a compaction is interrupted.
    """

    last_expired: date | None = None

    def layout(self) -> dict[str, list[str]]:
        return storage.read_json(self.spark, f"{self.path}/_layout.json") or {
            "absorbs": [],
            "folders": [],
        }

    def publish(self, superseded_commits: list[str], partitions: list[str]) -> None:
        storage.write_json(
            self.spark,
            f"{self.path}/_layout.json",
            {"absorbs": superseded_commits, "folders": partitions},
        )

    def commits(self, pattern: str = "") -> list[str]:
        """List commits written by consumers and replays, optionally only those with a file matching ``pattern``."""
        paths = storage.glob_paths(self.spark, f"{self.path}/commit=*{pattern}")
        names = (path.removesuffix(pattern).rpartition("/")[2] for path in paths)
        return [
            name for name in names if not name.startswith(f"commit={COMPACTED_PREFIX}")
        ]

    def unexpired(self, partitions: list[str]) -> list[str]:
        return [
            name
            for name in partitions
            if not is_day_up_to(name.split("/")[1].partition("=")[2], self.last_expired)
        ]

    def read(self) -> DataFrame:
        layout = self.layout()
        uncompacted = sorted(set(self.commits()) - set(layout["absorbs"]))
        return filter_retained_events(
            self.read_folders([*uncompacted, *self.unexpired(layout["folders"])]),
            self.last_expired,
        )

    def stream(self, initial_layout: dict[str, list[str]]) -> DataFrame:
        """Stream each event once. ``initial_layout`` is the ``layout`` from when the stream first started."""
        storage.make_folder(self.spark, self.path)
        is_compacted = concat(lit("commit="), "commit").isin(
            initial_layout["absorbs"]
        ) | col("commit").startswith(COMPACTED_PREFIX)
        scale_stream_partitions(
            self.spark, storage.size_in_bytes(self.spark, self.path)
        )
        stream_df = file_stream(self.spark).schema(self.schema).parquet(self.path)
        should_read = (
            ~is_compacted | own_folder().isin(initial_layout["folders"])
            if initial_layout["folders"]
            else ~is_compacted
        )
        return filter_retained_events(stream_df.filter(should_read), self.last_expired)

    def superseded_folders(self) -> list[str]:
        """List partition paths superseded by compaction. Lagging live tables still read them."""
        layout = self.layout()
        prefixes = (
            f"commit={COMPACTED_PREFIX}",
            *(f"{commit}/" for commit in layout["absorbs"]),
        )
        leaf_paths = storage.glob_paths(self.spark, f"{self.path}/*=*/*=*/*=*")
        paths_by_name = {"/".join(path.split("/")[-3:]): path for path in leaf_paths}
        return [
            paths_by_name[name]
            for name in sorted(paths_by_name.keys() - set(layout["folders"]))
            if name.startswith(prefixes)
        ]


def event_table(lake: Lake) -> EventTable:
    return EventTable(
        lake.spark,
        lake.path(f"bronze_stream/{STUDENTS.name}"),
        schema=typed_schema(("message_id", *EVENT_FIELDS, *LINEAGE_COLUMNS, "commit")),
        split_by=("commit", "event_date", "ano"),
        sort_by=STUDENTS.clustering,
        gathered=True,
        last_expired=last_expired(lake),
    )


@dataclass(frozen=True)
class Bronze:
    """A reader that unions a lake's historical data, if any, with the data ingested since.

    Expired events are excluded.
    """

    lake: Lake

    def read(self, table_name: str) -> DataFrame:
        history = self.lake.history
        dfs = [history.read(table_name)] if history and history.has(table_name) else []
        if table_name == DIRECTORY:
            return self._directory(dfs)
        schema = INPUT_SCHEMAS[table_name]
        table = (
            event_table(self.lake)
            if table_name == EVENTS
            else run_table(self.lake, table_name)
        )
        if table.exists():
            dfs.append(
                table.read()
                .withColumnRenamed("run_id", "_run_id")
                .selectExpr(*schema.names)
            )
        df = union_all(dfs) if dfs else create_local_df(self.lake.spark, [], schema)
        return (
            filter_retained_events(df, last_expired(self.lake))
            if table_name == EVENTS
            else df
        )

    def stream_events(self, initial_layout: dict[str, list[str]]) -> DataFrame:
        """Stream historical and ingested events. See ``EventTable.stream`` for ``initial_layout``."""
        history = self.lake.history
        stream_df = (
            event_table(self.lake)
            .stream(initial_layout)
            .select(*INPUT_SCHEMAS[EVENTS].names)
        )
        if history and history.has(EVENTS):
            return stream_df.unionByName(
                filter_retained_events(history.stream(EVENTS), last_expired(self.lake))
            )
        return stream_df

    def _directory(self, history_dfs: list[DataFrame]) -> DataFrame:
        """Read the municipal directory. It is unversioned, so the lake's copy supersedes the historical one."""
        table = directory_table(self.lake)
        if table.exists():
            return table.read()
        if not history_dfs:
            raise FileNotFoundError(
                f"The municipal directory {DIRECTORY} has not been loaded"
            )
        return history_dfs[0]


@dataclass(frozen=True)
class BronzeAsOf:
    """A point-in-time view of Bronze rows ingested before ``cutoff``. The municipal directory is not filtered."""

    bronze: Tables
    cutoff: datetime

    def read(self, table_name: str) -> DataFrame:
        df = self.bronze.read(table_name)
        return (
            df
            if table_name == DIRECTORY
            else df.filter(col("_ingested_at") < self.cutoff)
        )
