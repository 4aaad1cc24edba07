"""The jobs as commands. Each prints its result as JSON, and exits with 1 if the data or its input was refused."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from cartilha.bronze.compaction import compact_events
from cartilha.bronze.daily import SnapshotLoad, is_scheduled, open_lake_bronze
from cartilha.bronze.drops import Drops
from cartilha.bronze.extract import extract_tables
from cartilha.bronze.ingest import ingest_directory, ingest_drops, ledger_table
from cartilha.bronze.retention import RETENTION_DAYS
from cartilha.bronze.store import Bronze, BronzeAsOf, event_table
from cartilha.catalog import QUERIES
from cartilha.gold.build import export_indicator, rebuild_gold
from cartilha.gold.refresh import refresh_monitor
from cartilha.operators.ranking import sample_rows
from cartilha.plans.daily_run import STAGES, DailyCycle
from cartilha.plans.full_run import (
    rebuild_served_layers,
    recover_from_gate_failure,
    run_pipeline,
)
from cartilha.plans.housekeeping import apply_retention, list_obsolete_folders
from cartilha.quality.backfill import backfill_student_checks
from cartilha.quality.checks import standard_checks, target_range_checks
from cartilha.quality.gate import QualityFailure, enforce_gate, get_served_gold
from cartilha.schema import DIRECTORY, FIRST_YEAR, STUDENTS
from cartilha.session import build_session
from cartilha.silver.build import rebuild_silver, roll_back_students
from cartilha.silver.tables import student_versions
from cartilha.sources import storage
from cartilha.sources.csv_files import read_columns
from cartilha.sources.dataset import Database, Dataset, Tables
from cartilha.sources.lake import Lake, new_run_id
from cartilha.streaming.consumer import Consumer
from cartilha.streaming.following import LIVE_TABLES, follow_live_table
from cartilha.streaming.inbox import publish_students, read_json_lines
from cartilha.streaming.replay import replay_dead_letters
from cartilha.streaming.retries import RetryingConsumer
from cartilha.streaming.strict import BatchRefused, StrictConsumer

Command = Callable[[SparkSession, Namespace], Any]

# The consumers, by what they do about a bad message.
_CONSUMERS = {
    "set-aside": Consumer,
    "retry": RetryingConsumer,
    "refuse-batch": StrictConsumer,
    "stop": partial(StrictConsumer, stop_on_refusal=True),
}


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.open(spark, args.lake, args.history)


def _open_on_demand_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = _lake(spark, args)
    if is_scheduled(lake):
        raise ValueError(
            "This lake is kept by the daily cycle, which has its own Bronze and ranks by event time"
        )
    return lake


def _open_scheduled_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = _lake(spark, args)
    if ledger_table(lake).exists():
        raise ValueError(
            "This lake holds loaded drops, which the daily cycle would leave out of Silver"
        )
    return lake


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _open_upstream(spark: SparkSession, args: Namespace) -> Tables:
    return (
        Database(spark, args.database)
        if args.database
        else Dataset(spark, args.tables, all_columns=True)
    )


def _open_drop(lake: Lake, args: Namespace) -> Drops:
    """The drop in a folder. A municipal directory that comes with it is loaded right away."""
    drops = Drops.from_folder(lake.spark, args.drop, args.run_id)
    if storage.exists(lake.spark, file := f"{args.drop}/{DIRECTORY}.csv"):
        ingest_directory(lake, file)
    return drops


def extract(spark: SparkSession, args: Namespace) -> Any:
    """Extract a range of years from the source tables into a CSV drop."""
    return extract_tables(
        spark,
        _open_upstream(spark, args),
        args.drop,
        args.first_year,
        args.last_year,
        args.student_limit,
    )


def ingest(spark: SparkSession, args: Namespace) -> Any:
    """Load a CSV drop into Bronze."""
    lake = _open_on_demand_lake(spark, args)
    return ingest_drops(lake, _open_drop(lake, args)).rows_per_table()


def directory(spark: SparkSession, args: Namespace) -> Any:
    """Replace the municipal directory with a CSV file."""
    return {"municipalities": ingest_directory(_lake(spark, args), args.file)}


def publish(spark: SparkSession, args: Namespace) -> Any:
    """Add the rows of a student CSV file to an inbox as events."""
    rows = read_columns(spark, args.students, STUDENTS.fields)
    return {
        "published": publish_students(
            sample_rows(rows, args.events) if args.events else rows, args.inbox
        )
    }


def consume(spark: SparkSession, args: Namespace) -> Any:
    """Land the new events of an inbox in Bronze."""
    consumer = _CONSUMERS[args.on_error](_lake(spark, args))
    return {"landed": consumer.consume(read_json_lines(spark, args.inbox), args.every)}


def follow(spark: SparkSession, args: Namespace) -> Any:
    """Bring a live table, or the Silver students, up to date with the lake's events."""
    return {"rows": follow_live_table(_lake(spark, args), args.table).count()}


def replay(spark: SparkSession, args: Namespace) -> Any:
    """Land the dead letters that the widened event schema accepts."""
    return dict(
        replay_dead_letters(_lake(spark, args)).groupBy("outcome").count().collect()
    )


def silver(spark: SparkSession, args: Namespace) -> Any:
    """Rebuild Silver from Bronze."""
    lake = _lake(spark, args)
    return rebuild_silver(lake, open_lake_bronze(lake), scheduled=is_scheduled(lake))


def gold(spark: SparkSession, args: Namespace) -> Any:
    """Rebuild Gold from Silver."""
    lake = _lake(spark, args)
    return rebuild_gold(lake, clustered=is_scheduled(lake))


def refresh(spark: SparkSession, args: Namespace) -> Any:
    """Merge the student versions that have arrived since some time into Silver and the monitor, without a rebuild."""
    lake = _open_on_demand_lake(spark, args)
    recent = student_versions(Bronze(lake)).filter(col("_ingested_at") >= args.since)
    return dict(refresh_monitor(lake, recent).groupBy("action").count().collect())


def roll_back(spark: SparkSession, args: Namespace) -> Any:
    """Rebuild the Silver students from only what had arrived before some time."""
    lake = _open_on_demand_lake(spark, args)
    return {STUDENTS.name: roll_back_students(lake, Bronze(lake), args.before)}


def export(spark: SparkSession, args: Namespace) -> Any:
    """Replace the Parquet export of the municipal indicator; on a lake with a gate, with the last release."""
    lake = _lake(spark, args)
    return {"exported": export_indicator(lake, get_served_gold(lake))}


def rebuild(spark: SparkSession, args: Namespace) -> Any:
    """Rebuild Silver, Gold and the export while they are being read, on request as of an earlier time."""
    lake = _open_on_demand_lake(spark, args)
    return rebuild_served_layers(
        lake, BronzeAsOf(Bronze(lake), args.before) if args.before else Bronze(lake)
    )


def quarantine(spark: SparkSession, args: Namespace) -> Any:
    """After a failed gate, set the offending Silver rows aside and release Gold from the rest."""
    return recover_from_gate_failure(_open_on_demand_lake(spark, args), args.run_id)


def quality(spark: SparkSession, args: Namespace) -> Any:
    """Check Silver and Gold, and release Gold unless a critical check fails."""
    checks = standard_checks() + (target_range_checks() if args.check_targets else [])
    return enforce_gate(_lake(spark, args), args.run_id, checks)


def backfill(spark: SparkSession, args: Namespace) -> Any:
    """Store the student checks as they stood after past days."""
    lake = _open_on_demand_lake(spark, args)
    return {"days": backfill_student_checks(lake, Bronze(lake), args.days)}


def run_all(spark: SparkSession, args: Namespace) -> Any:
    """Load a drop and new events, rebuild everything and check it. Repeat a run id to resume that run."""
    lake = _open_on_demand_lake(spark, args)
    drops = _open_drop(lake, args) if args.drop else None
    return run_pipeline(
        lake,
        args.run_id,
        drops,
        read_json_lines(spark, args.inbox) if args.inbox else None,
    )


def daily(spark: SparkSession, args: Namespace) -> Any:
    """Run or resume today's scheduled cycle, or one stage of it."""
    now = datetime.now(UTC)
    load = SnapshotLoad(
        _open_upstream(spark, args), args.database or args.tables, args.run_id, now
    )
    cycle = DailyCycle(_open_scheduled_lake(spark, args), load, now)
    return cycle.run_stage(args.stage) if args.stage else cycle.run()


def expire(spark: SparkSession, args: Namespace) -> Any:
    """Withdraw the events that are past retention from all tables, and list the folders to remove."""
    return apply_retention(_lake(spark, args), args.today, args.days)


def compact(spark: SparkSession, args: Namespace) -> Any:
    """Merge the small files of the landed events."""
    return {"merged": compact_events(event_table(_lake(spark, args)))}


def unread(spark: SparkSession, args: Namespace) -> Any:
    """List the folders that have expired or been superseded, for removal."""
    return list_obsolete_folders(_lake(spark, args))


def query(spark: SparkSession, args: Namespace) -> Any:
    """Run a named query over a folder of input tables, and write its result to a new Parquet folder."""
    QUERIES[args.name](spark, args.tables).write.parquet(args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def _build_parser() -> ArgumentParser:
    lake, run, upstream = (ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--history",
        help="folder of earlier Bronze tables, read in place and remembered",
    )
    run.add_argument("--run-id", default=new_run_id())
    source = upstream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", help="folder with one Parquet table per source table"
    )
    source.add_argument(
        "--database", help="database of a Spark catalog that holds the source tables"
    )

    parser = ArgumentParser(prog="cartilha", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores rather than on the submitted cluster",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *shared: ArgumentParser, **page: Any
    ) -> Callable[..., object]:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared, **page
        )
        options.set_defaults(command=command)
        return options.add_argument

    option = add(extract, upstream)
    option("--drop", required=True, help="folder to write the CSV files to")
    option("--first-year", type=int, default=FIRST_YEAR)
    option("--last-year", type=int, default=FIRST_YEAR + 1)
    option("--student-limit", type=int, default=0, help="0 takes all students")

    option = add(ingest, lake, run)
    option("--drop", required=True, help="folder with the six CSV files")

    option = add(directory, lake)
    option("--file", required=True, help="CSV file of municipalities")

    option = add(publish)
    option("--students", required=True, help="CSV file of students")
    option("--inbox", required=True, help="folder of JSON Lines files")
    option(
        "--events",
        type=int,
        default=0,
        help="publish only this many, as canaries; 0 takes all rows",
    )

    option = add(consume, lake)
    option("--inbox", required=True, help="folder of JSON Lines files")
    option("--on-error", choices=_CONSUMERS, default="set-aside")
    option(
        "--every",
        type=float,
        help="keep running, and look for new files after pauses of so many seconds",
    )

    option = add(follow, lake)
    option("table", choices=LIVE_TABLES)

    for command in (replay, silver, gold, export, compact, unread):
        add(command, lake)
    add(quarantine, lake, run)

    option = add(rebuild, lake)
    option("--before", type=_instant, help="an ISO date or time, by default in UTC")

    option = add(refresh, lake)
    option(
        "--since",
        type=_instant,
        required=True,
        help="an ISO date or time, by default in UTC",
    )

    option = add(roll_back, lake)
    option(
        "--before",
        type=_instant,
        required=True,
        help="an ISO date or time, by default in UTC",
    )

    option = add(backfill, lake)
    option(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        help="by default every day with a student load",
    )

    option = add(quality, lake, run)
    option(
        "--check-targets",
        action="store_true",
        help="also require the targets to lie from 0 to 100",
    )

    option = add(run_all, lake, run)
    option("--drop", help="folder with the six CSV files")
    option("--inbox", help="folder of JSON Lines files")

    option = add(daily, lake, run, upstream)
    option("--stage", choices=STAGES)

    option = add(expire, lake)
    option("--today", type=date.fromisoformat, default=datetime.now(UTC).date())
    option("--days", type=int, default=RETENTION_DAYS)

    listing = "\n".join(
        f"{name:32}{function.__doc__}" for name, function in QUERIES.items()
    )
    option = add(query, epilog=listing, formatter_class=RawDescriptionHelpFormatter)
    option("name", choices=QUERIES, metavar="name", help="one of the queries below")
    option(
        "--tables",
        required=True,
        help="folder of input tables or, for a read-only query, the root of a lake",
    )
    option("--output", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = build_session(
        args.cores, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.command(spark, args)
    except (
        QualityFailure,
        BatchRefused,
        FileNotFoundError,
        FileExistsError,
        ValueError,
    ) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    print(json.dumps(result, ensure_ascii=False, indent=2))
    return 0
