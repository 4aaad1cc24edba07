"""Helpers for inspecting Spark execution and injecting faults."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Event, Lock
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.joins import BROADCAST_LIMIT_CONF

# Forces every join to use the strategy chosen when both sides are too large to broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_STDOUT_LOCK = Lock()


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_at(target: str) -> Iterator[None]:
    """Patch the function at dotted path ``target`` to raise ``SimulatedCrash``, and assert that the block raises it."""
    with patch(target, side_effect=SimulatedCrash), pytest.raises(SimulatedCrash):
        yield


@contextmanager
def losing_executors(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by repeatedly discarding shuffle output and cached blocks.

    The interval grows each time so that stages can still complete on a slow machine.
    """
    jsc, stop_event = spark.sparkContext._jsc, Event()
    block_manager = jsc.env().blockManager()
    map_output_tracker = jsc.env().mapOutputTracker()

    def simulate_executor_loss() -> None:
        interval = every_seconds
        while not stop_event.wait(interval := interval * 1.05):
            map_output_tracker.removeOutputsOnHost(
                block_manager.blockManagerId().host()
            )
            for rdd_id in list(jsc.getPersistentRDDs()):
                block_manager.master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def run_selected(
    request: pytest.FixtureRequest, job: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``job`` concurrently for the ``name`` parameter of every selected test that uses the requesting fixture.

    On small tables, stage scheduling dominates run time, so a single job leaves the cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(job, name) for name in names}


def plan_of(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the number of rows each stage in the block read from files and checkpoints."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    row_counts = []
    yield row_counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        row_counts.append(sc.statusStore().lastStageAttempt(stage_id).inputRecords())


def list_data_files(folder: str) -> set[Path]:
    """Return the part files under ``folder``. Each write uses new file names, so equal sets mean nothing was rewritten."""
    return set(Path(folder).rglob("part-*"))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, in ascending order with nulls first."""
    rows = df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]
