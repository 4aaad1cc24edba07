"""Spark session setup and tuning, and helpers for sharing one session between jobs.

The settings in this module only affect performance and stability, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key for the number of input file bytes per initial shuffle partition.
INPUT_BYTES_PER_PARTITION_CONF = "spark.cartilha.inputBytesPerPartition"
# Measured as compressed Parquet, which expands about 20x when a task sorts its rows.
_INPUT_BYTES_PER_TASK = 16 * 1024 * 1024
# Used when file size is a poor proxy for row count. Roughly the number of versions a task sorts after the shuffle.
_ROWS_PER_TASK = 500_000

_RUNTIME_DEFAULTS = {
    # Versions are sorted before and after a shuffle, so larger inputs must increase task count, not task size.
    "spark.sql.files.maxPartitionBytes": str(_INPUT_BYTES_PER_TASK),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Late events are never dropped, so aggregations have no watermark. Their unbounded state needs a disk-backed store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Only micro-batches and model-fitting inputs are cached, and briefly, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Optimize skewed joins even when that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated per year, state and network. A few hundred groups do not need the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# In local mode the inputs are a few small files, which are cheap to open and to list.
_LOCAL_RUNTIME_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

# For sessions dedicated to these jobs.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Row counts are observed during a write and reported through this queue, which must not overflow.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Let all streams and stages of a run reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_STARTUP_DEFAULTS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:InitialRAMPercentage=15 -XX:MetaspaceSize=512m",
    # Skip checksum files: without Hadoop's native library, every new local file spawns a chmod process.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the jobs' runtime defaults without overriding values already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        sizing_conf = _LOCAL_RUNTIME_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(max(8, cores))
        }
    else:
        sizing_conf = {"spark.sql.shuffle.partitions": str(max(200, 4 * cores))}
    for name, value in (_RUNTIME_DEFAULTS | sizing_conf).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _partitions_for(spark: SparkSession, input_bytes: int) -> int:
    return input_bytes // int(
        spark.conf.get(INPUT_BYTES_PER_PARTITION_CONF, str(_INPUT_BYTES_PER_TASK))
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase initial shuffle partitions to fit the input. AQE can coalesce window partitions but not split them."""
    if (
        required_partitions := _partitions_for(spark, input_bytes)
    ) > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, str(required_partitions))


def scale_stream_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase shuffle partitions for new streams to fit their input. Stateful operators ignore AQE settings."""
    # A task sorts its rows both before and after reading the state, so halve its input.
    if (required_partitions := _partitions_for(spark, 2 * input_bytes)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set("spark.sql.shuffle.partitions", str(required_partitions))


@contextmanager
def scans_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the minimum number of scan partitions to fit the row count, regardless of file size."""
    original_partitions = spark.conf.get(_SCAN_PARTITIONS_CONF, None)
    required_partitions = rows // _ROWS_PER_TASK
    default_partitions = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    if required_partitions <= int(original_partitions or default_partitions):
        yield
        return
    spark.conf.set(_SCAN_PARTITIONS_CONF, str(required_partitions))
    try:
        yield
    finally:
        if original_partitions is None:
            spark.conf.unset(_SCAN_PARTITIONS_CONF)
        else:
            spark.conf.set(_SCAN_PARTITIONS_CONF, original_partitions)


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the cluster specified by ``spark-submit``, or on ``cores`` local threads."""
    local_conf = (
        {}
        if cores is None
        else _LOCAL_STARTUP_DEFAULTS | {"spark.master": f"local[{cores}]"}
    )
    builder = SparkSession.builder.appName("cartilha").config(
        map={**_STARTUP_DEFAULTS, **local_conf, **(settings or {})}
    )
    return tune_session(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently, so that small tables do not queue behind a large one.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each item using ``run_concurrently``, and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(action, item) for item in items)),
            strict=True,
        )
    )
