"""Vectorized processing of size-bounded Arrow batches, with supporting array utilities."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.session import is_local_mode, tune_session

Columns = Mapping[str, Any]

# Text processing needs about 30x the input size in memory. A larger document is still processed whole, on its own.
_BATCH_BYTES = 4 * 1024 * 1024

# Spark sends input while a Python worker writes output. If both socket buffers fill up, some kernels drop
# the ACKs and the two sides deadlock. Workers therefore read ahead to drain their input buffer, and the
# idle timeout kills any worker that still hangs so that Spark can retry its task.
_READ_AHEAD_BYTES = 64 * 1024 * 1024
_WORKER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "600",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def _configure_workers(spark: SparkSession) -> None:
    """Set defaults for unset worker configs. In local mode, extend PYTHONPATH so this package need not be installed."""
    tune_session(spark)
    for name, value in _WORKER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).resolve().parents[2]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _build_output_schemas(
    df: DataFrame, schema: str, passthrough_cols: tuple[str, ...] = ()
) -> tuple[StructType, pa.Schema]:
    _configure_workers(df.sparkSession)
    spark_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(schema)]
    ).toNullable()
    return spark_schema, to_arrow_schema(spark_schema)


def _read_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > _READ_AHEAD_BYTES:
            buffered_bytes -= buffer[0].nbytes
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    split_points = []
    if "text" in batch.schema.names and batch.nbytes > 2 * _BATCH_BYTES:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // _BATCH_BYTES)) + 1
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *split_points, len(batch)])
        if end > start
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Apply ``func`` to each non-empty batch. Using ``passthrough_cols`` requires one output row per input row."""
    spark_schema, arrow_schema = _build_output_schemas(df, schema, passthrough_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _read_ahead(batches):
            for chunk in _split_batch(batch):
                yield pa.RecordBatch.from_pydict(
                    {**{name: chunk[name] for name in passthrough_cols}, **func(chunk)},
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _build_output_schemas(df, schema)
    return df.groupBy(*group_keys).applyInArrow(
        lambda group: pa.table(dict(func(group)), arrow_schema), spark_schema
    )


def map_buckets(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``bucket`` and call ``func`` with each bucket ID and its rows from both sides."""
    spark_schema, arrow_schema = _build_output_schemas(left, schema)
    cogrouped = left.groupBy("bucket").cogroup(right.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda key, lhs, rhs: pa.table(
            dict(func(key[0].as_py(), lhs, rhs)), arrow_schema
        ),
        spark_schema,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, Any]:
    """Pack each 64-bit integer column into one binary value per ``bucket``, preserving input order.

    Each packed value costs eight bytes to shuffle instead of a full row.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    byte_offsets = pa.array(offsets * 8, pa.int32()).buffers()[1]
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, byte_offsets, pa.py_buffer(values[order])],
        )
        for name, values in columns.items()
    }
    return {"bucket": buckets[order[offsets[:-1]]], **packed}


def unpack_int64(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column produced by ``pack_by_bucket`` into an int64 array."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)
