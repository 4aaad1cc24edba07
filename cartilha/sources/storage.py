"""Utilities for file listings, small JSON files and temporary directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartilha.session import is_local_mode, scale_shuffle_partitions


def _hadoop_fs_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    fs, hadoop_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _hadoop_fs_class(spark, "Path")(target)
    ):
        raise OSError(f"{source} could not be renamed to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def scale_shuffle_partitions_for(spark: SparkSession, *paths: str) -> None:
    """Scale the initial shuffle partition count to the total size of the data under ``paths``."""
    scale_shuffle_partitions(spark, sum(size_in_bytes(spark, path) for path in paths))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(
        spark, path, json.dumps(document, ensure_ascii=False, indent=2).encode()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.getUri().getScheme() == "file" and fs.rename(temp_path, hadoop_path):
        return
    # On other file systems, a plain rename does not overwrite an existing file.
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    ).rename(temp_path, hadoop_path, options)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives any of them: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            ManagedFolder(spark, tempfile.gettempdir(), "cartilha").until_exit().path
        )
    if not (sc.getCheckpointDir() or "").startswith(
        qualify_path(spark, checkpoint_dir)
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, which truncates its lineage and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and return it with the values of the aggregate ``metrics``, computed in the same pass."""
    observation = Observation()
    named_metrics = {f"metric_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    values = observation.get
    return materialized_df, [values[name] for name in named_metrics]


class ManagedFolder:
    """A uniquely named directory created and owned by this object.

    This is the only place where the library deletes files, and it cannot be attached to an
    existing directory.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self._spark = spark
        self._path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self._path)
        self._system.mkdirs(self._location)

    @property
    def path(self) -> str:
        return self._path

    def until_exit(self) -> ManagedFolder:
        """Mark the directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._location)
        return self

    def remove_inside(self, paths: Iterable[str]) -> None:
        """Recursively delete ``paths``. Raises ``ValueError`` for any path outside this directory."""
        root_prefix = f"{self._system.makeQualified(self._location).toString()}/"
        for path in paths:
            hadoop_path = self._system.makeQualified(
                _hadoop_fs_class(self._spark, "Path")(path)
            )
            if not hadoop_path.toString().startswith(root_prefix):
                raise ValueError(f"{path} does not lie in {self._path}")
            self._system.delete(hadoop_path, True)

    def remove(self) -> None:
        self._system.delete(self._location, True)
