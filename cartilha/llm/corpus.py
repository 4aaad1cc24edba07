"""DataFrame helpers shared by the corpus operators: id handling, deduplication, sampling and skew-safe joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartilha.operators.joins import LookupTable
from cartilha.operators.versions import latest_by
from cartilha.session import get_shuffle_partitions
from cartilha.sources.storage import read_json

# Executors share memory with Python workers here, so the broadcast limit is lower than in the data lake jobs.
_MAX_BROADCAST_BYTES = 24 * 1024 * 1024

_SAMPLE_HASH_RANGE = 1 << 53
_ROWS_PER_SAMPLE_BUCKET = 100


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def load_metadata(spark: SparkSession, path: str) -> Any:
    """Load model or index metadata. It is written last, so a missing file means the save did not complete."""
    if (metadata := read_json(spark, path)) is None:
        raise FileNotFoundError(f"{path} was not saved, or not completely")
    return metadata


def bucket_count(df: DataFrame, n_items: int = 0, items_per_bucket: int = 1) -> int:
    """Return the bucket count for about ``items_per_bucket`` items each, with at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_items / items_per_bucket)
    )


def build_lookup(
    df: DataFrame, *join_keys: str, limit: int = _MAX_BROADCAST_BYTES
) -> LookupTable:
    """Wrap a table with one row per key in a lookup that uses a broadcast join if small and a salted join otherwise."""
    return LookupTable(df, join_keys, limit=limit)


def _filter_by_join(df: DataFrame, id_lookup: LookupTable, how: str) -> DataFrame:
    (id_column,) = id_lookup.rows.columns
    ids_df = broadcast(id_lookup.rows) if id_lookup.is_small else id_lookup.rows
    return df.alias("rows").join(
        ids_df.alias("ids"), col(f"rows.{id_column}") == col(f"ids.{id_column}"), how
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose id is in the single-column ``ids_df``. Shuffles only if the ids are too large to broadcast."""
    return _filter_by_join(df, build_lookup(ids_df), "left_semi")


def without(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose id is in the single-column ``ids_df``."""
    return _filter_by_join(df, build_lookup(ids_df), "left_anti")


def one_per_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Deduplicate by id, for operators that need to reference each row uniquely.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    that sorts highest by ``order_columns`` is kept. Ids are usually unique already, so the check
    for duplicates reads only the id column.
    """
    valid_df = df.filter(col(id_column).isNotNull())
    duplicate_ids = build_lookup(
        valid_df.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    if duplicate_ids.is_empty:
        return valid_df
    duplicates_df = _filter_by_join(valid_df, duplicate_ids, "left_semi").select(
        id_column, *order_columns, struct("*").alias("row")
    )
    deduplicated_df = latest_by(duplicates_df, [id_column], order_columns).select(
        "row.*"
    )
    return _filter_by_join(valid_df, duplicate_ids, "left_anti").union(deduplicated_df)


def with_representatives(
    df: DataFrame, id_column: str, digest_columns: Sequence[str]
) -> DataFrame:
    """Add the minimum id (``representative``) and row count (``copies``) of each ``digest_columns`` group."""
    groups_df = df.groupBy(*digest_columns).agg(
        F.min(id_column).alias("representative"), count("*").alias("copies")
    )
    joined_df = build_lookup(groups_df.filter("copies > 1"), *digest_columns).join(df)
    return joined_df.withColumns(
        {
            "representative": coalesce("representative", id_column),
            "copies": coalesce("copies", lit(1)),
        }
    )


def sample_per_class(df: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per ``label`` by hashing ``key``, independently of row order.

    Each sampled row gets a ``weight``: the number of input rows it represents. A class is downsampled to about
    twice the limit before the shuffle, then capped per hash bucket so that no task holds the whole class.
    Every class appears in the sample, even if all of its rows have the same key.
    """
    n_buckets = math.ceil(limit / _ROWS_PER_SAMPLE_BUCKET)
    hash_fraction = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    bucket = pmod(F.hash(key), lit(n_buckets))
    weight = greatest(count("*") / limit, lit(1.0))
    class_stats = build_lookup(
        df.groupBy(label).agg(
            weight.alias("weight"), F.min(hash_fraction).alias("lowest")
        ),
        label,
    )
    downsampled_df = class_stats.join(df, "inner").filter(
        (hash_fraction - col("lowest")) * col("weight") < 2 + 50 / limit
    )
    row_number = F.row_number().over(
        Window.partitionBy(label, bucket).orderBy(hash_fraction, *df.columns)
    )
    return (
        downsampled_df.withColumn("place", row_number)
        .filter(col("place") <= limit // n_buckets)
        .select(*df.columns, "weight")
    )
