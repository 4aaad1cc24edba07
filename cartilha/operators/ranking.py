"""Exact ranking within groups that are too large for one task.

A window over a whole group sorts it in a single task. These operators split each group into ordered buckets,
rank rows within each bucket, and offset the ranks by the cumulative size of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from cartilha.operators.joins import null_safe_join, join_lookup
from cartilha.sources.storage import materialize


def _sum_before(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _bucket_offsets(
    bucketed: DataFrame, group_cols: Sequence[str], size_agg: Column
) -> DataFrame:
    """Count, per group and ``_bucket``, the rows in earlier buckets (``_offset``) and in the group (``group_size``)."""
    return (
        bucketed.groupBy(*group_cols, "_bucket")
        .agg(size_agg.alias("_size"))
        .select(
            *group_cols,
            "_bucket",
            _sum_before("_size", group_cols, "_bucket").alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Return one row per group and distinct value, with the row count ``below`` it, its ``ties`` and ``group_size``.

    ``bucket`` must be a non-decreasing function of the value, with a few thousand distinct results.
    Equal values are aggregated before the shuffle, so a very frequent value does not cause skew.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
        .withColumn("_bucket", bucket)
    )
    bucket_key = [*group_cols, "_bucket"]
    ranked = value_counts.withColumn(
        "_inside", _sum_before("ties", bucket_key, value_col)
    )
    return null_safe_join(
        ranked, _bucket_offsets(value_counts, group_cols, F.sum("ties")), bucket_key
    ).select(
        *group_cols,
        value_col,
        (col("_offset") + col("_inside")).alias("below"),
        "ties",
        "group_size",
    )


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    sample_size: Column,
    seed: int,
    num_buckets: int = 1024,
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows from each group and add a ``group_size`` column.

    ``sample_size`` is an expression over ``group_size``. Rows are ordered by a seeded hash of their
    unique key, ``key_cols``, so the sample does not depend on the order or partitioning of the input.
    ``df`` is read more than once.
    """
    key_hash = xxhash64(lit(seed), *key_cols)
    bucketed = df.withColumn("_bucket", pmod(key_hash, lit(num_buckets)))
    selected_buckets = _bucket_offsets(bucketed, group_cols, count("*")).filter(
        col("_offset") < sample_size
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(key_hash, *key_cols)
    )
    return (
        join_lookup(
            bucketed,
            selected_buckets,
            [*group_cols, "_bucket"],
            "inner",
            match_nulls=True,
        )
        .withColumn("_place", col("_offset") + rank_in_bucket)
        .filter(col("_place") <= sample_size)
        .drop("_bucket", "_offset", "_place")
    )


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Sample ``limit`` rows from across the input without repartitioning, or return all rows if there are no more.

    The input is oversampled to the limit plus twelve standard deviations, then trimmed with a per-partition quota.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    sampled = df.sample(
        min(1.0, (limit + 12 * math.sqrt(limit) + 144) / row_count), seed=0
    )
    indexed = materialize(
        sampled.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_part").agg(
        count("*").alias("_size"), F.min("_id").alias("_first")
    )
    cutoffs = partition_stats.select(
        "_part",
        (col("_first") + limit - _sum_before("_size", [], "_part")).alias("_end"),
    )
    return (
        join_lookup(indexed, cutoffs, ["_part"])
        .filter(col("_id") < col("_end"))
        .select(*df.columns)
    )
