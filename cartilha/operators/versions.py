"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, xxhash64


def first_by(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    hashed: bool = False,
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null is treated as a regular key value.

    Spark applies the limit before and after the shuffle, so even a key with many versions shuffles at
    most one row per map task. The result is partitioned by the key, ready for a join on it, unless
    ``hashed`` is set. Hashing speeds up the sort when many IDs share a prefix.
    """
    # Spark's sort first compares an eight-byte prefix of the leading column, so leading with a year causes many ties.
    dtypes = dict(df.dtypes)
    partition_by = (
        [xxhash64(*key), *key]
        if hashed
        else sorted(key, key=lambda name: dtypes[name] != "string")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_by(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], hashed: bool = False
) -> DataFrame:
    """Return the latest row per key, ordered by the ``order_by`` columns descending with nulls last."""
    return first_by(df, key, [desc_nulls_last(column) for column in order_by], hashed)
