"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartilha.operators.frames import create_local_df, quoted
from cartilha.session import get_shuffle_partitions

SALT_COLUMN = "_salt"


class HotKeys:
    """Detects keys whose row count exceeds both the average shuffle partition size and ``at_least``.

    Rows are counted per hash bucket rather than per key, which keeps the aggregation small regardless of
    key cardinality. The few non-skewed keys that share a bucket with a hot key are also treated as hot.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], at_least: int = 0) -> None:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        self._slot = pmod(xxhash64(*key), lit(max(4_096, 16 * num_partitions)))
        # Fewer than num_partitions buckets can exceed the average partition size. The rollup's null row is the total.
        bucket_counts_df = rows.select(self._slot.alias("slot")).rollup("slot").count()
        top_buckets = dict(
            bucket_counts_df.orderBy(desc("count")).take(num_partitions + 1)
        )
        avg_partition_rows = top_buckets.pop(None, 0) / num_partitions
        hot_buckets = {
            bucket: size
            for bucket, size in top_buckets.items()
            if size > max(avg_partition_rows, at_least)
        }
        # Use two salt values per partition's worth of rows, since hashing does not distribute them evenly.
        self._tasks = {
            bucket: math.ceil(2 * size / avg_partition_rows)
            for bucket, size in hot_buckets.items()
        }

    def __bool__(self) -> bool:
        return bool(self._tasks)

    def is_hot(self) -> Column:
        return self._slot.isin(*self._tasks)

    def split(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that spreads each hot key across a number of tasks proportional to its row count."""
        # Hashing the values spreads a key confined to one input partition, and hashing the partition ID spreads
        # identical rows. Both are deterministic, so a retried task produces the same salts.
        hashable_columns = [
            rows[quoted(name)] for name, dtype in rows.dtypes if "map<" not in dtype
        ]
        salt = pmod(F.hash(spark_partition_id(), *hashable_columns), "_tasks")
        return self._salted(rows, when(col("_tasks") > 1, salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value that ``split`` can assign to it."""
        return self._salted(rows, explode(sequence(lit(0), col("_tasks") - 1)))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        # Small enough to broadcast: at most one row per shuffle partition.
        task_counts_df = broadcast(
            create_local_df(
                rows.sparkSession, self._tasks.items(), "_slot long, _tasks int"
            )
        )
        joined_df = (
            rows.withColumn("_slot", self._slot)
            .join(task_counts_df, "_slot", "left")
            .fillna(1, ["_tasks"])
        )
        return joined_df.withColumn(SALT_COLUMN, salt).drop("_slot", "_tasks")
