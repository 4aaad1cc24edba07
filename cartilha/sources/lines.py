"""Line numbering for text files that Spark reads in multiple splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from cartilha.operators.joins import join_lookup
from cartilha.sources.storage import materialize


def block_start() -> Column:
    """Return the starting byte offset of the file block that a line was read from."""
    return col("_metadata.file_block_start").alias("block_start")


def with_line_numbers(lines_df: DataFrame, file_column: str) -> DataFrame:
    """Replace ``block_start`` with a zero-based ``line_no`` per file. Lines must still be in read order.

    Only per-block counts are shuffled, and line numbers do not depend on how the files were split.
    """
    indexed_df = materialize(
        lines_df.withColumn("_read", monotonically_increasing_id())
    )
    block_key = [file_column, "block_start"]
    block_stats_df = indexed_df.groupBy(*block_key).agg(
        count("*").alias("lines"), F.min("_read").alias("first")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy(file_column).orderBy("block_start")
    ) - col("lines")
    with_offsets_df = join_lookup(
        indexed_df,
        block_stats_df.select(
            *block_key, (preceding_lines - col("first")).alias("_shift")
        ),
        block_key,
    )
    return with_offsets_df.withColumn("line_no", col("_read") + col("_shift")).drop(
        "block_start", "_read", "_shift"
    )
