"""Fit the row and column terms of a sparse two-way table using alternating updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartilha.operators.frames import persisted
from cartilha.operators.joins import LookupTable
from cartilha.sources.storage import materialize

# Computes a row or column term, given a function that sums an expression over that row's or column's cells.
UpdateStep = Callable[[Callable[[Column], Column]], Column]


def fit_two_way_terms(
    cells_df: DataFrame,
    row_key: Sequence[str],
    column_key: Sequence[str],
    *,
    start: float,
    row_step: UpdateStep,
    column_step: UpdateStep,
    passes: int,
) -> DataFrame:
    """Return the cells with ``row_term`` and ``column_term`` after ``passes`` iterations. Keys must not be null.

    Column terms are initialized to ``start``. Each pass updates the row terms from the column terms, then
    the column terms from the row terms. Use the higher-cardinality key as ``row_key``: the cells are
    partitioned by it once, and each pass shuffles only the column terms, provided they can be broadcast.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed")
    row_window = Window.partitionBy(*row_key)
    row_term = row_step(lambda value: F.sum(value).over(row_window))
    column_term = column_step(F.sum).alias("column_term")
    with persisted(
        cells_df.repartition(*row_key).sortWithinPartitions(*row_key)
    ) as partitioned_df:
        current_df = partitioned_df.withColumn("column_term", lit(start))
        for _ in range(passes):
            fitted_df = current_df.withColumn("row_term", row_term)
            column_lookup = LookupTable(
                fitted_df.groupBy(*column_key).agg(column_term), column_key
            )
            current_df = column_lookup.join(partitioned_df, "inner")
        return materialize(column_lookup.join(fitted_df.drop("column_term"), "inner"))
