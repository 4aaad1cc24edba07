"""Incremental upserts of student versions into Silver, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from cartilha.operators.joins import LookupTable, SemiJoinFilter, null_safe_join
from cartilha.schema import STUDENTS
from cartilha.silver.build import with_processed_at
from cartilha.silver.tables import STUDENT_COLUMNS, STUDENT_RANK, current_students
from cartilha.sources.layer import ServedTable
from cartilha.sources.storage import materialize


def resolve_upserts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare each source row (one per student) with its target row to determine the merge action.

    Returns the columns of the higher-ranked version, any extra source columns, the target version as the
    ``stored`` struct, and the ``action``: insert, update (if the source ranks strictly higher) or keep.
    """
    existing_df = SemiJoinFilter(source_df.select(*STUDENTS.key)).narrow(target_df)
    existing_df = existing_df.select(
        *STUDENTS.key, struct(*STUDENT_RANK).alias("stored")
    )
    action = (
        when(col("stored").isNull(), "insert")
        .when(struct(*STUDENT_RANK) > col("stored"), "update")
        .otherwise("keep")
    )
    is_unchanged = col("action") == "keep"
    return (
        null_safe_join(source_df, existing_df, STUDENTS.key, "left")
        .withColumn("action", action)
        .withColumns(
            {
                name: when(is_unchanged, col("stored")[name]).otherwise(col(name))
                for name in STUDENT_RANK
            }
        )
    )


class Merge:
    """An upsert of cleaned versions into a student table. ``decisions`` has one row per incoming student.

    The decisions are materialized before the table is modified. The result matches a full rebuild, so
    the merge is idempotent.
    """

    def __init__(self, table: ServedTable, versions: DataFrame) -> None:
        self._table = table
        self.decisions = materialize(
            resolve_upserts(materialize(current_students(versions)), table.read())
        )
        self.winners = self.decisions.filter(col("action") != "keep")
        self._changed = LookupTable(
            self.winners.select(*STUDENTS.key), STUDENTS.key, match_nulls=True
        )

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return ``target_df`` with the merge applied. Small merges do not shuffle the target."""
        return self._changed.join(target_df, "left_anti").unionByName(
            with_processed_at(self.winners.select(*STUDENT_COLUMNS))
        )

    def apply(self) -> None:
        """Apply the merge to the table, writing only inserted and updated rows."""
        if not self._changed.is_empty:
            self._table.patch(with_processed_at(self.winners.select(*STUDENT_COLUMNS)))


def merge_students(table: ServedTable, versions: DataFrame) -> DataFrame:
    """Upsert student versions into ``table`` and return the merge decisions."""
    merge = Merge(table, versions)
    merge.apply()
    return merge.decisions
