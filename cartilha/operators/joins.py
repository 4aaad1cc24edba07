"""Joins between a large, possibly skewed fact table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    struct,
)

from cartilha.operators.skew import SALT_COLUMN, HotKeys
from cartilha.sources.storage import materialize_with_metrics

# Session config for the maximum measured size, in bytes, of a broadcast table.
BROADCAST_LIMIT_CONF = "spark.cartilha.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Maximum number of values inlined in an IN filter. Only types that Python represents exactly are inlined.
_MAX_IN_LIST_VALUES = 5_000
_LITERAL_TYPES = ("int", "bigint", "string", "date")


def _size_in_bytes(df: DataFrame) -> Column:
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return F.sum(reduce(add, string_sizes, lit(16 * len(df.columns)).cast("long")))


def fits_broadcast(
    spark: SparkSession, size_bytes: int, limit: int = DEFAULT_BROADCAST_LIMIT
) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast limit, which defaults to ``limit``."""
    return size_bytes <= int(spark.conf.get(BROADCAST_LIMIT_CONF, str(limit)))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the join key columns from ``left``."""
    # Put string keys first: a sort-merge join is fastest when its leading key has high cardinality, unlike a year.
    dtypes = dict(left.dtypes)
    right_aliases = {
        column: f"_right_{column}"
        for column in sorted(on, key=lambda name: dtypes[name] != "string")
    }
    condition = reduce(
        and_,
        (col(column).eqNullSafe(col(alias)) for column, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class LookupTable:
    """A lookup table with scalar columns and one row per key, for joining to a possibly skewed fact table.

    The table is materialized once to the shared directory, and its size and any extra ``metrics`` are
    collected in the same pass. A small table is broadcast to avoid shuffling the facts.
    Otherwise a shuffle join is used, with hot keys salted. ``limit`` is the broadcast limit in
    bytes when the session does not configure one.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        *metrics: Column,
        match_nulls: bool = False,
        limit: int = DEFAULT_BROADCAST_LIMIT,
    ) -> None:
        self.rows, (size_bytes, *self.metrics) = materialize_with_metrics(
            lookup_df, _size_in_bytes(lookup_df), *metrics
        )
        self.is_empty = size_bytes is None
        self.is_small = fits_broadcast(lookup_df.sparkSession, size_bytes or 0, limit)
        self._on = list(on)
        self._match_nulls = match_nulls

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup table. ``how`` must be left, inner, left_semi or left_anti."""
        lookup_df, on = self.rows, self._on
        if self.is_small:
            lookup_df = broadcast(lookup_df)
        elif hot_keys := HotKeys(facts, on):
            facts = hot_keys.split(facts)
            lookup_df = hot_keys.replicate(lookup_df)
            on = [*on, SALT_COLUMN]
        joined = (
            null_safe_join(facts, lookup_df, on, how)
            if self._match_nulls
            else facts.join(lookup_df, on, how)
        )
        return joined.drop(SALT_COLUMN)


def _is_in_values(column: str, values: set) -> Column:
    in_list = col(column).isin(sorted(values - {None}))
    return in_list | isnull(column) if None in values else in_list


def _is_in_range(
    column: str, lower_bound: object, upper_bound: object, include_nulls: bool
) -> Column:
    in_range = col(column).between(lower_bound, upper_bound)
    return in_range | isnull(column) if include_nulls else in_range


class SemiJoinFilter:
    """A null-safe semi-join filter that keeps rows matching a row of ``keys_df`` on all of its columns.

    Each key column also yields an IN predicate, or a range predicate if there are many keys, which
    lets the scan prune partitions and skip pages. ``keys_df`` is computed only once.
    """

    def __init__(
        self, keys_df: DataFrame, most_listed: int = _MAX_IN_LIST_VALUES
    ) -> None:
        literal_cols = [
            name for name, dtype in keys_df.dtypes if dtype in _LITERAL_TYPES
        ]
        range_aggs = (
            struct(F.min(name), F.max(name), F.max(isnull(name)))
            for name in literal_cols
        )
        self._lookup = LookupTable(
            keys_df.distinct(),
            keys_df.columns,
            count("*"),
            *range_aggs,
            match_nulls=True,
        )
        self.values = self._lookup.rows
        key_count, *ranges = self._lookup.metrics
        if key_count <= most_listed:
            key_rows = self.values.collect()
            conditions = [
                _is_in_values(name, {row[name] for row in key_rows})
                for name in literal_cols
            ]
        else:
            conditions = [
                _is_in_range(name, *bounds)
                for name, bounds in zip(literal_cols, ranges, strict=True)
            ]
        self._condition = reduce(and_, conditions, lit(True))
        self._is_exact = (
            key_count <= most_listed and len(literal_cols) == len(keys_df.columns) == 1
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        candidates = rows.filter(self._condition)
        return (
            candidates if self._is_exact else self._lookup.join(candidates, "left_semi")
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Pre-filter rows ahead of a later join, applying only the parts of the filter that need no shuffle."""
        return self(rows) if self._lookup.is_small else rows.filter(self._condition)


def join_lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup_df`` through a single-use ``LookupTable``."""
    return LookupTable(lookup_df, on, match_nulls=match_nulls).join(facts, how)


def semi_join(
    rows: DataFrame, keys_df: DataFrame, most_listed: int = _MAX_IN_LIST_VALUES
) -> DataFrame:
    """Keep the rows that match ``keys_df``, through a single-use ``SemiJoinFilter``."""
    return SemiJoinFilter(keys_df, most_listed)(rows)
