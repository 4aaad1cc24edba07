"""Distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cartilha.llm.corpus import build_lookup
from cartilha.sources.storage import materialize_with_metrics


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> tuple[DataFrame, bool]:
    """Materialize deduplicated edges from ``id`` to a ``lower`` ID, and return them with whether any ``changed``."""
    endpoints = greatest(src, dst).alias("id"), least(src, dst).alias("lower")
    edges_df = df.filter(src != dst).select(*endpoints, changed.alias("moved"))
    distinct_df = edges_df.groupBy("id", "lower").agg(F.max("moved").alias("moved"))
    materialized_df, (any_changed,) = materialize_with_metrics(
        distinct_df, F.max("moved")
    )
    return materialized_df.drop("moved"), bool(any_changed)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root ``id`` to its component's minimum ID, as ``component_id``.

    Each vertex takes its smallest neighbor as its parent. Each iteration shortcuts parent edges to the
    grandparent and rewires all other edges to their endpoints' parents, until only star graphs remain
    (based on Liu and Tarjan, 2019). The edge count never grows, and a path converges in O(log n) iterations.
    The center of a star is a hot key, so parents are pre-aggregated and looked up with a salted join.
    """
    edges_df, changed = _materialize_edges(
        edge_list, *(col(name) for name in edge_list.columns), lit(True)
    )
    while changed:
        parent_lookup = build_lookup(
            edges_df.groupBy("id").agg(F.min("lower").alias("parent")), "id"
        )
        upper_df = parent_lookup.join(edges_df).selectExpr(
            "id AS upper", "parent AS upper_parent", "lower AS id"
        )
        is_parent_edge = col("id") == col("upper_parent")
        edges_df, changed = _materialize_edges(
            parent_lookup.join(upper_df),
            when(is_parent_edge, col("upper")).otherwise(col("upper_parent")),
            coalesce("parent", "id"),
            ~is_parent_edge | col("parent").isNotNull(),
        )
    return edges_df.withColumnRenamed("lower", "component_id")


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add each row's ``component_id``, defaulting to its own ID if it is not connected to a smaller one."""
    joined_df = build_lookup(
        components.withColumnRenamed("id", id_column), id_column
    ).join(df)
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the task-local union-find ``roots`` in place, so the task emits a forest, not all pairs."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
