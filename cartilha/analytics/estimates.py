"""Approximate aggregations and sampling that trade a known error for lower compute cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    when,
)

from cartilha.functions.indicators import is_scored
from cartilha.operators.ranking import sample_per_group
from cartilha.schema import STUDENTS
from cartilha.silver.tables import with_state
from cartilha.sources.storage import materialize

# 2^15 registers give a standard error of about 0.6 percent.
SKETCH_PRECISION = 15

STRATUM_COLUMNS = ("ano", "sigla_uf", "rede")


def estimate_distinct_counts(versions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Estimate distinct student and school counts per year at state and national level.

    HyperLogLog sketches ignore duplicates, so student rows need no deduplication or shuffle.
    National sketches are the union of the state sketches.
    """
    id_columns = {"students": "id_aluno", "schools": "id_escola"}

    def build_sketch(field: str) -> Column:
        return hll_sketch_agg(nullif(field, lit("")), SKETCH_PRECISION)

    return (
        with_state(versions, dimension)
        .groupBy("ano", "sigla_uf")
        .agg(
            count("*").alias("rows"),
            *(build_sketch(field).alias(name) for name, field in id_columns.items()),
        )
        .groupingSets([["ano", "sigla_uf"], ["ano"]], "ano", "sigla_uf")
        .agg(
            when(grouping("sigla_uf") == 1, "brasil").otherwise("uf").alias("level"),
            F.sum("rows").alias("bronze_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .select("ano", "level", "sigla_uf", "bronze_rows", *id_columns)
    )


def estimate_score_percentiles(students: DataFrame, dimension: DataFrame) -> DataFrame:
    """Estimate score percentiles per year, state and network, with a relative rank error of at most 0.001."""
    percentiles = (10, 25, 50, 75, 90)
    estimates = percentile_approx(
        "proficiencia", [p / 100 for p in percentiles], accuracy=1_000
    )
    return (
        with_state(students.filter(is_scored()), dimension)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            count("*").alias("students"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def stratified_sample(
    students: DataFrame,
    dimension: DataFrame,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` students per year, state and network, and add sampling weights."""
    columns = (
        *STUDENTS.key,
        "id_municipio",
        "sigla_uf",
        "rede",
        "alfabetizado",
        "proficiencia",
    )
    population = materialize(with_state(students, dimension).select(*columns))
    sample_size = ceil(col("group_size") / downsample_factor)
    sampled = sample_per_group(
        population, STRATUM_COLUMNS, STUDENTS.key, sample_size, seed
    )
    return sampled.select(
        *columns, (col("group_size") / sample_size).alias("sample_weight")
    )
