"""Adjustments for student non-response and test booklet effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cartilha.functions.indicators import is_assessed, is_scored
from cartilha.operators.joins import join_lookup
from cartilha.operators.two_way import fit_two_way_terms
from cartilha.schema import NETWORK_YEAR_KEY


def rake_weights(students: DataFrame, passes: int = 10) -> DataFrame:
    """Rake the weights of assessed students to match enrolment totals by municipality and by network."""
    base_weight = col("base_weight")
    enrolled = col("enrolled")
    cells = (
        students.dropna(subset=NETWORK_YEAR_KEY)
        .groupBy(*NETWORK_YEAR_KEY)
        .agg(
            count("*").alias("enrolled"),
            F.sum(when(is_assessed(), col("peso_aluno"))).alias("base_weight"),
        )
        .filter(base_weight.isNotNull())
    )
    raked = fit_two_way_terms(
        cells,
        ("id_municipio", "ano"),
        ("ano", "rede"),
        start=1.0,
        row_step=lambda group_sum: group_sum(enrolled)
        / group_sum(base_weight * col("column_term")),
        column_step=lambda group_sum: group_sum(enrolled)
        / group_sum(base_weight * col("row_term")),
        passes=passes,
    )
    factor = col("row_term") * col("column_term")
    return raked.select(
        *NETWORK_YEAR_KEY,
        enrolled,
        base_weight,
        (base_weight * factor).alias("raked_weight"),
        factor.alias("factor"),
    )


def estimate_booklet_means(students: DataFrame, passes: int = 10) -> DataFrame:
    """Return each booklet's mean score, both raw and adjusted for school effects.

    Within each year, a score is modelled as a school effect plus a booklet effect.
    """
    cell_size = col("size")
    score_sum = col("points")
    cell_key = ("ano", "id_escola", "caderno")
    cells = (
        students.filter(is_scored())
        .dropna(subset=cell_key)
        .groupBy(*cell_key)
        .agg(count("*").alias("size"), F.sum("proficiencia").alias("points"))
    )
    fitted = fit_two_way_terms(
        cells,
        ("id_escola", "ano"),
        ("ano", "caderno"),
        start=0.0,
        row_step=lambda group_sum: group_sum(score_sum - cell_size * col("column_term"))
        / group_sum(cell_size),
        column_step=lambda group_sum: group_sum(score_sum - cell_size * col("row_term"))
        / group_sum(cell_size),
        passes=passes,
    )
    mean_score = F.sum(score_sum) / F.sum(cell_size)
    booklets = fitted.groupBy("ano", "caderno").agg(
        F.sum(cell_size).alias("students"),
        mean_score.alias("raw_mean"),
        F.max("column_term").alias("effect"),
    )
    adjusted_mean = (col("year_mean") + col("effect")).alias("adjusted_mean")
    year_means = fitted.groupBy("ano").agg(mean_score.alias("year_mean"))
    return join_lookup(booklets, year_means, ["ano"]).select(
        "ano", "caderno", "students", "raw_mean", adjusted_mean
    )
