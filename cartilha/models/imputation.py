"""Imputation of missing student scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from cartilha.functions.indicators import is_present
from cartilha.operators.joins import LookupTable, join_lookup
from cartilha.schema import STUDENTS
from cartilha.session import map_concurrently
from cartilha.sources.storage import materialize, materialize_with_metrics

# Pseudo-count, in students, used to shrink a group's mean toward its prior mean. It is fixed
# rather than fitted, because a fitted value would leak each student's own score into their estimate.
PRIOR_STUDENTS = 10

_GROUP_KEYS = {
    "cohort": ("ano", "serie"),
    "network": ("rede",),
    "municipality": ("id_municipio",),
    "school": ("id_municipio", "id_escola"),
}
# All students in a class belong to the same groups.
_CLASS_KEY = ("ano", "id_municipio", "id_escola", "serie", "rede")


def _group_totals(students: DataFrame) -> DataFrame:
    """Return one row per class with the count and sum of observed scores, overall and for each of its groups."""

    def build_totals(name: str) -> list[Column]:
        return [F.sum(metric).alias(f"{name}_{metric}") for metric in ("size", "sum")]

    per_class = students.groupBy(*_CLASS_KEY).agg(
        F.count("observed").alias("size"), F.sum("observed").alias("sum")
    )
    classes, (count, score_sum) = materialize_with_metrics(
        per_class.fillna(0, ["sum"]), *build_totals("all")
    )

    def build_group_lookup(name: str) -> LookupTable:
        return LookupTable(
            classes.groupBy(*_GROUP_KEYS[name]).agg(*build_totals(name)),
            _GROUP_KEYS[name],
            match_nulls=True,
        )

    enriched = classes.select(
        *_CLASS_KEY,
        lit(count or 0).alias("all_size"),
        lit(score_sum or 0.0).alias("all_sum"),
    )
    for lookup in map_concurrently(
        students.sparkSession, build_group_lookup, _GROUP_KEYS
    ).values():
        enriched = lookup.join(enriched)
    return enriched


def impute_scores(students: DataFrame) -> DataFrame:
    """Return each student's leave-one-out ``estimate`` and ``completed`` score (observed, or else estimated).

    The school mean is shrunk toward a prior built from the network and municipality means, then adjusted
    by the cohort's (year and grade) offset from the overall mean. Every mean excludes the student's own
    score, so the error on observed scores is an out-of-sample measure of the error on missing ones.
    """
    observed = col("observed")
    score = when(is_present(), col("proficiencia")).alias("observed")
    student_scores = materialize(students.select("id_aluno", *_CLASS_KEY, score))
    enriched = join_lookup(
        student_scores, _group_totals(student_scores), _CLASS_KEY, match_nulls=True
    )

    def leave_one_out_mean(name: str, prior_mean: Column | None = None) -> Column:
        score_sum = col(f"{name}_sum") - coalesce(observed, lit(0.0))
        count = col(f"{name}_size") - observed.isNotNull().cast("int")
        if prior_mean is None:
            return try_divide(score_sum, count)
        return (score_sum + PRIOR_STUDENTS * prior_mean) / (count + PRIOR_STUDENTS)

    overall = leave_one_out_mean("all")
    school_prior = (
        leave_one_out_mean("municipality", overall)
        + leave_one_out_mean("network", overall)
        - overall
    )
    estimate = (
        leave_one_out_mean("school", school_prior)
        + leave_one_out_mean("cohort", overall)
        - overall
    )
    # Round away floating-point noise caused by summation order and by subtracting the student's own score.
    estimated = enriched.select(
        *STUDENTS.key, observed, F.round(estimate, 6).alias("estimate")
    )
    return estimated.withColumn("completed", coalesce(observed, "estimate"))
