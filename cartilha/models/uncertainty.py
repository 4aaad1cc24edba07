"""Bootstrap confidence intervals and empirical Bayes shrinkage for small-sample estimates."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    percentile,
    sequence,
    stddev,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from cartilha.analytics.microdata import weighted_totals
from cartilha.functions.indicators import is_assessed, is_scored, percent
from cartilha.operators.frames import make_struct
from cartilha.operators.joins import join_lookup
from cartilha.silver.tables import with_state
from cartilha.sources.storage import materialize

# CDF thresholds that map a uniform 64-bit hash to a Poisson count with mean 1.
_POISSON_THRESHOLDS = [
    int(probability * 2**64) - 2**63
    for probability in accumulate(1 / (math.e * math.factorial(k)) for k in range(12))
]


def rate_intervals(
    students: DataFrame, dimension: DataFrame, num_resamples: int = 400, seed: int = 0
) -> DataFrame:
    """Return each state's weighted literacy rate with a bootstrap standard error and 95% confidence interval.

    Outcomes are correlated within a school, so whole schools are resampled. Each school gets a hash-derived
    Poisson weight per resample. This Poisson bootstrap samples with replacement without needing a list
    of each state's schools, and is deterministic across runs.
    """
    state_key = ("ano", "sigla_uf")
    school_key = ("ano", "id_municipio", "id_escola")
    schools = (
        students.filter(is_assessed())
        .dropna(subset=school_key[1:])
        .groupBy(*school_key)
        .agg(*weighted_totals())
    )
    # Resample 0 is the original sample.
    is_original = col("resample") == 0
    poisson_count = sum(
        (col("ticket") >= threshold).cast("int") for threshold in _POISSON_THRESHOLDS
    )
    multiplier = col("times")
    rates = (
        with_state(schools, dimension)
        .withColumn("ticket", xxhash64(lit(seed), *school_key))
        # Repartition first: Spark sizes tasks by their input and cannot know that each row explodes into hundreds.
        .repartition(students.sparkSession.sparkContext.defaultParallelism, "ticket")
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("ticket", xxhash64("ticket", "resample"))
        .withColumn("times", when(is_original, 1).otherwise(poisson_count))
        .groupBy(*state_key, "resample")
        .agg(
            count("*").alias("schools"),
            percent(
                F.sum(multiplier * col("literate_weight")),
                F.sum(multiplier * col("weight_sum")),
            ).alias("rate"),
        )
    )
    resampled_rate = when(~is_original & (col("schools") > 1), col("rate"))
    ci_bounds = percentile(resampled_rate, [0.025, 0.975])
    return rates.groupBy(*state_key).agg(
        F.max("schools").alias("schools"),
        F.max(when(is_original, col("rate"))).alias("rate"),
        stddev(resampled_rate).alias("std_error"),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def _reliability(prior_variance: Column, sample_size: Column) -> Column:
    """Return the weight of a municipality's own mean. The ``noise`` column is the within-municipality variance."""
    return try_divide(prior_variance, prior_variance + col("noise") / sample_size)


def _refit_prior(prior: Column, _: Column) -> Column:
    """Run one expectation-maximisation step for the ``mean`` and variance (``spread``) of the true municipal means."""

    def accumulate_moments(acc: Column, group: Column) -> Column:
        share = group["members"] / col("municipalities")
        weight = _reliability(prior["spread"], group["students"])
        offset = group["mean"] - prior["mean"]
        second_moment = (
            weight**2 * (group["variance"] + offset**2)
            + weight * col("noise") / group["students"]
        )
        return make_struct(
            first=acc["first"] + share * weight * offset,
            second=acc["second"] + share * second_moment,
        )

    def update_prior(moments: Column) -> Column:
        return make_struct(
            mean=prior["mean"] + moments["first"],
            spread=moments["second"] - moments["first"] ** 2,
        )

    return aggregate(
        "sizes",
        make_struct(first=lit(0.0), second=lit(0.0)),
        accumulate_moments,
        update_prior,
    )


def estimate_shrunken_means(students: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Shrink each municipality's mean score toward the year's overall mean, more strongly for smaller samples.

    Municipalities of equal size share a shrinkage factor, so the fit needs one summary per size. A year with n
    students has fewer than sqrt(2n) distinct sizes, and all iterations run on those without rescanning the data.
    """
    sample_size = col("students")
    raw_mean = col("raw_mean")
    municipality_count = col("members")
    municipalities = materialize(
        students.filter(is_scored())
        .dropna(subset=["ano", "id_municipio"])
        .groupBy("ano", "id_municipio")
        .agg(
            count("*").alias("students"),
            avg("proficiencia").alias("raw_mean"),
            (var_pop("proficiencia") * count("*")).alias("squares"),
        )
    )
    size_stats = municipalities.groupBy("ano", "students").agg(
        count("*").alias("members"),
        avg(raw_mean).alias("mean"),
        var_pop(raw_mean).alias("variance"),
    )
    year_stats = municipalities.groupBy("ano").agg(
        count("*").alias("municipalities"),
        try_divide(F.sum("squares"), F.sum(sample_size - 1)).alias("noise"),
        make_struct(mean=avg(raw_mean), spread=var_pop(raw_mean)).alias("prior"),
    )
    size_groups = array_sort(
        collect_list(struct(sample_size, municipality_count, "mean", "variance"))
    ).alias("sizes")
    fitted = (
        year_stats.join(size_stats.groupBy("ano").agg(size_groups), "ano")
        .withColumn(
            "prior",
            aggregate(array_repeat(lit(0), num_iterations - 1), "prior", _refit_prior),
        )
        .select("ano", "noise", "prior.*")
    )
    posterior_mean = col("mean") + _reliability(col("spread"), sample_size) * (
        raw_mean - col("mean")
    )
    shrunk_mean = (
        when(col("noise") > 0, posterior_mean).otherwise(raw_mean).alias("shrunk_mean")
    )
    return join_lookup(municipalities, fitted, ["ano"]).select(
        "ano", "id_municipio", sample_size, raw_mean, shrunk_mean
    )
