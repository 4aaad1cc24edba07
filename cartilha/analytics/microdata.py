"""Metrics computed from student-level microdata.

The data can be heavily skewed toward one municipality, so student rows are pre-aggregated before any
shuffle by location. The dimension is joined either after aggregation or through a skew-safe lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    grouping,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cartilha.functions.indicators import (
    is_assessed,
    is_present,
    is_scored,
    is_yes,
    percent,
    reaches_cutoff,
)
from cartilha.schema import (
    LITERACY_CUTOFF,
    NETWORK_YEAR_KEY,
    PARTICIPATION,
    RATE,
    RESULT_KEY,
)
from cartilha.silver.tables import with_derived_regions, with_location, with_state

BAND_WIDTH = 25


def weighted_totals() -> list[Column]:
    """Return additive aggregate expressions over assessed students, suitable for rollups."""
    weight = when(is_assessed(), col("peso_aluno"))
    return [
        count(weight).alias("assessed"),
        F.sum(weight).alias("weight_sum"),
        F.sum(weight * reaches_cutoff().cast("int")).alias("literate_weight"),
        F.sum(weight * col("proficiencia")).alias("score_weight"),
    ]


def _with_weighted_estimates(totals: DataFrame) -> DataFrame:
    estimates = {
        "weighted_rate": percent(col("literate_weight"), col("weight_sum")),
        "weighted_mean": col("score_weight") / col("weight_sum"),
    }
    return totals.withColumns(estimates).drop("literate_weight", "score_weight")


def compute_weighted_rates(students: DataFrame) -> DataFrame:
    """Compute the literacy rate and mean score per municipal series and year from scores and sampling weights."""
    return _with_weighted_estimates(
        students.groupBy(*RESULT_KEY).agg(
            count("*").alias("students"), *weighted_totals()
        )
    )


def reconcile_with_published(students: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile published and microdata rates, flagging differences above two worst-case standard errors."""
    published_rate = col("published_rate")
    microdata_rate = col("microdata_rate")
    tolerance = try_divide(lit(100), sqrt("assessed")) + 1e-6
    match_status = (
        when(published_rate.isNull() & microdata_rate.isNull(), "no_rate")
        .when(microdata_rate.isNull(), "only_published")
        .when(published_rate.isNull(), "only_microdata")
        .when(F.abs(published_rate - microdata_rate) > tolerance, "differs")
        .otherwise("agrees")
    )
    microdata = compute_weighted_rates(students).select(
        *RESULT_KEY, col("weighted_rate").alias("microdata_rate"), "assessed"
    )
    return (
        results.select(*RESULT_KEY, col(RATE).alias("published_rate"))
        .join(microdata, list(RESULT_KEY), "full")
        .dropna(subset=RESULT_KEY)
        .fillna(0, ["assessed"])
        .withColumn("verdict", match_status)
    )


def roll_up_by_geography(students: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up yearly counts and weighted estimates to state, region and national level."""
    municipal_totals = students.groupBy("ano", "id_municipio").agg(
        count("*").alias("students"),
        count_if(is_present()).alias("present"),
        *weighted_totals(),
    )
    group_columns = ["ano", "regiao", "sigla_uf"]
    level = (
        when(grouping("regiao") == 1, "brasil")
        .when(grouping("sigla_uf") == 1, "regiao")
        .otherwise("uf")
    )
    measures = ("students", "present", "weight_sum", "literate_weight", "score_weight")
    totals = (
        with_location(
            municipal_totals, with_derived_regions(dimension), "regiao", "sigla_uf"
        )
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            level.alias("level"),
            *(F.sum(c).alias(c) for c in measures),
            count("id_municipio").alias("municipalities"),
        )
    )
    totals = totals.select(
        "ano", "level", "regiao", "sigla_uf", *measures, "municipalities"
    )
    return _with_weighted_estimates(totals).drop("weight_sum")


def build_participation_funnel(students: DataFrame, targets: DataFrame) -> DataFrame:
    """Count students at each stage from enrolled to literate, joined to the network's published participation rate."""
    is_filled = is_present() & is_yes("preenchimento_caderno")
    funnel = students.groupBy(*NETWORK_YEAR_KEY).agg(
        count("*").alias("enrolled"),
        count_if(is_present()).alias("present"),
        count_if(is_filled).alias("filled"),
        count_if(is_filled & is_scored()).alias("scored"),
        count_if(is_filled & reaches_cutoff()).alias("literate"),
        percent(count_if(is_present()), count("*")).alias("participation_pct"),
    )
    published = targets.select(
        *NETWORK_YEAR_KEY, col(PARTICIPATION).alias("published_pct")
    )
    return funnel.join(published, list(NETWORK_YEAR_KEY), "left")


def compute_score_bands(
    students: DataFrame, dimension: DataFrame, width: int = BAND_WIDTH
) -> DataFrame:
    """Compute a weighted score histogram per year and state, with bands aligned to the literacy cutoff."""
    band_offset = (col("proficiencia") - LITERACY_CUTOFF) / width
    # Spark's floor returns a long, which an extreme score would overflow. Doubles that large are already integral.
    band = LITERACY_CUTOFF + width * when(
        F.abs(band_offset) < 2**53, floor(band_offset)
    ).otherwise(band_offset)
    state_window = Window.partitionBy("ano", "sigla_uf")
    total_weight = F.sum("weight").over(state_window)
    grouped = students.filter(is_assessed()).groupBy(
        "ano", "id_municipio", band.alias("band_start")
    )
    return (
        with_location(
            grouped.agg(count("*").alias("size"), F.sum("peso_aluno").alias("part")),
            dimension,
            "sigla_uf",
        )
        .groupBy("ano", "sigla_uf", "band_start")
        .agg(F.sum("size").alias("students"), F.sum("part").alias("weight"))
        .withColumn("share_pct", percent(col("weight"), total_weight))
        .withColumn(
            "at_or_above_pct",
            percent(
                F.sum("weight").over(state_window.orderBy(desc("band_start"))),
                total_weight,
            ),
        )
        .drop("weight")
    )


def compute_variance_by_level(students: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute total, within-municipality and within-school score variance per year and state."""
    school_key = ["ano", "sigla_uf", "id_municipio", "id_escola"]
    depth = 2 - grouping("id_municipio") - grouping("id_escola")
    group_stats = (
        with_state(
            students.filter(is_scored()).dropna(subset=school_key[2:]), dimension
        )
        .groupingSets([school_key[:2], school_key[:3], school_key], *school_key)
        .agg(
            depth.alias("depth"),
            count("*").alias("size"),
            var_pop("proficiencia").alias("variance"),
        )
    )
    is_state, is_municipality, is_school = (col("depth") == level for level in range(3))
    student_count = F.sum(when(is_state, col("size")))

    def pooled_variance(is_level: Column) -> Column:
        return F.sum(when(is_level, col("size") * col("variance"))) / student_count

    return group_stats.groupBy("ano", "sigla_uf").agg(
        student_count.alias("students"),
        count_if(is_municipality).alias("municipalities"),
        count_if(is_school).alias("schools"),
        pooled_variance(is_state).alias("var_total"),
        pooled_variance(is_municipality).alias("var_within_municipality"),
        pooled_variance(is_school).alias("var_within_school"),
    )
