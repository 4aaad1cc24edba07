"""Anomaly detection for published municipal results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile,
    sqrt,
    when,
)

from cartilha.analytics.microdata import compute_weighted_rates
from cartilha.functions.indicators import is_percentage, is_level_sum_valid
from cartilha.operators.frames import matching_condition_names
from cartilha.operators.joins import join_lookup
from cartilha.schema import (
    LEVEL_COLUMNS,
    NETWORK_YEAR_KEY,
    PARTICIPATION,
    RATE,
    RESULT_KEY,
    SERIES_KEY,
)
from cartilha.sources.storage import materialize

# Conventional outlier threshold for a robust z-score, and the minimum peer group size for a meaningful score.
Z_SCORE_THRESHOLD = 3.5
MIN_PEERS = 10
# Below this participation percentage, a rate says little about the students who were absent.
MIN_PARTICIPATION = 70

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349


def _with_robust_z(
    df: DataFrame, output_col: str, value_col: str, peer_key: Sequence[str]
) -> DataFrame:
    """Add the robust z-score of ``value_col``, based on the median and IQR of each row's peer group.

    Peer groups that are too small fall back to global statistics. The score is null if there are too few rows overall.
    """
    # Rounding to 0.1 percentage points leaves at most 2,001 values, which bounds the exact percentile's memory use.
    quartiles = percentile(F.round(value_col, 1), [0.25, 0.5, 0.75])
    scale = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(1.0))
    has_enough_peers = count(value_col) >= MIN_PEERS
    stats = when(has_enough_peers, quartiles[1]).alias("_median"), when(
        has_enough_peers, scale
    ).alias("_scale")
    global_stats = df.agg(*stats).first()
    median, scale = (
        coalesce(stat, lit(global_stats[stat])) for stat in ("_median", "_scale")
    )
    z_score = when(coalesce(*peer_key).isNotNull(), (col(value_col) - median) / scale)
    return (
        join_lookup(df, df.groupBy(*peer_key).agg(*stats), peer_key)
        .withColumn(output_col, z_score)
        .drop("_median", "_scale")
    )


def find_anomalous_results(
    results: DataFrame, targets: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the results that fail a plausibility check, with their ``reasons`` and z-scores.

    Each rate is compared with the previous rate in its series (relative to how other series changed that year),
    with results that have a similar mean performance level, and with the rate computed from student microdata.
    """
    rate = col("possible_rate")
    previous_rate = lag(rate).over(Window.partitionBy(*SERIES_KEY).orderBy("ano"))
    mean_level = (
        sum(index * col(level) for index, level in enumerate(LEVEL_COLUMNS)) / 100
    )
    metrics = materialize(
        results.dropna(subset=[*RESULT_KEY, RATE])
        .withColumn("possible_rate", when(is_percentage(RATE), col(RATE)))
        .withColumn("change_pp", rate - previous_rate)
        .join(
            targets.select(*NETWORK_YEAR_KEY, PARTICIPATION),
            list(NETWORK_YEAR_KEY),
            "left",
        )
        .join(compute_weighted_rates(students), list(RESULT_KEY), "left")
        .select(
            *RESULT_KEY,
            RATE,
            PARTICIPATION,
            rate,
            "change_pp",
            when(is_level_sum_valid(), floor(mean_level * 4)).alias("level_band"),
            when(coalesce(*LEVEL_COLUMNS).isNotNull(), ~is_level_sum_valid()).alias(
                "broken_levels"
            ),
            # Divide by the maximum standard error of a percentage at this sample size, 50 / sqrt(n).
            ((rate - col("weighted_rate")) * sqrt("assessed") / 50).alias(
                "microdata_z"
            ),
        )
    )
    metrics = _with_robust_z(metrics, "history_z", "change_pp", ["ano"])
    metrics = _with_robust_z(metrics, "profile_z", "possible_rate", ["level_band"])
    checks = {
        "impossible_rate": rate.isNull(),
        "jump_from_history": F.abs("history_z") > Z_SCORE_THRESHOLD,
        "contradicts_levels": F.abs("profile_z") > Z_SCORE_THRESHOLD,
        "levels_do_not_add_up": col("broken_levels"),
        "implausible_participation": ~col(PARTICIPATION).between(
            MIN_PARTICIPATION, 100
        ),
        "contradicts_microdata": F.abs("microdata_z") > Z_SCORE_THRESHOLD,
    }
    checks["too_few_peers_to_judge"] = (
        isnotnull("change_pp") & isnull("history_z")
    ) | (isnotnull("level_band") & rate.isNotNull() & isnull("profile_z"))
    reasons = matching_condition_names(checks).alias("reasons")
    checked = metrics.select(
        *RESULT_KEY,
        RATE,
        PARTICIPATION,
        "history_z",
        "profile_z",
        "microdata_z",
        reasons,
    )
    return checked.filter(col("reasons") != "")
