"""Query entry points that run each analysis against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import estimates, microdata, standings, targets
from cartilha.gold.products import INDICATOR
from cartilha.layers import open_bronze, open_gold, open_silver
from cartilha.silver.tables import DIMENSION, student_versions


def _read_silver_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return list(map(open_silver(spark, data_dir).read, names))


def _read_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_gold(spark, data_dir).read(INDICATOR)


def targets_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national, state and municipal targets in long format by year."""
    return targets.build_long_targets(open_silver(spark, data_dir))


def state_national_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state and national results with their targets for each year through 2030."""
    return targets.compare_state_national_targets(open_silver(spark, data_dir))


def target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipal targets that changed between successive yearly versions."""
    return targets.find_target_revisions(
        *_read_silver_tables(spark, data_dir, "meta_municipio")
    )


def pace_to_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's annual improvement with the pace required to meet its 2030 target."""
    return targets.pace_to_final_target(
        *_read_silver_tables(spark, data_dir, "municipio", "meta_municipio")
    )


def status_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipal results by target status per state, year and network."""
    return standings.count_by_status(_read_indicator(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions in municipal target status."""
    return standings.transitions(_read_indicator(spark, data_dir))


def worst_gaps_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten municipal results furthest below target per state and year."""
    return standings.find_worst_gaps(_read_indicator(spark, data_dir))


def persistent_critical_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that were critically below target for two or more consecutive years."""
    return standings.find_critical_streaks(_read_indicator(spark, data_dir))


def municipal_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipal rate with state and national rates, and rank it among its peers."""
    return standings.compute_benchmarks(open_silver(spark, data_dir))


def weighted_literacy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each municipality's literacy rate and mean score from weighted student microdata."""
    return microdata.compute_weighted_rates(
        *_read_silver_tables(spark, data_dir, "alunos")
    )


def microdata_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published municipal rates with rates computed from student microdata."""
    return microdata.reconcile_with_published(
        *_read_silver_tables(spark, data_dir, "alunos", "municipio")
    )


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly student results to state, region and national level."""
    return microdata.roll_up_by_geography(
        *_read_silver_tables(spark, data_dir, "alunos", DIMENSION)
    )


def participation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolled-to-literate funnel for each municipal network, with its published participation rate."""
    return microdata.build_participation_funnel(
        *_read_silver_tables(spark, data_dir, "alunos", "meta_municipio")
    )


def proficiency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's score distribution in bands aligned to the literacy cutoff."""
    return microdata.compute_score_bands(
        *_read_silver_tables(spark, data_dir, "alunos", DIMENSION)
    )


def school_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's total, within-municipality and within-school score variance."""
    return microdata.compute_variance_by_level(
        *_read_silver_tables(spark, data_dir, "alunos", DIMENSION)
    )


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and school counts per state and year directly from Bronze."""
    versions = student_versions(open_bronze(spark, data_dir))
    return estimates.estimate_distinct_counts(
        versions, *_read_silver_tables(spark, data_dir, DIMENSION)
    )


def approx_proficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per state, year and network."""
    return estimates.estimate_score_percentiles(
        *_read_silver_tables(spark, data_dir, "alunos", DIMENSION)
    )


def stratified_student_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of students, stratified by year, state and network."""
    return estimates.stratified_sample(
        *_read_silver_tables(spark, data_dir, "alunos", DIMENSION)
    )
