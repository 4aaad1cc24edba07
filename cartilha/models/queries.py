"""Query entry points that run each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartilha.gold.products import INDICATOR
from cartilha.layers import open_gold, open_silver
from cartilha.models import (
    anomalies,
    calibration,
    imputation,
    outlook,
    profiles,
    uncertainty,
)
from cartilha.silver.tables import DIMENSION


def bootstrap_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for each state's weighted literacy rate using a school-level cluster bootstrap."""
    silver = open_silver(spark, data_dir)
    return uncertainty.rate_intervals(silver.read("alunos"), silver.read(DIMENSION))


def shrunken_municipal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate municipal mean scores, shrinking those of small municipalities toward the overall mean."""
    return uncertainty.estimate_shrunken_means(
        open_silver(spark, data_dir).read("alunos")
    )


def rake_student_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate sampling weights for student absence, by municipality and by network."""
    return calibration.rake_weights(open_silver(spark, data_dir).read("alunos"))


def booklet_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean scores across test booklets, controlling for school effects."""
    return calibration.estimate_booklet_means(
        open_silver(spark, data_dir).read("alunos")
    )


def predict_target_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipality's probability of missing its latest target, training on earlier years."""
    return outlook.predict_miss_probabilities(
        open_gold(spark, data_dir).read(INDICATOR)
    )


def forecast_municipal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's municipal literacy rates, with a backtest on the latest known year."""
    return outlook.forecast_rates(open_silver(spark, data_dir).read("municipio"))


def cluster_level_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipal results into five clusters by their distribution across the nine performance levels."""
    return profiles.cluster_profiles(open_silver(spark, data_dir).read("municipio"))


def impute_missing_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute scores for absent and unscored students from their school, municipality, grade and network."""
    return imputation.impute_scores(open_silver(spark, data_dir).read("alunos"))


def anomalous_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published results that are implausible given their history, levels, participation or microdata."""
    silver = open_silver(spark, data_dir)
    return anomalies.find_anomalous_results(
        silver.read("municipio"), silver.read("meta_municipio"), silver.read("alunos")
    )
