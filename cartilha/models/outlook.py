"""Forecasts of municipal literacy rates and target misses from historical results."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lead,
    least,
    lit,
    struct,
)

from cartilha.analytics.targets import filter_valid_results
from cartilha.operators.joins import join_lookup
from cartilha.schema import FIRST_YEAR, LAST_YEAR, RATE, RESULT_KEY, SERIES_KEY
from cartilha.session import run_concurrently
from cartilha.sources.storage import materialize

# A small ridge penalty keeps the fit well defined when there are few examples or a constant feature.
_RIDGE_PENALTY = 1e-3
# Task completion order adds floating-point noise to a fit, so predictions are rounded to this many decimals.
_DIGITS = 6


def _with_history(results: DataFrame, *extra_next_cols: str) -> DataFrame:
    """Return each result with point-in-time features and the ``next`` result in its series as a struct.

    Rates from small samples are noisy and tend to regress to the mean. ``anchors`` holds the gap from the rate to
    its series' running mean, its municipality's running mean, and the national mean for its year, grade and network.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    municipality_window = Window.partitionBy("id_municipio").orderBy("ano")
    peer_key = ["ano", "serie", "rede"]
    history = materialize(
        results.withColumn(
            "municipal_mean", avg(RATE).over(municipality_window)
        ).select(
            *RESULT_KEY,
            RATE,
            "municipal_mean",
            avg(RATE).over(series_window).alias("series_mean"),
            lead(struct("ano", RATE, *extra_next_cols))
            .over(series_window)
            .alias("next"),
        )
    )
    history = join_lookup(
        history,
        materialize(history.groupBy(*peer_key).agg(avg(RATE).alias("peer_mean"))),
        peer_key,
    )
    mean_gaps = array(
        *(
            col(mean) - col(RATE)
            for mean in ("series_mean", "municipal_mean", "peer_mean")
        )
    )
    return history.select(*RESULT_KEY, RATE, mean_gaps.alias("anchors"), "next")


def _with_features(df: DataFrame, *extra_features: Column) -> DataFrame:
    return df.withColumn(
        "features",
        concat(
            "anchors", array(*(feature.cast("double") for feature in extra_features))
        ),
    )


def _to_training_data(examples: DataFrame, label: Column) -> DataFrame:
    return examples.select(
        array_to_vector("features").alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a column expression, to avoid sending the model object to the executors."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _predict_rates(
    train_df: DataFrame, predict_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit the change to the next rate on ``train_df`` and add the predicted rate to ``predict_df``."""
    if train_df.isEmpty():
        return predict_df.withColumn(output_col, col(RATE))
    training_data = _to_training_data(train_df, col("next")[RATE] - col(RATE))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        training_data
    )
    predicted_rate = F.round(col(RATE) + _linear_score(model), _DIGITS)
    return predict_df.withColumn(
        output_col, least(greatest(predicted_rate, lit(0.0)), lit(100.0))
    )


def forecast_rates(results: DataFrame) -> DataFrame:
    """Forecast next year's rate for each series, with a backtest that predicts the latest year from earlier years."""
    history = _with_history(
        filter_valid_results(results).filter(col("ano").between(FIRST_YEAR, LAST_YEAR))
    )
    test_year = lit(history.agg(F.max("ano")).first()[0]).cast("int")
    next_year = col("next.ano")
    history = _with_features(history, coalesce(next_year - col("ano"), lit(1)))
    backtests, forecasts = run_concurrently(
        results.sparkSession,
        lambda: _predict_rates(
            history.filter(next_year < test_year),
            history.filter(next_year == test_year),
            "backtest",
        ),
        lambda: _predict_rates(
            history.dropna(subset="next"),
            history.filter(col("ano") == test_year),
            "forecast",
        ),
    )
    return backtests.select(
        *SERIES_KEY,
        test_year.alias("test_year"),
        col(RATE).alias("previous"),
        col("next")[RATE].alias("actual"),
        "backtest",
    ).join(forecasts.select(*SERIES_KEY, "forecast"), list(SERIES_KEY))


def predict_miss_probabilities(indicator: DataFrame) -> DataFrame:
    """Predict each series' probability of missing its target in the latest year, training on earlier years."""
    year = col("next.ano")
    target = col("next.meta_ano")
    history = _with_history(filter_valid_results(indicator), "meta_ano")
    examples = _with_features(
        history.filter(target.isNotNull() & (year - 1 == col("ano"))),
        target - col(RATE),
    )
    examples = examples.withColumn("missed", col("next")[RATE] < target)
    test_year = lit(examples.agg(F.max(year)).first()[0]).cast("int")
    train_df = examples.filter(year < test_year)
    test_df = examples.filter(year == test_year)
    probability = lit(0.5)
    if not train_df.isEmpty():
        model = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
            _to_training_data(train_df, col("missed"))
        )
        probability = F.round(1 / (1 + exp(-_linear_score(model))), _DIGITS)
    return test_df.select(
        year, *SERIES_KEY, target, "missed", probability.alias("miss_probability")
    )
