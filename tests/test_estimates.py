"""Accuracy tests for sketches, samples and models, which have no exact expected result."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when

from cartilha.catalog import QUERIES
from cartilha.layers import open_silver
from cartilha.models.imputation import impute_scores
from cartilha.models.outlook import forecast_rates, predict_miss_probabilities
from cartilha.models.profiles import cluster_profiles
from cartilha.schema import LEVEL_COLUMNS, PARTICIPATION, RATE, RESULT_KEY
from cartilha.silver.tables import snapshot_versions
from tests.support.rows import make_dataframe, make_row, write_tables
from tests.support.spark import values
from tests.support.sql import assert_same_rows, query_sql_definition, select


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def _join_with_expected(actual_df, expected, join_keys):
    """Join actual and expected rows, asserting a non-empty, one-to-one match."""
    actual_pdf = actual_df.toArrow().to_pandas()
    expected_pdf = expected.to_pandas()
    joined = actual_pdf.merge(
        expected_pdf, on=list(join_keys), suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(joined) == len(actual_pdf) == len(expected_pdf) > 0
    return joined


def _rms(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_sql = """
        SELECT ano, if(grouping(sigla_uf) = 1, 'brasil', 'uf') AS level, sigla_uf, count(*) AS bronze_rows,
            count(DISTINCT nullif(id_aluno, '')) AS students, count(DISTINCT nullif(id_escola, '')) AS schools
        FROM student_versions LEFT JOIN dim_municipio USING (id_municipio) GROUP BY ano, ROLLUP (sigla_uf)
    """
    estimates_df = QUERIES["approx_distinct_students"](spark, tables)
    joined = _join_with_expected(
        estimates_df, select(tables, exact_sql), ("ano", "level", "sigla_uf")
    )
    assert (joined.bronze_rows == joined.bronze_rows_true).all()
    for column in ("students", "schools"):
        assert (
            (joined[column] - joined[f"{column}_true"]).abs()
            <= np.maximum(2, 0.05 * joined[f"{column}_true"])
        ).all()


def test_score_percentile_rank_error_is_within_one_percent(spark, tables):
    exact_sql = "SELECT ano, sigla_uf, rede, list(score) AS scores FROM placed_students WHERE score NOTNULL GROUP BY ALL"
    estimates_df = QUERIES["approx_proficiency_quantiles"](spark, tables)
    joined = _join_with_expected(
        estimates_df, select(tables, exact_sql), ("ano", "sigla_uf", "rede")
    )
    for group in joined.itertuples():
        assert group.students == len(group.scores)
        for percentile in (10, 25, 50, 75, 90):
            ranks = (
                np.flatnonzero(
                    np.sort(group.scores) == getattr(group, f"p{percentile}")
                )
                + 1
            )
            assert (
                np.abs(ranks - percentile / 100 * group.students).min()
                <= 0.01 * group.students + 1
            )


def test_bands_split_at_cutoff_and_include_outliers(spark, tmp_path):
    students = [
        make_row(id_aluno=score, proficiencia=score)
        for score in ("742.99", "743", "1e30")
    ]
    bands = values(
        QUERIES["proficiency_bands"](spark, write_tables(tmp_path, alunos=students)),
        "band_start",
    )
    assert bands == [718, 743, pytest.approx(1e30)]


def test_stratified_sample_covers_all_strata_and_is_representative(spark, tables):
    sample_df = QUERIES["stratified_student_sample"](spark, tables)
    strata_columns = ("ano", "sigla_uf", "rede")
    counts_df = sample_df.groupBy(*strata_columns).agg(
        count_distinct(struct("id_aluno")).alias("drawn"),
        F.sum("sample_weight").alias("size"),
    )
    strata_sql = "SELECT ano, sigla_uf, rede, (count(*) + 9) // 10 AS drawn, count(*)::DOUBLE AS size FROM placed_students"
    assert_same_rows(counts_df, select(tables, f"{strata_sql} GROUP BY ALL"))
    sample_pdf = sample_df.toArrow().to_pandas()
    population_rate = select(
        tables, "SELECT avg((alfabetizado = 'Sim')::INTEGER) FROM silver_alunos"
    )[0][0].as_py()
    estimated_rate = np.average(
        sample_pdf.alfabetizado == "Sim", weights=sample_pdf.sample_weight
    )
    assert abs(estimated_rate - population_rate) <= 2 / math.sqrt(len(sample_pdf))


def test_bootstrap_margins_match_linearised_standard_error(spark, data_root):
    linearised_sql = """
        WITH schools AS (
            SELECT ano, sigla_uf, sum(weight) AS w, sum(weight * (score >= 743)::INTEGER) AS y FROM placed_students
            WHERE weight NOTNULL AND id_municipio NOTNULL AND id_escola NOTNULL
            GROUP BY ano, sigla_uf, id_municipio, id_escola
        )
        SELECT ano, sigla_uf, count(*) AS schools, 100 * avg(r) AS rate, 100 * sqrt(sum((y - r * w) ** 2)) / sum(w) AS s
        FROM (
            SELECT *, sum(y) OVER state / sum(w) OVER state AS r
            FROM schools WINDOW state AS (PARTITION BY ano, sigla_uf)
        )
        GROUP BY ALL
    """
    tables = str(data_root / "sf0.1")
    joined = _join_with_expected(
        QUERIES["bootstrap_rate_intervals"](spark, tables),
        select(tables, linearised_sql),
        ("ano", "sigla_uf"),
    )
    assert (joined.schools == joined.schools_true).all() and np.allclose(
        joined.rate, joined.rate_true
    )
    assert (joined.std_error.isna() == (joined.schools == 1)).all()
    large_groups = joined[joined.schools >= 30]
    assert (
        len(large_groups) > 10
        and (large_groups.std_error / large_groups.s).between(0.7, 1.3).all()
    )
    for margin in (
        large_groups.rate - large_groups.ci_low,
        large_groups.ci_high - large_groups.rate,
    ):
        assert (margin / large_groups.s).between(1, 3.5).all()


def _invert_rates_for_year(df, year):
    return df.withColumn(
        RATE, when(col("ano") == year, 100 - col(RATE)).otherwise(col(RATE))
    )


def test_backtest_beats_previous_rate_baseline_without_data_leakage(spark, tables):
    baseline_sql = """
        SELECT id_municipio, serie, rede, list(taxa_alfabetizacao ORDER BY ano DESC)[2] AS previous
        FROM usable_results WHERE ano BETWEEN 2023 AND 2030
        GROUP BY id_municipio, serie, rede QUALIFY count(*) > 1 AND max(ano) = max(max(ano)) OVER ()
    """
    results_df = open_silver(spark, tables).read("municipio")
    forecast_df = forecast_rates(results_df)
    joined = _join_with_expected(
        forecast_df, select(tables, baseline_sql), RESULT_KEY[1:]
    )
    assert (joined.previous == joined.previous_true).all() and joined.forecast.between(
        0, 100
    ).all()
    assert _rms(joined.backtest - joined.actual) <= 0.98 * _rms(
        joined.previous - joined.actual
    )
    perturbed_forecast_df = forecast_rates(
        _invert_rates_for_year(results_df, int(joined.test_year[0]))
    )
    assert_same_rows(
        perturbed_forecast_df.drop("actual", "forecast"),
        forecast_df.drop("actual", "forecast"),
    )


def test_clusters_are_compact_and_deterministic(spark, tables):
    results_df = open_silver(spark, tables).read("municipio")
    clusters_df = cluster_profiles(results_df)
    complete_profiles_sql = f"SELECT * FROM silver_municipio WHERE abs({' + '.join(LEVEL_COLUMNS)} - 100) <= 0.5"
    joined = _join_with_expected(
        clusters_df, select(tables, complete_profiles_sql), RESULT_KEY
    )
    points = joined[list(LEVEL_COLUMNS)].to_numpy()
    centroids = joined.groupby("cluster")[list(LEVEL_COLUMNS)].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(centroids) == 5 and np.allclose(
        joined.distance, distances[np.arange(len(joined)), joined.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == joined.cluster) >= 0.95
    assert np.sum(joined.distance**2) <= 0.4 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    assert_same_rows(cluster_profiles(results_df.repartition(5)), clusters_df)


def test_imputed_scores_beat_global_mean_baseline(spark, tables):
    imputed_df = QUERIES["impute_missing_proficiency"](spark, tables)
    joined = _join_with_expected(
        imputed_df, query_sql_definition(tables, "placed_students"), ("ano", "id_aluno")
    )
    assert joined.observed.equals(joined.score) and joined.estimate.notna().all()
    assert joined.completed.equals(joined.score.fillna(joined.estimate))
    scored = joined.dropna(subset="score")
    assert _rms(scored.estimate - scored.score) <= 0.95 * scored.score.std(ddof=0)


def test_imputation_excludes_students_own_score(spark):
    def compute_estimates(*scores):
        rows = [
            make_row(id_aluno=str(n), proficiencia=score, id_escola=None)
            for n, score in enumerate(scores)
        ]
        imputed_df = impute_scores(
            snapshot_versions(make_dataframe(spark, "alunos", rows))
        )
        return [estimate for _, estimate in values(imputed_df, "id_aluno", "estimate")]

    assert (
        compute_estimates("500.1", "700.3", "810.7")[0]
        == compute_estimates("999.9", "700.3", "810.7")[0]
    )
    assert compute_estimates("600", None) == [None, 600]


def test_injected_anomalies_are_flagged_with_expected_reasons(spark, tmp_path):
    results = [
        make_row(ano=y, id_municipio=str(n), **{RATE: str(55 + n % 10)})
        for n in range(40)
        for y in (2024, 2025)
    ]
    anomalies = {
        "1": {RATE: "140"},
        "2": {RATE: "5"},
        "3": {LEVEL_COLUMNS[0]: "30"},
        "4": {PARTICIPATION: "20"},
    }
    results = [
        row | anomalies.get(row["id_municipio"], {}) if row["ano"] == 2025 else row
        for row in results
    ]
    below_cutoff = [
        make_row(id_municipio="5", id_aluno=str(n), proficiencia="600")
        for n in range(100)
    ]
    tables = write_tables(
        tmp_path, municipio=results, meta_municipio=results, alunos=below_cutoff
    )
    assert values(
        QUERIES["anomalous_municipal_results"](spark, tables), "id_municipio", "reasons"
    ) == [
        ("0000001", "impossible_rate"),
        ("0000002", "jump_from_history,contradicts_levels"),
        ("0000003", "levels_do_not_add_up"),
        ("0000004", "implausible_participation"),
        ("0000005", "contradicts_microdata"),
    ]


def test_small_peer_group_falls_back_to_all_results_or_reports_too_few_peers(
    spark, tmp_path
):
    def get_anomaly_reasons(name, results):
        tables = write_tables(
            tmp_path / name, municipio=results, meta_municipio=results
        )
        return values(
            QUERIES["anomalous_municipal_results"](spark, tables), "ano", "reasons"
        )

    baseline_rows = [
        make_row(ano=year, id_municipio=str(n))
        for n in range(12)
        for year in (2024, 2025)
    ]
    row_without_peers = make_row(ano=2026, id_municipio="1", **{RATE: "5"})
    assert get_anomaly_reasons("many", [*baseline_rows, row_without_peers]) == [
        (2026, "jump_from_history,contradicts_levels")
    ]
    assert get_anomaly_reasons("one", [row_without_peers]) == [
        (2026, "too_few_peers_to_judge")
    ]


def test_clustering_warns_when_not_converged(spark, tables):
    with pytest.warns(RuntimeWarning, match="not converged in 1 "):
        cluster_profiles(
            open_silver(spark, tables).read("municipio"), most_iterations=1
        )
