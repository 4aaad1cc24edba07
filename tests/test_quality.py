"""Tests that each check detects only its own defect and that the quality gate enforces the results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from cartilha.gold.build import gold_table, rebuild_gold
from cartilha.gold.products import INDICATOR, GoldView
from cartilha.quality import gate
from cartilha.quality.backfill import backfill_student_checks, backfill_table
from cartilha.quality.checks import (
    WARNING,
    Check,
    evaluate_checks,
    standard_checks,
    target_range_checks,
)
from cartilha.schema import LEVEL_COLUMNS, PARTICIPATION, RATE
from cartilha.silver.build import rebuild_silver
from cartilha.silver.tables import SILVER_TABLES, SilverView
from cartilha.sources.dataset import Dataset
from cartilha.sources.lake import Lake
from cartilha.sources.storage import materialize
from tests.support.rows import timestamp_at, make_row, write_tables
from tests.support.sample import AGUADA, sample_tables
from tests.support.spark import values


def _update_first_row(**changes):
    return lambda rows: [rows[0] | changes, *rows[1:]]


def _increment_first_row(column, delta):
    return lambda rows: _update_first_row(**{column: rows[0][column] + delta})(rows)


# Each case injects defects into its tables together and lists the expected failed checks with their counts.
DEFECTS = {
    "within the bounds": (
        {
            "uf": _increment_first_row(LEVEL_COLUMNS[0], 0.4),
            "meta_uf": _update_first_row(**{RATE: None, PARTICIPATION: 100.0}),
            "meta_municipio": _increment_first_row(RATE, 0.005),
            "alunos": _update_first_row(
                presenca="Ausente", proficiencia=742.9, alfabetizado="Sim"
            ),
        },
        {},
    ),
    "keys": (
        {
            "uf": lambda rows: [],
            "meta_uf": _update_first_row(rede=""),
            "meta_brasil": lambda rows: rows + rows[:1] * 2,
            "alunos": _update_first_row(id_municipio="9999999"),
            INDICATOR: lambda rows: rows + rows[:1],
        },
        {
            ("row_count", "uf"): 0,
            ("not_null_key", "meta_uf"): 1,
            ("unique_key", "meta_brasil"): 2,
            ("municipality_fk", "alunos"): 1,
            ("gold_grain", INDICATOR): 1,
        },
    ),
    "values": (
        {
            "uf": _update_first_row(**{RATE: 100.1}),
            "municipio": _increment_first_row(LEVEL_COLUMNS[0], 0.6),
            "meta_uf": _update_first_row(**{PARTICIPATION: -0.1}),
            "meta_brasil": _update_first_row(meta_alfabetizacao_2030=101.0),
            "meta_municipio": _increment_first_row(RATE, 0.02),
            "alunos": _update_first_row(
                presenca="Presente", proficiencia=742.9, alfabetizado="Sim"
            ),
            INDICATOR: _update_first_row(sigla_uf=None),
        },
        {
            ("taxa_range", "uf"): 1,
            ("level_distribution_sum", "municipio"): 1,
            ("participacao_range", "meta_uf"): 1,
            ("meta_range", "meta_brasil"): 1,
            ("cross_table_rate", "municipio"): 1,
            ("literacy_cutoff_consistency", "alunos"): 1,
            ("enrichment_complete", INDICATOR): 1,
        },
    ),
    "missing municipality": (
        {
            "dim_municipio": lambda rows: [
                row for row in rows if row["id_municipio"] != AGUADA
            ]
        },
        {
            ("municipality_fk", "municipio"): 2,
            ("municipality_fk", "meta_municipio"): 2,
            ("municipality_fk", "alunos"): 6,
        },
    ),
}


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("quality"), **sample_tables())
    )


@pytest.fixture(scope="module")
def flawless(bronze):
    silver = SilverView(bronze)
    return {name: silver.read(name).toArrow() for name in SILVER_TABLES} | {
        INDICATOR: GoldView(silver).read(INDICATOR).toArrow()
    }


@pytest.fixture
def built(lake, bronze) -> Lake:
    rebuild_silver(lake, bronze)
    rebuild_gold(lake)
    return lake


@pytest.mark.parametrize("case", DEFECTS)
def test_defects_fail_only_expected_checks(spark, flawless, case):
    defects, expected_failures = DEFECTS[case]

    def read_with_defects(name):
        table = flawless[name]
        return spark.createDataFrame(
            table.from_pylist(defects.get(name, list)(table.to_pylist()), table.schema)
        )

    layer = SimpleNamespace(read=read_with_defects)
    results = evaluate_checks(standard_checks() + target_range_checks(), layer, layer)
    assert len(results) == 35 + 3
    assert {
        (result.check_name, result.table_name): result.observed
        for result in results
        if not result.passed
    } == expected_failures


def test_gate_releases_gold_on_warning_and_blocks_on_failure(built):
    passing_check = Check("fine", "uf", "", lit(False))
    warning_check = Check("odd", "uf", "", lit(True), WARNING)
    assert gate.get_released_gold(built) is None
    summary = gate.enforce_gate(
        built, "warned", [passing_check, passing_check, warning_check]
    )
    assert (summary["status"], summary["score_pct"], summary["warnings"]) == (
        "WARN",
        66.67,
        1,
    )

    indicator = gold_table(built, INDICATOR)
    indicator.replace(
        materialize(indicator.read().withColumn("sigla_uf", lit(None).cast("string")))
    )
    with pytest.raises(
        gate.QualityFailure,
        match=r"enrichment_complete on indicador_municipio \(7 rows\)",
    ):
        gate.enforce_gate(built, "failed")
    report = built.latest_evidence("quality")
    assert (report["run_id"], report["status"], report["score_pct"]) == (
        "failed",
        "FAIL",
        97.14,
    )
    assert len(report["results"]) == 35
    assert set(values(gate.get_released_gold(built).read(INDICATOR), "sigla_uf")) == {
        "SE",
        "TO",
    }


def test_daily_checks_overwrite_only_same_day_results(built):
    for hours in (1, 25, 47):
        gate.run_daily_checks(built, timestamp_at(hours=hours))
    assert (
        values(gate.daily_results_table(built).read(), "checked_at")
        == [timestamp_at(hours=1)] * 7 + [timestamp_at(hours=47)] * 7
    )


def test_backfill_overwrites_only_recomputed_days(spark, lake, tmp_path):
    students = [
        make_row(id_aluno=str(day), _ingested_at=timestamp_at(days=day))
        for day in (0, 1)
    ]
    backfill_student_checks(
        lake, Dataset(spark, write_tables(tmp_path / "before", alunos=students))
    )
    updated_dataset = Dataset(
        spark,
        write_tables(tmp_path / "after", alunos=[*students, make_row(id_aluno="")]),
    )
    backfill_student_checks(lake, updated_dataset, [timestamp_at(days=1).date()])
    actual = values(backfill_table(lake).read(), "as_of_date", "row_count", "null_keys")
    assert actual == [
        (timestamp_at().date(), 1, 0),
        (timestamp_at(days=1).date(), 3, 1),
    ]
