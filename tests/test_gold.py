from __future__ import annotations

import csv
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartilha.gold import build
from cartilha.gold.products import INDICATOR, MONITOR, PRODUCTS, GoldView
from cartilha.gold.refresh import refresh_monitor
from cartilha.schema import EVENTS, RATE
from cartilha.silver.build import rebuild_silver
from cartilha.silver.tables import SilverView, event_versions
from cartilha.sources.dataset import Dataset
from cartilha.sources.lake import Lake
from cartilha.sources.storage import move
from tests.support.rows import (
    timestamp_at,
    make_event,
    make_dataframe,
    make_row,
    write_tables,
)
from tests.support.sample import (
    AGUADA,
    BREJO,
    CEDRO,
    DUNAS,
    GOLD_ROW_COUNTS,
    sample_tables,
)
from tests.support.spark import (
    SimulatedCrash,
    list_data_files,
    plan_of,
    settings,
    stopping_at,
    values,
)
from tests.support.sql import assert_same_rows


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("gold")
    lake = Lake(spark, str(folder / "lake"))
    rebuild_silver(
        lake, Dataset(spark, write_tables(folder / "bronze", **sample_tables()))
    )
    assert build.rebuild_gold(lake) == GOLD_ROW_COUNTS
    return lake


def test_indicator_on_sample_data(sample):
    indicator_df = sample.gold.read(INDICATOR)
    assert values(
        indicator_df,
        "id_municipio",
        "ano",
        RATE,
        "meta_ano",
        "gap_meta_pp",
        "status_meta",
    ) == [
        (AGUADA, 2024, 60, 60, 0, "ATINGIDA"),
        (AGUADA, 2025, 70.5, 64, 6.5, "ATINGIDA"),
        (BREJO, 2024, 47, 50, -3, "ATENCAO"),
        (BREJO, 2025, 51.75, 55, -3.25, "CRITICO"),
        (CEDRO, 2024, 44, None, None, "SEM_META"),
        (CEDRO, 2025, 39, 40, -1, "ATENCAO"),
        (DUNAS, 2025, 81, None, None, "SEM_META"),
    ]
    row = (
        build.read_product(sample, INDICATOR)
        .filter(f"ano = 2025 AND id_municipio = '{BREJO}'")
        .first()
    )
    assert row[2:13] == (
        "Brejo Alto",
        "TO",
        "Tocantins",
        "Norte",
        "2 ano",
        "Municipal",
        51.75,
        745.0,
        55.0,
        3,
        90.0,
    )


def test_target_horizon_on_sample_data(sample):
    horizon_df = sample.gold.read("meta_resultado_municipio")
    actual = values(
        horizon_df, "ano_meta", "id_municipio", "meta", "gap_meta_pp", "status_meta"
    )
    assert actual[:7] == [
        (2024, AGUADA, 60, 0, "ATINGIDA"),
        (2024, BREJO, 50, -3, "ATENCAO"),
        (2024, CEDRO, None, None, "CRITICO"),
        (2025, AGUADA, 64, 6.5, "ATINGIDA"),
        (2025, BREJO, 55, -3.25, "CRITICO"),
        (2025, CEDRO, 40, -1, "ATENCAO"),
        (2026, AGUADA, 68, None, "AGUARDANDO_RESULTADO"),
    ]
    assert {row[3:] for row in actual[7:]} == {
        (None, "AGUARDANDO_RESULTADO")
    } and actual[-1][:3] == (2030, CEDRO, 80)


def test_year_over_year_change_on_sample_data(sample):
    yoy_df = sample.gold.read("evolucao_municipio")
    assert values(
        yoy_df, "ano", "id_municipio", "taxa_ano_anterior", "variacao_anual_pp"
    ) == [
        *((2024, code, None, None) for code in (AGUADA, BREJO, CEDRO)),
        (2025, AGUADA, 60, 10.5),
        (2025, BREJO, 47, 4.75),
        (2025, CEDRO, 44, -5),
        (2025, DUNAS, None, None),
    ]


def test_state_summary_on_sample_data(sample):
    assert values(
        sample.gold.read("resumo_uf"),
        "ano",
        "sigla_uf",
        RATE,
        "meta_ano",
        "gap_meta_pp",
    ) == [
        (2024, "SE", 44, 42.5, 1.5),
        (2024, "TO", 55, 56, -1),
        (2025, "SE", 58, None, None),
        (2025, "TO", 62, None, None),
    ]


def test_monitor_on_sample_data(sample):
    metric_columns = (
        "alunos_recebidos",
        "alunos_presentes",
        "taxa_alfabetizacao_amostra",
        "media_proficiencia",
    )
    assert values(
        sample.gold.read(MONITOR), "ano", "id_municipio", *metric_columns
    ) == [
        (2024, AGUADA, 4, 3, 66.67, 747.67),
        (2025, AGUADA, 2, 2, 100, 775),
        (2025, BREJO, 5, 4, 25, 709.5),
        (2025, CEDRO, 1, 0, None, None),
    ]


def test_indicator_avoids_redundant_shuffle_after_deduplication(
    spark, data_root, nothing_is_small
):
    plan = plan_of(
        GoldView(SilverView(Dataset(spark, str(data_root / "sf0.001")))).read(INDICATOR)
    )
    assert plan.count(") Exchange") == 5


def test_products_exclude_student_and_school_ids(sample):
    assert not {"id_aluno", "id_escola"} & {
        column for name in PRODUCTS for column in sample.gold.read(name).columns
    }


def test_export_overwrites_previous_export_with_self_contained_snappy_files(sample):
    assert build.export_indicator(sample, sample.gold) == 7

    def crash_before_second_rename(spark, source, target):
        if target.endswith("latest"):
            raise SimulatedCrash
        move(spark, source, target)

    with patch(
        "cartilha.sources.storage.move", crash_before_second_rename
    ), pytest.raises(SimulatedCrash):
        build.export_indicator(sample, sample.gold)
    assert (
        build.export_table(sample).read().count()
        == build.export_indicator(sample, sample.gold)
        == 7
    )
    footers = [
        pq.read_metadata(file)
        for file in list_data_files(build.export_table(sample).path)
    ]
    assert sum(footer.num_rows for footer in footers) == 7
    assert {footer.row_group(0).column(0).compression for footer in footers} == {
        "SNAPPY"
    }
    assert all(
        footer.schema.names == build.read_product(sample, INDICATOR).columns
        for footer in footers
    )


def test_preview_is_globally_sorted_across_files(spark, sample):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        build.write_preview(sample)
    files = sorted(list_data_files(sample.path(build.PREVIEW_PATH)))
    rows = [
        row
        for file in files
        for row in csv.DictReader(Path(file).read_text().splitlines())
    ]
    sort_keys = [
        (int(row["ano"]), row["sigla_uf"], row["nome_municipio"]) for row in rows
    ]
    assert len(files) > 1 and len(sort_keys) == 7 and sort_keys == sorted(sort_keys)
    numbered_rows = values(build.read_preview(sample), "line_no", *build.PREVIEW_ORDER)
    assert numbered_rows == [
        (line_no, *key) for line_no, key in enumerate(sort_keys, start=1)
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_incremental_refresh_matches_full_rebuild(spark, lake, tmp_path, stopped):
    students = [
        make_row(id_aluno="moves", rede=None),
        make_row(id_aluno="stays"),
        make_row(id_aluno="other"),
        make_row(ano=2024),
    ]
    rebuild_silver(
        lake,
        Dataset(spark, write_tables(tmp_path / "bronze", alunos=students)),
        PRODUCTS[MONITOR].inputs,
    )
    build.write_product(lake, lake.silver, MONITOR)
    original_files = list_data_files(build.gold_table(lake, MONITOR).path)
    events = [
        make_event("1", id_aluno="moves", rede="Estadual"),
        make_event("2", id_aluno="stays", presenca="nao"),
        make_event("3", ano=2024, _ingested_at=timestamp_at(days=-1)),
    ]
    versions_df = event_versions(make_dataframe(spark, EVENTS, events))

    if stopped:
        with stopping_at("cartilha.silver.upsert.Merge.apply"):
            refresh_monitor(lake, versions_df)
        refresh_monitor(lake, versions_df)
    else:
        changes = values(
            refresh_monitor(lake, versions_df),
            "rede",
            "action",
            "alunos_recebidos",
            "alunos_presentes",
        )
        assert changes == [
            (None, "delete", 0, 0),
            ("Estadual", "insert", 1, 1),
            ("Municipal", "update", 2, 1),
        ]
    assert refresh_monitor(lake, versions_df).isEmpty()
    assert_same_rows(
        build.read_product(lake, MONITOR), GoldView(lake.silver).read(MONITOR)
    )
    assert list_data_files(build.gold_table(lake, MONITOR).path) == original_files
