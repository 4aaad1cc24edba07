"""End-to-end pipeline and CLI tests on the sample dataset."""

from __future__ import annotations

import json
from pathlib import Path
from unittest.mock import patch

import pytest

from cartilha import cli
from cartilha.analytics.queries import status_scoreboard
from cartilha.bronze.store import Bronze
from cartilha.gold.build import export_table
from cartilha.gold.products import INDICATOR, MONITOR
from cartilha.layers import create_views, open_candidate_gold, open_gold
from cartilha.plans.daily_run import DailyCycle
from cartilha.quality.gate import get_released_gold
from cartilha.schema import EVENTS, RATE
from cartilha.sources.dataset import Dataset
from cartilha.sources.lake import Lake
from tests.support.rows import timestamp_at, payload, make_row, write_tables
from tests.support.sample import (
    AGUADA,
    BREJO,
    DUNAS,
    GOLD_ROW_COUNTS,
    BRONZE_ROW_COUNTS,
    SILVER_ROW_COUNTS,
    sample_tables,
    write_drop,
)
from tests.support.spark import stopping_at, values
from tests.support.sql import assert_same_rows


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that uses the test session and returns parsed JSON output, or stderr on failure."""

    def run_cli(*args):
        with patch("cartilha.cli.build_session", return_value=spark):
            exit_code = cli.main(list(map(str, args)))
        captured = capsys.readouterr()
        return json.loads(captured.out) if exit_code == 0 else captured.err

    return run_cli


def test_interrupted_run_resumes_with_expected_row_counts(command, lake, tmp_path):
    drop = write_drop(tmp_path / "drop")
    inbox = tmp_path / "inbox"
    assert command(
        "publish", "--students", f"{drop}/alunos.csv", "--inbox", inbox, "--events", 9
    ) == {"published": 9}
    run_args = (
        "run-all",
        "--lake",
        lake.root,
        "--drop",
        drop,
        "--inbox",
        inbox,
        "--run-id",
        "demo",
    )
    for step in (
        "bronze.ingest._ledger_entries",
        "streaming.consumer.Consumer.set_aside",
        "gold.build.write_preview",
    ):
        with stopping_at(f"cartilha.{step}"):
            command(*run_args)
    manifest = command(*run_args)
    assert (manifest["status"], manifest["score_pct"], manifest["checks"]) == (
        "PASS",
        100.0,
        35,
    )
    assert list(manifest["row_counts"].values()) == [
        BRONZE_ROW_COUNTS,
        {"alunos_stream": 9},
        SILVER_ROW_COUNTS,
        GOLD_ROW_COUNTS,
    ]
    assert (
        min(manifest["storage_bytes"].values()) > 0
        and min(manifest["seconds"].values()) > 0
    )
    assert (
        lake.latest_evidence("run")
        == lake.read_json("evidence/run_demo.json")
        == manifest
    )
    assert manifest["source"] == drop and manifest["total_seconds"] == pytest.approx(
        sum(manifest["seconds"].values())
    )
    with_events_df = (
        get_released_gold(lake)
        .read("monitoramento_stream")
        .dropna(subset="ultimo_evento")
    )
    key_columns = ("ano", "id_municipio")
    assert set(values(with_events_df, *key_columns)) == set(
        values(Bronze(lake).read(EVENTS), *key_columns)
    )


def test_failed_run_writes_manifest_without_releasing_gold(command, lake, tmp_path):
    drop = write_drop(
        tmp_path / "drop", uf=[row | {RATE: "101"} for row in sample_tables()["uf"]]
    )
    assert "taxa_range on uf (4 rows)" in command(
        "run-all", "--lake", lake.root, "--drop", drop
    )
    assert (lake.latest_evidence("run")["status"], get_released_gold(lake)) == (
        "FAIL",
        None,
    )
    assert "not been released" in command("export", "--lake", lake.root)


def test_readers_see_last_release_until_invalid_rows_are_quarantined(
    spark, command, lake, tmp_path
):
    def get_max_served_rates():
        command("export", "--lake", lake.root)
        create_views(spark, lake.root)
        indicator_df = open_gold(spark, lake.root).read(INDICATOR)
        served_dfs = (
            indicator_df,
            spark.table(f"gold_{INDICATOR}"),
            export_table(lake).read(),
        )
        return {values(df, RATE)[-1] for df in served_dfs}

    assert (
        command(
            "run-all", "--lake", lake.root, "--drop", write_drop(tmp_path / "good")
        )["status"]
        == "PASS"
    )
    scoreboard = status_scoreboard(spark, lake.root).toArrow()
    revised_rows = [
        make_row(id_municipio=BREJO, **{RATE: "999"}),
        make_row(id_municipio=DUNAS, **{RATE: "85"}),
    ]
    bad_drop = write_drop(tmp_path / "bad", municipio=revised_rows)
    assert "taxa_range" in command("run-all", "--lake", lake.root, "--drop", bad_drop)
    assert (
        get_max_served_rates() == {81}
        and values(open_candidate_gold(spark, lake.root).read(INDICATOR), RATE)[-1]
        == 999
    )
    assert_same_rows(status_scoreboard(spark, lake.root), scoreboard)
    assert not set(command("unread", "--lake", lake.root)) & set(
        get_released_gold(lake).folders()
    )

    manifest = command("quarantine", "--lake", lake.root)
    assert (
        manifest["status"],
        sum(manifest["row_counts"]["quarantine"].values()),
        get_max_served_rates(),
    ) == ("PASS", 1, {85})


def test_batch_stages_run_as_individual_commands(spark, command, lake, tmp_path):
    tables = write_tables(tmp_path / "tables", **sample_tables())
    drop = tmp_path / "drop"
    municipalities_csv = Path(
        write_drop(tmp_path / "sample"), "municipios_referencia.csv"
    )
    lake_args = ("--lake", lake.root)
    assert "has not been loaded" in command("silver", *lake_args)
    assert (
        command("extract", "--tables", tables, "--drop", drop, "--last-year", 2025)
        == BRONZE_ROW_COUNTS
    )
    assert command("directory", *lake_args, "--file", municipalities_csv) == {
        "municipalities": 4
    }
    assert command("ingest", *lake_args, "--drop", drop) == BRONZE_ROW_COUNTS
    assert "holds loaded drops" in command("daily", *lake_args, "--tables", tables)
    assert command("silver", *lake_args) == SILVER_ROW_COUNTS
    assert command("gold", *lake_args) == GOLD_ROW_COUNTS
    assert command("quality", *lake_args, "--check-targets")["passed"] == 38
    assert command("export", *lake_args) == {"exported": 7}
    assert command("backfill", *lake_args) == {"days": 1}
    assert command(
        "query",
        "status_scoreboard",
        "--tables",
        lake.root,
        "--output",
        tmp_path / "board",
    ) == {"rows": 4}
    assert len(create_views(spark, lake.root)) == 20
    assert spark.sql("SELECT count(_processed_at) FROM silver_alunos").first()[0] == 12


def test_event_lifecycle_runs_as_individual_commands(command, lake, tmp_path):
    history = write_tables(tmp_path / "tables", **sample_tables())
    lake_args = ("--lake", lake.root)
    inbox = tmp_path / "inbox"
    assert (
        command("silver", *lake_args, "--history", history),
        command("gold", *lake_args),
    ) == (SILVER_ROW_COUNTS, GOLD_ROW_COUNTS)
    assert command("consume", *lake_args, "--inbox", inbox) == {"landed": 0}

    (inbox / "first.jsonl").write_text(payload("e1", id_municipio=AGUADA, extra=1))
    assert command("consume", *lake_args, "--inbox", inbox) == {"landed": 0}
    assert command("replay", *lake_args) == {"recovered": 1}
    assert command("follow", "monitor", *lake_args) == {"rows": 1}

    (inbox / "second.jsonl").write_text(
        payload("e2", id_aluno="other", event_date="2029-06-01")
    )
    assert command("consume", *lake_args, "--inbox", inbox) == {"landed": 1}
    assert command("follow", "monitor", *lake_args) == {"rows": 2}
    assert command("refresh", *lake_args, "--since", "2020-01-01") == {"insert": 1}

    (inbox / "third.jsonl").write_text(
        payload("e3", id_aluno="third", event_date="2029-06-01")
    )
    assert command("consume", *lake_args, "--inbox", inbox) == {"landed": 1}
    assert command("compact", *lake_args) == {"merged": 1}
    assert (
        command("follow", "students", *lake_args),
        command("gold", *lake_args)[MONITOR],
    ) == ({"rows": 15}, 5)
    assert sum(values(lake.gold.read(MONITOR), "alunos_recebidos")) == 15

    removable_folders = command("expire", *lake_args, "--today", "2030-01-01")
    assert (
        len(
            [
                folder
                for folder in removable_folders
                if folder.endswith("event_date=2026-03-01")
            ]
        )
        == 1
    )
    assert values(Bronze(lake).read(EVENTS), "event_id") == ["e2", "e3"]
    assert sum(values(lake.gold.read(MONITOR), "alunos_recebidos")) == 14
    assert command(
        "roll-back", *lake_args, "--before", timestamp_at(seconds=1).isoformat()
    ) == {"alunos": 12}


def test_daily_cycle_is_resumable_and_idempotent(spark, tmp_path):
    source = Dataset(spark, write_tables(tmp_path / "tables", **sample_tables()))
    lake = Lake(spark, str(tmp_path / "lake"), source)
    with stopping_at("cartilha.plans.daily_run.export_indicator"):
        DailyCycle(lake, source, timestamp_at()).run()
    assert list(DailyCycle(lake, source, timestamp_at()).finished()) == [
        "bronze",
        "silver",
        "gold",
    ]
    with patch("cartilha.plans.daily_run.snapshot_daily") as bronze_stage:
        counts = DailyCycle(lake, source, timestamp_at(hours=1)).run()
    bronze_stage.assert_not_called()
    assert list(counts.values())[:4] == [
        BRONZE_ROW_COUNTS,
        SILVER_ROW_COUNTS,
        GOLD_ROW_COUNTS,
        {"indicador_municipio": 7},
    ]
    assert list(counts["quality"].values()) == [0] * 7

    cycle = DailyCycle(lake, source, timestamp_at(hours=2))
    assert cycle.run() == counts
    assert (
        cycle.run_stage("gold") == GOLD_ROW_COUNTS and "export" not in cycle.finished()
    )


def test_same_day_reload_overwrites_previous_load(command, lake, tmp_path):
    tables = write_tables(tmp_path / "tables", **sample_tables())
    for _ in range(2):
        assert (
            command(
                "daily", "--lake", lake.root, "--tables", tables, "--stage", "bronze"
            )
            == BRONZE_ROW_COUNTS
        )
    assert "event time" in command(
        "refresh", "--lake", lake.root, "--since", "2020-01-01"
    )
    assert "kept by the daily cycle" in command("run-all", "--lake", lake.root)
