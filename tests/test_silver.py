from __future__ import annotations

import random
import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from cartilha.bronze.daily import DailyBronze, write_daily_snapshots
from cartilha.layers import open_silver
from cartilha.schema import EVENTS
from cartilha.silver.build import (
    PROCESSED_AT,
    get_cluster_file_ranges,
    rebuild_silver,
    silver_table,
    with_processed_at,
)
from cartilha.silver.history import (
    diff_latest_snapshots,
    students_as_of,
    build_version_history,
)
from cartilha.silver.tables import (
    SILVER_TABLES,
    current_students,
    event_versions,
    snapshot_versions,
    student_versions,
    students_by_event_time,
)
from cartilha.silver.upsert import Merge, merge_students
from cartilha.sources.dataset import Dataset
from tests.support.rows import (
    add_file,
    timestamp_at,
    make_event,
    make_dataframe,
    make_row,
    write_tables,
)
from tests.support.sample import SILVER_ROW_COUNTS, sample_tables
from tests.support.spark import list_data_files, plan_of, settings, stopping_at, values
from tests.support.sql import assert_same_rows, query_sql_definition


def _make_versions(spark, snapshots, events=()):
    event_versions_df = event_versions(make_dataframe(spark, EVENTS, list(events)))
    return snapshot_versions(make_dataframe(spark, "alunos", snapshots)).unionByName(
        event_versions_df
    )


def test_current_version_is_selected_by_lineage_then_values(spark):
    snapshots = [
        make_row(id_aluno="time", _run_id="z", caderno="loses"),
        make_row(
            id_aluno=" time ",
            _run_id="a",
            _ingested_at=timestamp_at(microseconds=1),
            caderno="wins",
        ),
        make_row(id_aluno="run", _run_id="10", caderno="z-loses"),
        make_row(id_aluno="run", _run_id="9", caderno="wins"),
        make_row(id_aluno=None, caderno=None),
        make_row(id_aluno=None, caderno="wins"),
        make_row(id_aluno="event", caderno="z-loses"),
    ]
    events = [
        make_event("z", id_aluno="event"),
        make_event(
            "a", id_aluno="event", event_ts=timestamp_at(seconds=1), caderno="wins"
        ),
    ]
    assert (
        values(current_students(_make_versions(spark, snapshots, events)), "caderno")
        == ["wins"] * 4
    )


def test_late_event_is_latest_by_ingestion_time_but_not_event_time(spark):
    versions_df = _make_versions(
        spark,
        [make_row(_ingested_at=timestamp_at(days=1))],
        [make_event("late", _ingested_at=timestamp_at(days=2))],
    )
    assert values(current_students(versions_df), "event_id") == ["late"]
    assert values(students_by_event_time(versions_df), "event_id") == [None]
    assert values(students_as_of(versions_df, timestamp_at(days=2)), "event_id") == [
        None
    ]
    assert students_as_of(versions_df, timestamp_at(days=1)).isEmpty()


def test_year_filter_on_current_students_is_pushed_down(spark, data_root):
    students_df = open_silver(spark, str(data_root / "sf0.001")).read("alunos")
    assert plan_of(students_df.filter("ano = 2025")).count("EqualTo(ano,2025)") == 2


def test_rebuild_requires_municipalities_but_not_events_and_overwrites_all_tables(
    spark, lake, tmp_path
):
    *snapshots, municipality_dim = sample_tables().items()
    bronze = Dataset(spark, str(tmp_path / "bronze"))
    for name, rows in snapshots:
        add_file(bronze.folder, name, rows)
    with pytest.raises(FileNotFoundError, match="municipios_referencia"):
        rebuild_silver(lake, bronze)
    assert not list_data_files(lake.root)

    add_file(bronze.folder, *municipality_dim)
    assert rebuild_silver(lake, bronze) == SILVER_ROW_COUNTS
    assert None not in values(lake.silver.read("uf"), PROCESSED_AT)
    assert set(
        rebuild_silver(lake, Dataset(spark, write_tables(tmp_path / "empty"))).values()
    ) == {0}
    assert all(lake.silver.read(name).isEmpty() for name in SILVER_TABLES)


def test_merge_matches_full_rebuild_after_interruption_and_rerun(spark, lake):
    null_key_row = make_row(ano=None, id_aluno=None)
    existing_rows = [
        make_row(ano=2024),
        make_row(id_aluno="updated"),
        make_row(id_aluno="kept", _run_id="run-3"),
        null_key_row,
    ]
    new_rows = [
        row | {"_run_id": "run-2", "caderno": "new"}
        for row in [*existing_rows[1:], make_row(id_aluno="inserted")]
    ]
    table = silver_table(lake, "alunos")
    table.replace(
        with_processed_at(current_students(_make_versions(spark, existing_rows)))
    )
    existing_files = list_data_files(table.path)

    with stopping_at("cartilha.sources.layer.Layer.publish"):
        merge_students(table, _make_versions(spark, new_rows))
    assert values(merge_students(table, _make_versions(spark, new_rows)), "action") == [
        "insert",
        "keep",
        "update",
        "update",
    ]
    assert set(
        values(merge_students(table, _make_versions(spark, new_rows)), "action")
    ) == {"keep"}
    assert_same_rows(
        table.read().drop(PROCESSED_AT),
        current_students(_make_versions(spark, existing_rows + new_rows)),
    )
    assert list_data_files(table.path) == existing_files
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(lake.root) - existing_files
        )
        == 3
    )


def test_snapshot_diff_scans_only_compared_days(spark, lake, tmp_path):
    rows = [
        make_row(caderno=str(day), _ingested_at=timestamp_at(days=day))
        for day in range(3)
    ]
    history_df = Dataset(spark, write_tables(tmp_path / "tables", alunos=rows)).read(
        "alunos"
    )
    write_daily_snapshots(lake, "alunos", history_df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        for snapshots_df, filter_pattern in (
            (history_df, "PushedFilters.*_ingested_at,2026-03-02"),
            (DailyBronze(lake).read("alunos"), "PartitionFilters.*2026-03-02"),
        ):
            changes_df = diff_latest_snapshots(snapshots_df)
            assert re.search(filter_pattern, plan_of(changes_df)) and values(
                changes_df, "changed_fields"
            ) == ["caderno"]


def test_small_merge_does_not_shuffle_target_table(spark, lake):
    table = silver_table(lake, "alunos")
    table.replace(with_processed_at(_make_versions(spark, [make_row()])))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = Merge(
            table, _make_versions(spark, [make_row(id_aluno="new")])
        ).applied_to(table.read())
        assert "hashpartitioning" not in plan_of(merged_df)


def test_splitting_skewed_history_preserves_validity_periods(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        make_row(
            id_aluno=rng.choice(["hot", "hot", str(n % 40)]),
            caderno=rng.choice("aaaaaaab"),
        )
        | {"_ingested_at": timestamp_at(minutes=5 * rng.randrange(400))}
        for n in range(600)
    ]
    folder = write_tables(tmp_path, alunos=rows)
    history_df = build_version_history(
        student_versions(Dataset(spark, folder)), versions_per_task=50
    )
    assert "opened_before" in plan_of(history_df)
    assert_same_rows(
        history_df, query_sql_definition(folder, "student_version_history")
    )


def test_clustering_splits_large_municipality_across_ordered_files(spark, lake):
    codes = [
        None if n % 97 == 0 else "5" if n % 2 else str(n % 10) for n in range(4_000)
    ]
    rows = [
        make_row(id_aluno=str(n), id_municipio=code) for n, code in enumerate(codes)
    ]
    table = silver_table(lake, "alunos", clustered=True)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert table.replace(current_students(_make_versions(spark, rows))) == 4_000
    file_ranges = values(
        get_cluster_file_ranges(table),
        "id_municipio",
        "first_file",
        "last_file",
        "row_count",
    )
    assert sum(count for *_, count in file_ranges) == 4_000
    assert (file_ranges[0][1], file_ranges[-1][2]) == (
        1,
        len(list_data_files(table.path)),
    )
    assert all(previous[2] <= current[1] for previous, current in pairwise(file_ranges))
    assert [
        last - first > 1 for code, first, last, _ in file_ranges if code == "0000005"
    ] == [True]
