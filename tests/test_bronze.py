from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cartilha.bronze.daily import SnapshotLoad, write_daily_snapshots, daily_table
from cartilha.bronze.drops import Drops
from cartilha.bronze.extract import extract_tables, read_extract
from cartilha.bronze.ingest import (
    ingest_directory,
    ingest_drops,
    ledger_table,
    rejected_line_table,
)
from cartilha.bronze.retention import EventArchive
from cartilha.bronze.store import Bronze, run_table
from cartilha.schema import CSV_LINES, DIRECTORY, EVENTS, SNAPSHOTS, STUDENTS
from cartilha.sources.csv_files import read_columns, read_records
from cartilha.sources.dataset import Database, Dataset
from tests.support.rows import (
    timestamp_at,
    make_csv_line,
    drop,
    make_event,
    make_dataframe,
    make_row,
    write_tables,
)
from tests.support.sample import write_drop
from tests.support.spark import list_data_files, settings, stopping_at, values
from tests.support.sql import assert_same_rows, query_sql_definition, select


def _ingest(lake, lines):
    return ingest_drops(
        lake, Drops.from_lines(make_dataframe(lake.spark, CSV_LINES, lines))
    )


def test_ingest_reports_rejections_and_leaves_earlier_runs_unchanged(lake):
    malformed_line = make_csv_line("007", "uf", data_line="too,short")
    report = _ingest(
        lake, [*drop("007"), malformed_line, *drop("no good"), *drop("partial")[1:]]
    )
    assert report.rows_per_table() == dict.fromkeys(SNAPSHOTS, 1)
    assert set(values(report.refused, "run_id")) == {"no good", "partial"}
    assert values(rejected_line_table(lake).read(), "run_id", "data_line") == [
        ("007", "too,short")
    ]

    first_run_files = list_data_files(lake.path("bronze"))
    _ingest(lake, [*drop("007"), *drop("007"), *drop("next")])
    assert first_run_files < list_data_files(lake.path("bronze"))
    assert values(Bronze(lake).read("alunos"), "_run_id", "ano") == [
        ("007", 2025),
        ("next", 2025),
    ]


def test_rerunning_interrupted_ingest_creates_no_duplicates(lake):
    with stopping_at("cartilha.bronze.ingest._ledger_entries"):
        _ingest(lake, drop("run"))
    assert _ingest(lake, drop("run")).rows_per_table() == dict.fromkeys(SNAPSHOTS, 1)


def test_csv_files_are_parsed_using_their_own_headers(spark, lake, tmp_path):
    folder = write_drop(tmp_path / "drop", uf=[])
    header = ",".join(("note", *reversed(STUDENTS.fields)))
    # The last two records are deliberately malformed.
    records = [
        'x,"1,5",""," ",,s,r,g,"a ""b""",id\\,e,1, 2024.0',
        "x,too,short",
        "x" + ",long" * 13,
    ]
    Path(folder, "alunos.csv").write_text(
        "\n".join([header, *records]), encoding="utf-8-sig"
    )
    report = ingest_drops(
        lake, Drops.from_folder(spark, folder, "run", timestamp_at(days=1))
    )
    counts_by_table = {
        name: counts
        for name, *counts in values(
            report.loaded, "table_name", "landed_rows", "rejected_lines"
        )
    }
    assert (
        counts_by_table["alunos"],
        counts_by_table["uf"],
        counts_by_table["meta_municipio"],
    ) == ([1, 2], [0, 0], [6, 0])
    assert values(
        Bronze(lake).read("alunos"), *STUDENTS.fields, "_ingested_at", "_source"
    ) == [
        (
            2024,
            "1",
            "e",
            "id\\",
            'a "b"',
            "g",
            "r",
            "s",
            None,
            " ",
            None,
            "1,5",
            timestamp_at(days=1),
            "csv:alunos.csv",
        )
    ]


def test_read_columns_uses_per_file_headers_and_rejects_missing_columns(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_text("a,b.c\n1,2\n")
    (tmp_path / "other.csv").write_text("b.c,a\n4,3\n")
    assert values(read_columns(spark, str(tmp_path), ["a"]), "a") == ["1", "3"]
    (tmp_path / "third.csv").write_text("b.c\n5\n")
    with pytest.raises(ValueError, match="lacks the columns a"):
        read_columns(spark, str(tmp_path), ["a"])


def test_unbalanced_quote_rejects_only_its_line_and_large_file_is_split(
    spark, lake, tmp_path
):
    folder = write_drop(tmp_path / "drop")
    valid_line = make_csv_line("run", "alunos")
    # Inject an unbalanced quote into each of two lines.
    malformed_lines = [
        valid_line["data_line"].replace("C1", booklet) for booklet in ('C"1', '"C1')
    ]
    Path(folder, "alunos.csv").write_text(
        "\n".join(
            [
                valid_line["header_line"],
                *malformed_lines,
                *[valid_line["data_line"]] * 1_000,
            ]
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        drops = Drops.from_folder(spark, folder, "run")
    assert (
        drops.records.filter("file_name = 'alunos.csv'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    student_counts_df = ingest_drops(lake, drops).loaded.filter("table_name = 'alunos'")
    assert values(student_counts_df, "landed_rows", "rejected_lines") == [(1_000, 2)]
    assert values(rejected_line_table(lake).read(), "data_line") == sorted(
        malformed_lines
    )


def _reference_parse_records(lines):
    field_re = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    while lines:
        unbalanced = [index for index, line in enumerate(lines) if line.count('"') % 2]
        is_multiline = (
            unbalanced[:1] == [0]
            and len(unbalanced) > 1
            and re.fullmatch(
                f"{field_re},{field_re}\r?", "\n".join(lines[: unbalanced[1] + 1])
            )
        )
        line_count = unbalanced[1] + 1 if is_multiline else 1
        yield "\n".join(lines[:line_count]).removesuffix("\r")
        lines = lines[line_count:]


def test_multiline_records_across_splits_match_sequential_parser(spark, tmp_path):
    rng = random.Random(1)
    lines = rng.choices(
        ['a,"b', '"', 'c"\r', '",', ',"', '",d', "e,f", '"g",""', "", "h\r"], k=1_500
    )
    (tmp_path / "file.csv").write_bytes("\n".join(["x,y", *lines, ""]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records = read_records(spark, {"file": str(tmp_path / "file.csv")})
    assert values(records.lines, "data_line") == sorted(_reference_parse_records(lines))


def test_ingest_counts_from_csv_files_match_sql_definition(
    spark, lake, tmp_path, data_root
):
    expected = query_sql_definition(data_root / "sf0.001", "ingest_csv_snapshot")
    lines_expr = "list(data_line ORDER BY line_id) AS lines"
    files_query = f"SELECT run_id, file_name, header_line, {lines_expr} FROM accepted_records GROUP BY ALL"
    for index, file in enumerate(
        select(data_root / "sf0.001", files_query).to_pylist()
    ):
        folder = tmp_path / file["run_id"] / file["file_name"]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / str(index)).write_bytes(
            "\r\n".join([file["header_line"], *file["lines"], ""]).encode()
        )
    for run_id in expected["run_id"].unique().to_pylist():
        ingest_drops(lake, Drops.from_folder(spark, str(tmp_path / run_id), run_id))
    assert_same_rows(ledger_table(lake).read(), expected)


def test_duplicate_column_name_resolves_to_first_occurrence(spark, tmp_path):
    (tmp_path / "one.csv").write_text("A,a,,a\n1,2,3,4\n")
    assert values(read_columns(spark, str(tmp_path), ["a"]), "a") == ["2"]


def test_incomplete_drop_folder_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="uf.csv"):
        Drops.from_folder(spark, str(tmp_path), "run")
    folder = write_drop(tmp_path / "drop")
    Path(folder, "alunos.csv").write_text(",".join(STUDENTS.fields[2:]))
    with pytest.raises(ValueError, match="lacks the columns ano, id_municipio"):
        Drops.from_folder(spark, folder, "run")


def test_malformed_directory_file_preserves_existing_table(lake, tmp_path):
    csv_path = Path(write_drop(tmp_path / "drop"), f"{DIRECTORY}.csv")
    assert ingest_directory(lake, str(csv_path)) == 4
    csv_path.write_text(csv_path.read_text() + "one,field,too,many,in,here\n")
    with pytest.raises(Exception, match="does not match its header"):
        ingest_directory(lake, str(csv_path))
    assert Bronze(lake).read(DIRECTORY).count() == 4


def test_runs_with_different_schemas_are_read_as_one_table(spark, lake):
    students_df = make_dataframe(spark, "alunos", [make_row()]).drop("ano", "_run_id")
    folder = run_table(lake, "alunos").path
    students_df.write.parquet(f"{folder}/run_id=007/ano=2025")
    students_df.select(*reversed(students_df.drop("peso_aluno").columns)).write.parquet(
        f"{folder}/run_id=010/ano=2024"
    )
    actual = values(
        Bronze(lake).read("alunos"), "_run_id", "ano", "proficiencia", "peso_aluno"
    )
    assert actual == [("007", 2025, "750", "1"), ("010", 2024, "750", None)]


def test_daily_load_overwrites_only_its_own_date_partition(spark, lake):
    table = daily_table(lake, "uf")

    def load_snapshot(run_id, hours, *years):
        rows = [
            make_row(ano=year, _run_id=run_id, _ingested_at=timestamp_at(hours=hours))
            for year in years
        ]
        write_daily_snapshots(lake, "uf", make_dataframe(spark, "uf", rows))
        return values(table.read(), "_run_id", "ano")

    assert load_snapshot("a", 1, 2022, 2023, 2023, None) == [("a", 2023)] * 2
    first_day_files = list_data_files(table.path)
    assert load_snapshot("b", 25, 2024, 2030) == [("a", 2023)] * 2 + [
        ("b", 2024),
        ("b", 2030),
    ]
    assert (
        load_snapshot("c", 47, 2025)
        == load_snapshot("c", 47, 2025)
        == [("a", 2023)] * 2 + [("c", 2025)]
    )
    assert load_snapshot("d", 47.5, 2031) == [("a", 2023)] * 2
    assert first_day_files <= list_data_files(table.path)


def test_new_upstream_column_is_added_without_rewriting_earlier_partitions(spark, lake):
    def load_snapshot(day, upstream_df):
        write_daily_snapshots(
            lake,
            "uf",
            SnapshotLoad(
                SimpleNamespace(read=lambda _: upstream_df),
                "db",
                "run",
                timestamp_at(days=day),
            ).read("uf"),
        )

    load_snapshot(0, make_dataframe(spark, "uf", [make_row()]))
    first_day_files = list_data_files(daily_table(lake, "uf").path)
    load_snapshot(
        1, make_dataframe(spark, "uf", [make_row()]).withColumn("Nova `a.b`", lit(7))
    )
    history_df = daily_table(lake, "uf").read().withColumnRenamed("nova `a.b`", "new")
    assert values(history_df, "_ingested_at", "new") == [
        (timestamp_at(), None),
        (timestamp_at(days=1), "7"),
    ]
    assert first_day_files < list_data_files(daily_table(lake, "uf").path)


def test_database_snapshot_load_adds_ingestion_metadata(spark):
    typed_df = make_dataframe(spark, "meta_brasil", [make_row()]).withColumn(
        "taxa_alfabetizacao", lit(61.5)
    )
    typed_df.createOrReplaceGlobalTempView("meta_alfabetizacao_brasil")
    load = SnapshotLoad(
        Database(spark, "global_temp"), "upstream", "run", timestamp_at(days=3)
    )
    actual = values(
        load.read("meta_brasil"), "taxa_alfabetizacao", "_ingested_at", "_source"
    )
    assert actual == [("61.5", timestamp_at(days=3), "upstream:meta_brasil")]
    with pytest.raises(FileNotFoundError):
        load.read("uf")


def test_extract_applies_row_limit_only_to_students(spark, tmp_path):
    rows = [make_row(ano=2022 + n % 4, id_aluno=str(n // 8)) for n in range(4_000)]
    source = Dataset(spark, write_tables(tmp_path / "source", alunos=rows, uf=rows))
    folder = str(tmp_path / "drop")
    counts = extract_tables(
        spark, source, folder, student_limit=100, names=("alunos", "uf")
    )
    assert counts == {"alunos": 100, "uf": 2_000}
    eligible = Counter(
        (row["ano"], row["id_aluno"]) for row in rows if row["ano"] in (2023, 2024)
    )
    extracted = Counter(
        values(read_extract(spark, folder, "alunos"), "ano", "id_aluno")
    )
    assert extracted.total() == 100 and extracted <= eligible
    with pytest.raises(FileExistsError):
        extract_tables(spark, source, folder)


@pytest.mark.parametrize(
    "arguments", [{"first_year": 2025, "last_year": 2024}, {"student_limit": -1}]
)
def test_extract_rejects_invalid_arguments(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        extract_tables(
            spark, Dataset(spark, str(tmp_path)), str(tmp_path / "drop"), **arguments
        )


def test_retention_removes_only_expired_partitions(spark, tmp_path):
    today = date(2026, 12, 31)
    archive = EventArchive(spark, str(tmp_path))
    events = [
        make_event(str(age), event_date=today - timedelta(age))
        for age in (366, 365, 364, -9)
    ]
    archive.table.replace(make_dataframe(spark, EVENTS, events))
    files_before = list_data_files(archive.table.path)
    assert (archive.expire(today), archive.expire(today)) == (2, 0)
    assert values(archive.table.read(), "event_id") == ["-9", "364"]
    assert list_data_files(archive.table.path) < files_before
    with pytest.raises(ValueError):
        archive.expire(today, retention_days=0)
