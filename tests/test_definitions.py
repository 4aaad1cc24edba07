"""Check that exact queries match their SQL definitions and that all queries handle empty tables."""

from __future__ import annotations

import pyarrow as pa
import pytest

from cartilha.catalog import QUERIES
from cartilha.gold.build import rebuild_gold
from cartilha.schema import SNAPSHOTS
from cartilha.silver.build import rebuild_silver
from cartilha.sources.lake import Lake
from tests.support.awkward import with_edge_case_rows
from tests.support.rows import write_tables
from tests.support.spark import (
    NO_BROADCAST_CONF,
    losing_executors,
    plan_of,
    rows_read,
    run_selected,
    settings,
)
from tests.support.sql import assert_same_rows, query_sql_definition, select


@pytest.fixture(scope="module")
def tables(data_root, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **with_edge_case_rows(data_root / "sf0.001")
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, tables):
    def run_query(name):
        result_df = QUERIES[name](spark, tables)
        return result_df.toArrow(), plan_of(result_df)

    return run_selected(request, run_query)


@pytest.fixture(scope="module")
def lake_results(request, spark, tables, tmp_path_factory):
    lake = Lake.open(spark, str(tmp_path_factory.mktemp("lake")), tables)
    rebuild_silver(lake, lake.history)
    rebuild_gold(lake)
    return run_selected(request, lambda name: QUERIES[name](spark, lake.root).toArrow())


@pytest.fixture(scope="module")
def shuffled_results(request, spark, tables):
    with settings(spark, NO_BROADCAST_CONF), losing_executors(spark, every_seconds=3):
        return run_selected(
            request, lambda name: QUERIES[name](spark, tables).toArrow()
        )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return run_selected(
        request, lambda name: QUERIES[name](spark, empty_tables).toArrow()
    )


def _is_read_only(name: str) -> bool:
    return name.startswith(("dq_", "snapshot_")) or QUERIES[name].__module__.split(".")[
        1
    ] in ("analytics", "models")


def _mark_exhaustive_cases(names):
    """Mark all but one query of each kind as exhaustive, so they run only on request."""
    always_run = "ingest_csv_snapshot gold_indicador_municipio quality_report consume_stream proficiency_bands".split()
    return [
        pytest.param(name, marks=() if name in always_run else pytest.mark.exhaustive)
        for name in names
    ]


def _with_dropped_rows(tables: str, name: str) -> pa.Table:
    columns_sql = ", ".join(
        f"nullif(cells[list_position(header, '{field}')], '')"
        for field in SNAPSHOTS[name].fields[1:]
    )
    csv_rows_sql = f"SELECT ano, {columns_sql}, delivered_at, run_id, 'csv:' || file_name FROM accepted_records"
    return select(
        tables,
        f"SELECT * FROM {name} UNION ALL {csv_rows_sql} WHERE table_name = '{name}' AND cells IS NOT NULL",
    )


def test_upsert_of_csv_students_matches_full_rebuild(spark, tables):
    expected_sql = """
        SELECT after.*, CASE WHEN before._source IS NULL THEN 'insert'
            WHEN before IS DISTINCT FROM after THEN 'update' ELSE 'keep' END AS action
        FROM rebuilt AS after
        LEFT JOIN silver_alunos AS before
            ON (before.ano, before.id_aluno) IS NOT DISTINCT FROM (after.ano, after.id_aluno)
        SEMI JOIN bronze_alunos_from_csv AS new
            ON (new.ano, trim(new.id_aluno, ' ')) IS NOT DISTINCT FROM (after.ano, after.id_aluno)
    """
    rebuilt = query_sql_definition(
        tables, "silver_alunos", alunos=_with_dropped_rows(tables, "alunos")
    )
    assert_same_rows(
        QUERIES["silver_alunos_upsert"](spark, tables),
        select(tables, expected_sql, rebuilt=rebuilt),
    )


def test_incremental_refresh_reports_groups_affected_by_new_events(spark, tables):
    events = select(
        tables,
        "FROM alunos_stream UNION ALL SELECT * EXCLUDE (message_id), 'new' FROM consume_stream",
    )
    expected_sql = """
        WITH touched AS (SELECT * FROM students_after WHERE _source = 'new'),
        affected AS (
            SELECT struct_pack(ano, id_municipio, rede) AS key FROM touched
            UNION SELECT struct_pack(old.ano, old.id_municipio, old.rede) FROM silver_alunos AS old
            SEMI JOIN touched USING (ano, id_aluno)
        ),
        before AS (SELECT struct_pack(ano, id_municipio, rede) AS key, true AS existed FROM gold_monitoramento_stream),
        after AS (SELECT struct_pack(ano, id_municipio, rede) AS key, * FROM monitor_after)
        SELECT
            unnest(affected.key),
            if(existed IS NULL, 'insert', if(alunos_recebidos IS NULL, 'delete', 'update')) AS action,
            coalesce(alunos_recebidos, 0) AS alunos_recebidos, coalesce(alunos_presentes, 0) AS alunos_presentes,
            taxa_alfabetizacao_amostra, media_proficiencia, ultimo_evento
        FROM affected
        LEFT JOIN before ON before.key IS NOT DISTINCT FROM affected.key
        LEFT JOIN after ON after.key IS NOT DISTINCT FROM affected.key
    """
    updated_tables = {
        "students_after": query_sql_definition(
            tables, "silver_alunos", alunos_stream=events
        ),
        "monitor_after": query_sql_definition(
            tables, "gold_monitoramento_stream", alunos_stream=events
        ),
    }
    assert_same_rows(
        QUERIES["gold_incremental_refresh"](spark, tables),
        select(tables, expected_sql, **updated_tables),
    )


def test_limited_extract_of_small_table_returns_all_eligible_rows(spark, tables):
    eligible = select(
        tables, "SELECT COLUMNS('^[^_]') FROM alunos WHERE ano IN (2023, 2024)"
    )
    assert_same_rows(QUERIES["extract_students_limited"](spark, tables), eligible)


def test_proficiency_bands_scan_students_once_even_without_broadcast(spark, tables):
    def count_rows_read():
        with rows_read(spark) as counts:
            QUERIES["proficiency_bands"](spark, tables).collect()
        return sum(counts)

    with settings(spark, NO_BROADCAST_CONF):
        no_broadcast_count = count_rows_read()
    assert no_broadcast_count == count_rows_read() > 0


def test_retries_deliver_valid_messages_immediately_and_dead_letter_invalid_ones(
    spark, tables
):
    expected_sql = """
        SELECT message_id, batch_id, if(fault IS NULL, 'delivered', 'dead_lettered') AS outcome,
            if(fault IS NULL, 1, 5) AS attempts, if(fault IS NULL, 0, 10 + 20 + 40 + 80) AS backoff_seconds,
            fault AS reason
        FROM judged_messages WHERE fault IS DISTINCT FROM 'blank'
    """
    assert_same_rows(
        QUERIES["stream_delivery_retries"](spark, tables), select(tables, expected_sql)
    )


def _first_failed_check_sql(name: str) -> str:
    table = SNAPSHOTS[name]
    in_dimension_prefix = "id_municipio IN (SELECT id_municipio FROM dim_municipio WHERE id_municipio IS NOT NULL"
    join_condition = "(ano, id_municipio, rede) = (own.ano, own.id_municipio, own.rede)"
    reference_rate_sql = (
        f"SELECT taxa_alfabetizacao FROM silver_meta_municipio WHERE {join_condition}"
    )
    label_mismatch = (
        "presenca = 'Presente' AND (proficiencia >= 743) <> (alfabetizado = 'Sim')"
    )
    failure_conditions = {
        "not_null_key": " OR ".join(
            f"coalesce({column}::VARCHAR, '') = ''" for column in table.key
        ),
        "taxa_range": name != "alunos" and "taxa_alfabetizacao NOT BETWEEN 0 AND 100",
        "participacao_range": name.startswith("meta")
        and "percentual_participacao NOT BETWEEN 0 AND 100",
        "municipality_fk": table.place == "id_municipio"
        and f"({in_dimension_prefix})) IS NOT TRUE",
        "literacy_cutoff_consistency": name == "alunos" and label_mismatch,
        "cross_table_rate": name == "municipio"
        and f"abs(taxa_alfabetizacao - ({reference_rate_sql})) > 0.01",
        "enrichment_complete": name == "municipio"
        and f"{in_dimension_prefix} AND nome_municipio || sigla_uf IS NULL)",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{check}'"
        for check, condition in failure_conditions.items()
    )
    return f"SELECT *, CASE {when_clauses} END AS check_name FROM silver_{name} AS own"
