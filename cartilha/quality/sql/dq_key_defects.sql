WITH versions AS (
    SELECT 'uf' AS table_name, _run_id, count(DISTINCT row(*COLUMNS('^[^_]'))) AS variants
    FROM clean_uf GROUP BY _run_id, ano, sigla_uf, serie, rede
    UNION ALL SELECT 'municipio', _run_id, count(DISTINCT row(*COLUMNS('^[^_]')))
    FROM clean_municipio GROUP BY _run_id, ano, id_municipio, serie, rede
    UNION ALL SELECT 'meta_brasil', _run_id, count(DISTINCT row(*COLUMNS('^[^_]')))
    FROM clean_meta_brasil GROUP BY _run_id, ano, rede
    UNION ALL SELECT 'meta_uf', _run_id, count(DISTINCT row(*COLUMNS('^[^_]')))
    FROM clean_meta_uf GROUP BY _run_id, ano, sigla_uf, rede
    UNION ALL SELECT 'meta_municipio', _run_id, count(DISTINCT row(*COLUMNS('^[^_]')))
    FROM clean_meta_municipio GROUP BY _run_id, ano, id_municipio, rede
    UNION ALL SELECT 'alunos', _run_id, count(DISTINCT row(*COLUMNS('^[^_]')))
    FROM (SELECT * EXCLUDE (standing) FROM student_versions WHERE event_id IS NULL) GROUP BY _run_id, ano, id_aluno
),
keys AS (
    SELECT table_name, _run_id, count(*) AS distinct_keys, count(*) FILTER (variants > 1) AS conflicting_keys
    FROM versions
    GROUP BY ALL
),
loads AS (
    SELECT
        table_name, _run_id, count(*) AS row_count,
        count(*) FILTER (ano IS NULL OR list_contains([trim(coalesce(part, ''), ' ') FOR part IN key_texts], ''))
            AS blank_key_rows
    FROM snapshot_rows
    GROUP BY table_name, _run_id
)
SELECT
    table_name, _run_id AS run_id, row_count, blank_key_rows, distinct_keys,
    row_count - distinct_keys AS surplus_rows, conflicting_keys
FROM loads
JOIN keys USING (table_name, _run_id)
