-- Every load of either origin, with its text columns as a list of names and values.
WITH snapshots AS (
    SELECT 'uf' AS table_name, ano, _ingested_at, _run_id, to_json(uf) AS fields FROM uf
    UNION ALL SELECT 'municipio', ano, _ingested_at, _run_id, to_json(municipio) FROM municipio
    UNION ALL SELECT 'meta_brasil', ano, _ingested_at, _run_id, to_json(meta_brasil) FROM meta_brasil
    UNION ALL SELECT 'meta_uf', ano, _ingested_at, _run_id, to_json(meta_uf) FROM meta_uf
    UNION ALL SELECT 'meta_municipio', ano, _ingested_at, _run_id, to_json(meta_municipio) FROM meta_municipio
    UNION ALL SELECT 'alunos', ano, _ingested_at, _run_id, to_json(alunos) FROM alunos
),
loads AS (
    SELECT
        table_name, 1 AS turn, ano, _ingested_at, _run_id,
        json_keys(fields) AS names, json_extract_string(fields, '$.*') AS texts
    FROM snapshots
    UNION ALL
    SELECT table_name, 2, ano, delivered_at, run_id, header, [nullif(cell, '') FOR cell IN cells]
    FROM accepted_records
    WHERE cells IS NOT NULL
),
surviving AS (
    SELECT *, timezone('UTC', _ingested_at)::DATE AS ingest_date, [lower(name) FOR name IN names] AS lower_names
    FROM loads
    QUALIFY rank() OVER (PARTITION BY table_name, ingest_date ORDER BY turn DESC, _ingested_at DESC, _run_id DESC) = 1
        AND ano BETWEEN 2023 AND 2030
),
delivered AS (SELECT DISTINCT table_name, unnest(lower_names) AS column_name FROM surviving),
cells AS (
    SELECT
        table_name, ingest_date, column_name, NOT list_contains(fields, column_name) AS extra,
        texts[list_position(if(extra, lower_names, names), column_name)] AS text
    FROM surviving
    JOIN delivered USING (table_name)
    JOIN source_fields USING (table_name)
    WHERE column_name NOT IN ('', 'ano', '_ingested_at', '_run_id', '_source', 'ingest_date')
)
SELECT
    table_name, ingest_date, column_name, extra,
    count(*) AS row_count, count(text) AS filled, coalesce(sum(length(text)), 0)::BIGINT AS char_count
FROM cells
GROUP BY ALL
