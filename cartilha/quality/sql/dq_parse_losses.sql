WITH texts AS (
    SELECT 'uf' AS table_name, _run_id, column_name, raw
    FROM uf UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^(taxa|media|proporcao)_')))
    UNION ALL SELECT 'municipio', _run_id, column_name, raw
    FROM municipio UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^(taxa|media|proporcao)_')))
    UNION ALL SELECT 'meta_brasil', _run_id, column_name, raw
    FROM meta_brasil UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^(taxa|meta|percentual)_')))
    UNION ALL SELECT 'meta_uf', _run_id, column_name, raw
    FROM meta_uf UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^(taxa|meta|percentual)_')))
    UNION ALL SELECT 'meta_municipio', _run_id, column_name, raw
    FROM meta_municipio UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^(taxa|meta|percentual)_')))
    UNION ALL SELECT 'alunos', _run_id, column_name, raw
    FROM alunos UNPIVOT INCLUDE NULLS (raw FOR column_name IN (proficiencia, peso_aluno))
),
judged AS (
    SELECT *, isfinite(TRY_CAST(regexp_extract(
        replace(raw, ',', '.'), '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE)) AS readable
    FROM texts
)
SELECT
    table_name, _run_id AS run_id, column_name,
    count(*) FILTER (trim(coalesce(raw, ''), ' ') = '') AS missing,
    count(*) FILTER (readable) AS parsed,
    count(*) - missing - parsed AS unparsable,
    count(*) FILTER (readable AND contains(raw, ',')) AS comma_decimals
FROM judged
GROUP BY table_name, _run_id, column_name
