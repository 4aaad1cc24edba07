-- The source fields of each snapshot table.
SELECT table_name, list(DISTINCT column_name) AS fields
FROM information_schema.columns
WHERE table_name IN ('uf', 'municipio', 'meta_brasil', 'meta_uf', 'meta_municipio', 'alunos')
    AND NOT starts_with(column_name, '_')
GROUP BY ALL
