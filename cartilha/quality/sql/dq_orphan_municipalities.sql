WITH mentions AS (
    SELECT 'result' AS kind, id_municipio, ano FROM silver_municipio
    UNION ALL SELECT 'target', id_municipio, ano FROM silver_meta_municipio
    UNION ALL SELECT 'student', id_municipio, ano FROM silver_alunos
)
SELECT
    id_municipio,
    count(*) FILTER (kind = 'result') AS result_rows,
    count(*) FILTER (kind = 'target') AS target_rows,
    count(*) FILTER (kind = 'student') AS student_rows,
    min(ano) AS first_year, max(ano) AS last_year
FROM mentions
ANTI JOIN dim_municipio USING (id_municipio)
GROUP BY ALL
