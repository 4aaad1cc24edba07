WITH past AS (
    SELECT *
    FROM (SELECT DISTINCT timezone('UTC', _ingested_at)::DATE AS as_of_date FROM alunos)
    JOIN student_versions ON timezone('UTC', _ingested_at)::DATE <= as_of_date
    QUALIFY standing = min(standing) OVER (PARTITION BY as_of_date, ano, id_aluno)
)
SELECT
    as_of_date, count(*) AS row_count,
    count(*) FILTER (ano IS NULL OR coalesce(id_aluno, '') = '') AS null_keys,
    count(*) - count(dim_municipio.id_municipio) AS orphans,
    count(*) FILTER (presenca = 'Presente' AND (proficiencia >= 743) <> (alfabetizado = 'Sim')) AS cutoff_conflicts
FROM past
LEFT JOIN dim_municipio USING (id_municipio)
GROUP BY ALL
