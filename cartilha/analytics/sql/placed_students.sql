-- The current students with their state and region, the score of those present and the weight of those assessed.
SELECT
    *, if(presenca = 'Presente', proficiencia, NULL) AS score,
    if(score IS NOT NULL AND peso_aluno > 0, peso_aluno, NULL) AS weight
FROM silver_alunos
LEFT JOIN dim_municipio_regions USING (id_municipio)
