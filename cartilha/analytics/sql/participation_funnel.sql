WITH steps AS (
    SELECT
        ano, id_municipio, rede, count(*) AS enrolled,
        count(*) FILTER (presenca = 'Presente') AS present,
        count(*) FILTER (presenca = 'Presente' AND preenchimento_caderno = 'Preenchido') AS filled,
        count(score) FILTER (preenchimento_caderno = 'Preenchido') AS scored,
        count(*) FILTER (score >= 743 AND preenchimento_caderno = 'Preenchido') AS literate
    FROM placed_students
    GROUP BY ALL
)
SELECT steps.*, 100 * present / enrolled AS participation_pct, percentual_participacao AS published_pct
FROM steps
LEFT JOIN silver_meta_municipio USING (ano, id_municipio, rede)
