WITH tallies AS (
    SELECT
        ano, id_municipio, rede,
        count(*) AS received,
        count(*) FILTER (presenca = 'Presente') AS present,
        count(*) FILTER (alfabetizado = 'Sim')::DOUBLE AS literate,
        avg(proficiencia) FILTER (presenca = 'Presente') AS mean_score,
        max(event_ts) AS last_event
    FROM silver_alunos
    GROUP BY ALL
)
SELECT
    ano, id_municipio, nome_municipio, sigla_uf, rede, received AS alunos_recebidos, present AS alunos_presentes,
    round(100 * literate / nullif(present, 0) * 100) / 100 AS taxa_alfabetizacao_amostra,
    round(round(mean_score * 100, 6)) / 100 AS media_proficiencia,
    last_event AS ultimo_evento
FROM tallies
LEFT JOIN dim_municipio USING (id_municipio)
