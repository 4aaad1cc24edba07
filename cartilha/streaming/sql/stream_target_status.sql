WITH own_year AS (SELECT ano, id_municipio, rede, meta AS meta_ano FROM municipal_targets WHERE ano = ano_meta)
SELECT
    ano, id_municipio, rede, alunos_presentes, taxa_alfabetizacao_amostra, meta_ano,
    round((taxa_alfabetizacao_amostra - meta_ano) * 100) / 100 AS gap_meta_pp,
    CASE
        WHEN meta_ano IS NULL THEN 'SEM_META'
        WHEN taxa_alfabetizacao_amostra IS NULL THEN 'AGUARDANDO_RESULTADO'
        WHEN taxa_alfabetizacao_amostra >= meta_ano THEN 'ATINGIDA'
        WHEN taxa_alfabetizacao_amostra >= meta_ano - 3 THEN 'ATENCAO'
        ELSE 'CRITICO'
    END AS status_meta
FROM stream_live_monitor
LEFT JOIN own_year USING (ano, id_municipio, rede)
