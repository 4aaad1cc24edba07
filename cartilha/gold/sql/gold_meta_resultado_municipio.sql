WITH reached AS (SELECT ano AS ano_meta, id_municipio, rede, taxa_alfabetizacao AS resultado FROM silver_municipio)
SELECT
    ano_meta, id_municipio, nome_municipio, sigla_uf, regiao, rede, meta, resultado,
    round((resultado - meta) * 100) / 100 AS gap_meta_pp,
    CASE
        WHEN resultado IS NULL THEN 'AGUARDANDO_RESULTADO'
        WHEN resultado >= meta THEN 'ATINGIDA'
        WHEN resultado >= meta - 3 THEN 'ATENCAO'
        ELSE 'CRITICO'
    END AS status_meta
FROM municipal_targets
LEFT JOIN reached USING (ano_meta, id_municipio, rede)
LEFT JOIN dim_municipio USING (id_municipio)
WHERE is_latest
