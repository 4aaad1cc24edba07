WITH own_year AS (SELECT ano, id_municipio, rede, meta AS meta_ano FROM municipal_targets WHERE ano = ano_meta),
statements AS (SELECT * EXCLUDE (taxa_alfabetizacao) FROM silver_meta_municipio)
SELECT
    ano, id_municipio, nome_municipio, sigla_uf, nome_uf, regiao, serie, rede, taxa_alfabetizacao, media_portugues,
    meta_ano, nivel_alfabetizacao, percentual_participacao,
    round((taxa_alfabetizacao - meta_ano) * 100) / 100 AS gap_meta_pp,
    CASE
        WHEN meta_ano IS NULL THEN 'SEM_META'
        WHEN taxa_alfabetizacao >= meta_ano THEN 'ATINGIDA'
        WHEN taxa_alfabetizacao >= meta_ano - 3 THEN 'ATENCAO'
        ELSE 'CRITICO'
    END AS status_meta
FROM silver_municipio
LEFT JOIN statements USING (ano, id_municipio, rede)
LEFT JOIN own_year USING (ano, id_municipio, rede)
LEFT JOIN dim_municipio USING (id_municipio)
