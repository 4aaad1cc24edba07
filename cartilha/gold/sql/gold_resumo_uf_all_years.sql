WITH own_year AS (
    SELECT ano, unit AS sigla_uf, rede, meta FROM targets_long WHERE level = 'uf' AND ano = ano_meta
)
SELECT summary.* REPLACE (meta AS meta_ano, round((taxa_alfabetizacao - meta) * 100) / 100 AS gap_meta_pp)
FROM gold_resumo_uf AS summary
LEFT JOIN own_year USING (ano, sigla_uf, rede)
