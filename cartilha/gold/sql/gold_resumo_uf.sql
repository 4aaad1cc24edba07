SELECT
    ano, sigla_uf, rede, taxa_alfabetizacao, media_portugues, percentual_participacao,
    if(ano = 2024, meta_alfabetizacao_2024, NULL) AS meta_ano,
    round((taxa_alfabetizacao - meta_ano) * 100) / 100 AS gap_meta_pp
FROM silver_uf
LEFT JOIN (SELECT * EXCLUDE (taxa_alfabetizacao) FROM silver_meta_uf) USING (ano, sigla_uf, rede)
