SELECT
    ano, id_municipio, nome_municipio, sigla_uf, regiao, rede, taxa_alfabetizacao,
    lag(taxa_alfabetizacao) OVER network AS taxa_ano_anterior,
    round((taxa_alfabetizacao - taxa_ano_anterior) * 100) / 100 AS variacao_anual_pp
FROM silver_municipio
LEFT JOIN dim_municipio USING (id_municipio)
WINDOW network AS (PARTITION BY id_municipio, rede ORDER BY ano, serie)
