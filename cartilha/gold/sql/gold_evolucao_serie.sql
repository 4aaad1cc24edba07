SELECT
    ano, id_municipio, nome_municipio, sigla_uf, regiao, serie, rede, taxa_alfabetizacao,
    lag(taxa_alfabetizacao) OVER series AS taxa_ano_anterior,
    round((taxa_alfabetizacao - taxa_ano_anterior) * 100) / 100 AS variacao_anual_pp
FROM silver_municipio
LEFT JOIN dim_municipio USING (id_municipio)
WINDOW series AS (PARTITION BY id_municipio, serie, rede ORDER BY ano)
