WITH states AS (SELECT ano, sigla_uf, serie, rede, taxa_alfabetizacao AS state_rate FROM silver_uf),
country AS (SELECT ano, rede, taxa_alfabetizacao AS national_rate FROM silver_meta_brasil)
SELECT
    ano, id_municipio, serie, rede, sigla_uf, taxa_alfabetizacao, state_rate, national_rate,
    if(sigla_uf IS NULL, NULL, rank() OVER (PARTITION BY ano, serie, rede, sigla_uf ORDER BY taxa_alfabetizacao DESC))
        AS state_rank,
    rank() OVER (PARTITION BY ano, serie, rede ORDER BY taxa_alfabetizacao DESC) AS national_rank,
    count(*) OVER (PARTITION BY ano, serie, rede) AS national_peers
FROM usable_results
LEFT JOIN dim_municipio USING (id_municipio)
LEFT JOIN states USING (ano, sigla_uf, serie, rede)
LEFT JOIN country USING (ano, rede)
