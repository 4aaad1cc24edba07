SELECT
    ano, sigla_uf,
    (row_number() OVER (PARTITION BY ano, sigla_uf ORDER BY gap_meta_pp, id_municipio, serie, rede))::INTEGER
        AS position,
    id_municipio, nome_municipio, serie, rede, taxa_alfabetizacao, meta_ano, gap_meta_pp
FROM gold_indicador_municipio
WHERE sigla_uf IS NOT NULL AND taxa_alfabetizacao BETWEEN 0 AND 100 AND gap_meta_pp < 0
QUALIFY position <= 10
