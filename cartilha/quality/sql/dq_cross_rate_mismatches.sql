SELECT *, round((result_rate - target_table_rate) * 100) / 100 AS diff_pp
FROM (SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao AS result_rate FROM silver_municipio)
NATURAL JOIN (SELECT ano, id_municipio, rede, taxa_alfabetizacao AS target_table_rate FROM silver_meta_municipio)
WHERE abs(result_rate - target_table_rate) > 0.01
