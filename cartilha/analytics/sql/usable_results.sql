-- The municipal results with a complete key and a possible rate.
SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao
FROM silver_municipio
WHERE COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL AND taxa_alfabetizacao BETWEEN 0 AND 100
