-- The current rows of the five result and target tables in one shape.
SELECT 'uf' AS table_name, sigla_uf AS unit, * FROM silver_uf
UNION ALL BY NAME SELECT 'municipio' AS table_name, id_municipio AS unit, * FROM silver_municipio
UNION ALL BY NAME SELECT 'meta_brasil' AS table_name, 'BR' AS unit, * FROM silver_meta_brasil
UNION ALL BY NAME SELECT 'meta_uf' AS table_name, sigla_uf AS unit, * FROM silver_meta_uf
UNION ALL BY NAME SELECT 'meta_municipio' AS table_name, id_municipio AS unit, * FROM silver_meta_municipio
