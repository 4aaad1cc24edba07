SELECT 'uf' AS table_name, (SELECT count(*) FROM uf) AS input_rows, count(*) AS row_count FROM silver_uf
UNION ALL SELECT 'municipio', (SELECT count(*) FROM municipio), count(*) FROM silver_municipio
UNION ALL SELECT 'meta_brasil', (SELECT count(*) FROM meta_brasil), count(*) FROM silver_meta_brasil
UNION ALL SELECT 'meta_uf', (SELECT count(*) FROM meta_uf), count(*) FROM silver_meta_uf
UNION ALL SELECT 'meta_municipio', (SELECT count(*) FROM meta_municipio), count(*) FROM silver_meta_municipio
UNION ALL SELECT 'alunos', (SELECT count(*) FROM student_versions), count(*) FROM silver_alunos
UNION ALL SELECT 'dim_municipio', (SELECT count(*) FROM municipios_referencia), count(*) FROM dim_municipio
