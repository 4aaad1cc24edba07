-- The declared grain of every row of every product.
SELECT 'indicador_municipio' AS table_name, ano, id_municipio AS place, rede, serie FROM gold_indicador_municipio
UNION ALL SELECT 'meta_resultado_municipio', ano_meta, id_municipio, rede, NULL FROM gold_meta_resultado_municipio
UNION ALL SELECT 'evolucao_municipio', ano, id_municipio, rede, NULL FROM gold_evolucao_municipio
UNION ALL SELECT 'resumo_uf', ano, sigla_uf, rede, NULL FROM gold_resumo_uf
UNION ALL SELECT 'monitoramento_stream', ano, id_municipio, rede, NULL FROM gold_monitoramento_stream
