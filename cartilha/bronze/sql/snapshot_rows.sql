-- Every row of the six snapshot tables: its lineage, its raw key texts and all its raw texts.
SELECT 'uf' AS table_name, ano, _ingested_at, _run_id, [sigla_uf, serie, rede] AS key_texts,
    list_value(*COLUMNS('^[a-z].{3,}')) AS texts FROM uf
UNION ALL SELECT 'municipio', ano, _ingested_at, _run_id, [id_municipio, serie, rede],
    list_value(*COLUMNS('^[a-z].{3,}')) FROM municipio
UNION ALL SELECT 'meta_brasil', ano, _ingested_at, _run_id, [rede],
    list_value(*COLUMNS('^[a-z].{3,}')) FROM meta_brasil
UNION ALL SELECT 'meta_uf', ano, _ingested_at, _run_id, [sigla_uf, rede],
    list_value(*COLUMNS('^[a-z].{3,}')) FROM meta_uf
UNION ALL SELECT 'meta_municipio', ano, _ingested_at, _run_id, [id_municipio, rede],
    list_value(*COLUMNS('^[a-z].{3,}')) FROM meta_municipio
UNION ALL SELECT 'alunos', ano, _ingested_at, _run_id, [id_aluno],
    list_value(*COLUMNS('^[a-z].{3,}')) FROM alunos
