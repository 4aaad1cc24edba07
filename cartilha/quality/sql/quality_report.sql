WITH rules (check_name, tables, expectation) AS (
    VALUES
        ('row_count', 'uf municipio meta_brasil meta_uf meta_municipio alunos', 'the table has rows'),
        ('not_null_key', 'uf municipio meta_brasil meta_uf meta_municipio alunos', 'no key column is null or empty'),
        ('unique_key', 'uf municipio meta_brasil meta_uf meta_municipio alunos', 'each key has one row'),
        ('taxa_range', 'uf municipio meta_brasil meta_uf meta_municipio', 'rates lie from 0 to 100'),
        ('level_distribution_sum', 'uf municipio', 'the nine levels add up to 100, give or take 0.5'),
        ('participacao_range', 'meta_brasil meta_uf meta_municipio', 'participation lies from 0 to 100'),
        ('municipality_fk', 'municipio meta_municipio alunos', 'every municipality is in the dimension'),
        ('literacy_cutoff_consistency', 'alunos', 'students are labelled literate exactly from 743 points'),
        ('cross_table_rate', 'municipio', 'target statements repeat the published rate to within 0.01'),
        ('gold_grain', 'indicador_municipio', 'each result has one row'),
        ('enrichment_complete', 'indicador_municipio', 'every result has its municipality''s name and state')
),
keys AS (
    SELECT table_name, ano, [unit, rede, if(starts_with(table_name, 'meta_'), 'all', serie)] AS parts
    FROM published_rows
    UNION ALL SELECT 'alunos', ano, [id_aluno] FROM silver_alunos
),
counted (check_name, table_name, amount) AS (
    SELECT 'row_count', table_name, 1 FROM keys
    UNION ALL SELECT 'not_null_key', table_name, 1 FROM keys
    WHERE ano IS NULL OR list_contains([coalesce(part, '') FOR part IN parts], '')
    UNION ALL SELECT 'unique_key', table_name, count(*) - 1 FROM keys GROUP BY table_name, ano, parts
    UNION ALL SELECT 'taxa_range', table_name, 1 FROM dq_range_violations WHERE column_name = 'taxa_alfabetizacao'
    UNION ALL SELECT 'participacao_range', table_name, 1 FROM dq_range_violations
    WHERE column_name = 'percentual_participacao'
    UNION ALL SELECT 'level_distribution_sum', table_name, 1 FROM dq_level_sum_violations
    UNION ALL SELECT 'municipality_fk', 'municipio', result_rows FROM dq_orphan_municipalities
    UNION ALL SELECT 'municipality_fk', 'meta_municipio', target_rows FROM dq_orphan_municipalities
    UNION ALL SELECT 'municipality_fk', 'alunos', student_rows FROM dq_orphan_municipalities
    UNION ALL SELECT 'literacy_cutoff_consistency', 'alunos', 1 FROM dq_cutoff_violations
    UNION ALL SELECT 'cross_table_rate', 'municipio', 1 FROM dq_cross_rate_mismatches
    UNION ALL SELECT 'gold_grain', table_name, surplus_rows FROM dq_gold_grain
    UNION ALL SELECT 'enrichment_complete', 'indicador_municipio', count(*) - count(nome_municipio || sigla_uf)
    FROM gold_indicador_municipio
)
SELECT
    check_name, if(table_name = 'indicador_municipio', 'gold', 'silver') AS layer, table_name,
    if(check_name = 'level_distribution_sum', 'warning', 'critical') AS severity,
    (coalesce(sum(amount), 0) > 0) = (check_name = 'row_count') AS passed,
    coalesce(sum(amount), 0)::BIGINT AS observed, expectation
FROM (SELECT check_name, unnest(string_split(tables, ' ')) AS table_name, expectation FROM rules)
LEFT JOIN counted USING (check_name, table_name)
GROUP BY check_name, table_name, expectation
