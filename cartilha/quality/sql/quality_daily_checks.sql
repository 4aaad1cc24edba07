WITH daily (daily_name, check_name, table_name) AS (
    VALUES
        ('municipio_unique_key', 'unique_key', 'municipio'),
        ('alunos_not_null_key', 'not_null_key', 'alunos'),
        ('municipio_taxa_range', 'taxa_range', 'municipio'),
        ('municipio_fk', 'municipality_fk', 'municipio'),
        ('literacy_cutoff_consistency', 'literacy_cutoff_consistency', 'alunos'),
        ('gold_unique_key', 'gold_grain', 'indicador_municipio'),
        ('gold_enrichment', 'enrichment_complete', 'indicador_municipio')
)
SELECT daily_name AS check_name, layer, table_name, severity, passed, observed, expectation
FROM quality_report
JOIN daily USING (check_name, table_name)
