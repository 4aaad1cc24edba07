WITH products (table_name) AS (
    VALUES ('indicador_municipio'), ('meta_resultado_municipio'), ('evolucao_municipio'), ('resumo_uf'),
        ('monitoramento_stream')
)
SELECT
    table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    surplus_rows = 0 AS passed
FROM products
LEFT JOIN (SELECT *, count(*) AS copies FROM gold_keys GROUP BY ALL) USING (table_name)
GROUP BY table_name
