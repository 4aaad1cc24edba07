SELECT
    replace(table_name, 'meta_', '') AS level, unit, rede, ano,
    unnest(generate_series(2024, 2030))::INTEGER AS ano_meta,
    unnest(list_value(*COLUMNS('^meta_'))) AS meta,
    ano IS NOT DISTINCT FROM max(ano) OVER (PARTITION BY table_name, unit, rede) AS is_latest
FROM published_rows
WHERE starts_with(table_name, 'meta_')
