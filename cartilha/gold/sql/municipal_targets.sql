-- One row per municipal statement and target year.
SELECT
    ano, id_municipio, rede,
    unnest(generate_series(2024, 2030))::INTEGER AS ano_meta,
    unnest(list_value(*COLUMNS('^meta_'))) AS meta,
    ano IS NOT DISTINCT FROM max(ano) OVER (PARTITION BY id_municipio, rede) AS is_latest
FROM silver_meta_municipio
