WITH reached AS (
    SELECT replace(table_name, 'meta_', '') AS level, unit, rede, ano AS ano_meta, taxa_alfabetizacao AS resultado
    FROM published_rows
    WHERE starts_with(table_name, 'meta_')
)
SELECT
    level, unit, rede, ano_meta, meta, resultado, round((resultado - meta) * 100) / 100 AS gap_meta_pp,
    CASE
        WHEN resultado IS NULL THEN 'AGUARDANDO_RESULTADO'
        WHEN meta IS NULL THEN 'SEM_META'
        WHEN resultado >= meta THEN 'ATINGIDA'
        WHEN resultado >= meta - 3 THEN 'ATENCAO'
        ELSE 'CRITICO'
    END AS status_meta
FROM targets_long
LEFT JOIN reached USING (level, unit, rede, ano_meta)
WHERE is_latest AND level <> 'municipio' AND ano IS NOT NULL AND unit IS NOT NULL AND rede IS NOT NULL
