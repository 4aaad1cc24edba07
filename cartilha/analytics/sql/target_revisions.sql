SELECT
    id_municipio, rede, ano, ano_meta, lag(ano) OVER restated AS previous_ano, lag(meta) OVER restated AS old_meta,
    meta AS new_meta, round((new_meta - old_meta) * 100) / 100 AS change_pp
FROM municipal_targets
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
WINDOW restated AS (PARTITION BY id_municipio, rede, ano_meta ORDER BY ano)
QUALIFY previous_ano IS NOT NULL AND old_meta IS DISTINCT FROM new_meta
