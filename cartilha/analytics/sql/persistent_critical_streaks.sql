WITH years AS (
    SELECT
        *, status_meta = 'CRITICO' AND gap_meta_pp IS NOT NULL AS critical,
        coalesce(lead(ano) OVER (PARTITION BY id_municipio, serie, rede ORDER BY ano) > 2030, true) AS is_last
    FROM gold_indicador_municipio
),
streaks AS (
    SELECT *, ano - row_number() OVER (PARTITION BY id_municipio, serie, rede ORDER BY ano) AS streak
    FROM years
    WHERE critical
)
SELECT
    id_municipio, serie, rede, min(ano) AS first_year, max(ano) AS last_year, count(*)::INTEGER AS years,
    min(gap_meta_pp) AS worst_gap_pp, bool_or(is_last) AS ongoing
FROM streaks
GROUP BY id_municipio, serie, rede, streak
HAVING count(*) > 1
