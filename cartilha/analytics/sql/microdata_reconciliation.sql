WITH pairs AS (
    SELECT
        ano, id_municipio, serie, rede, taxa_alfabetizacao AS published_rate, weighted_rate AS microdata_rate,
        coalesce(assessed, 0) AS assessed
    FROM silver_municipio
    FULL JOIN weighted_literacy_rates USING (ano, id_municipio, serie, rede)
)
SELECT
    *,
    CASE
        WHEN coalesce(published_rate, microdata_rate) IS NULL THEN 'no_rate'
        WHEN microdata_rate IS NULL THEN 'only_published'
        WHEN published_rate IS NULL THEN 'only_microdata'
        WHEN abs(published_rate - microdata_rate) - 100 / sqrt(assessed) > 1e-6 THEN 'differs'
        ELSE 'agrees'
    END AS verdict
FROM pairs
WHERE COLUMNS(['ano', 'id_municipio', 'serie', 'rede']) IS NOT NULL
