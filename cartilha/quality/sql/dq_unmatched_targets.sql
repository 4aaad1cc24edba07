WITH results AS (SELECT ano, id_municipio, rede, count(*) AS results FROM silver_municipio GROUP BY ALL)
SELECT ano, id_municipio, rede, results, 'no_targets' AS finding
FROM results
ANTI JOIN silver_meta_municipio USING (ano, id_municipio, rede)
UNION ALL
SELECT ano, id_municipio, rede, 0, 'no_results'
FROM silver_meta_municipio
ANTI JOIN results USING (ano, id_municipio, rede)
