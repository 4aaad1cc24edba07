WITH moves AS (
    SELECT later.ano, earlier.status_meta AS from_status, later.status_meta AS to_status, count(*) AS pairs
    FROM gold_indicador_municipio AS later
    JOIN gold_indicador_municipio AS earlier USING (id_municipio, serie, rede)
    WHERE later.ano::BIGINT - earlier.ano = 1
    GROUP BY ALL
)
SELECT *, 100 * pairs / sum(pairs) OVER (PARTITION BY ano, from_status) AS share_pct FROM moves
