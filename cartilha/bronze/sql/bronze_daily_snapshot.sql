WITH last_loads AS (
    SELECT *, timezone('UTC', _ingested_at)::DATE AS ingest_date
    FROM snapshot_rows
    QUALIFY rank() OVER (PARTITION BY table_name, ingest_date ORDER BY _ingested_at DESC, _run_id DESC) = 1
)
SELECT table_name, ingest_date, ano, _run_id AS run_id, count(*) AS row_count
FROM last_loads
WHERE ano BETWEEN 2023 AND 2030
GROUP BY ALL
