WITH days AS (
    SELECT
        table_name, ano, timezone('UTC', _ingested_at)::DATE AS ingest_date,
        count(*) AS row_count, count(DISTINCT _run_id) AS runs
    FROM snapshot_rows
    GROUP BY ALL
)
SELECT
    *, lag(ingest_date) OVER loads AS previous_date, lag(row_count) OVER loads AS previous_rows,
    100 * (row_count - previous_rows) / previous_rows AS change_pct
FROM days
WINDOW loads AS (PARTITION BY table_name, ano ORDER BY ingest_date)
