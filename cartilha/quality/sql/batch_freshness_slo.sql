WITH days AS (
    SELECT
        timezone('UTC', _ingested_at)::DATE AS ingest_date, count(DISTINCT table_name) AS tables,
        count(DISTINCT _run_id) AS runs, count(*) AS row_count, max(_ingested_at) AS ready_at
    FROM snapshot_rows
    GROUP BY ALL
)
SELECT
    *, greatest((epoch_us(ready_at) - epoch_us(ingest_date + INTERVAL 6 HOUR)) / 60e6, 0) AS minutes_late,
    tables = 6 AND minutes_late = 0 AS on_time
FROM days
