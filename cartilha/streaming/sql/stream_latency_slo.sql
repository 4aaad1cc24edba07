WITH events AS (
    SELECT
        timezone('UTC', _ingested_at)::DATE AS ingest_date,
        (epoch_us(_ingested_at) - epoch_us(event_ts)) / 1e6 AS latency
    FROM stream_dedup_events
)
SELECT
    ingest_date, count(*) AS events,
    count(*) FILTER (latency <= 300) AS on_time, count(*) FILTER (latency < 0) AS early,
    list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_seconds, max(latency) AS max_seconds,
    p95_seconds <= 300 AS slo_met
FROM events
GROUP BY ingest_date
