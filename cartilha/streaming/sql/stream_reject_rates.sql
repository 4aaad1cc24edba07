WITH hours AS (
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, outcome, count(*) AS messages
    FROM judged_messages
    GROUP BY ALL
)
SELECT *, 100 * messages / sum(messages) OVER (PARTITION BY hour_start) AS share_pct FROM hours
