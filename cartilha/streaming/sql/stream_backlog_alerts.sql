WITH nearby AS (
    SELECT
        published_at, received_at,
        unnest(generate_series(date_trunc('minute', published_at), received_at, INTERVAL 1 MINUTE)) AS minute_ts
    FROM alunos_inbox
),
minutes AS (
    SELECT minute_ts, count(*) AS backlog
    FROM nearby
    WHERE published_at <= minute_ts AND minute_ts < received_at
    GROUP BY ALL
)
SELECT *, count(*) FILTER (backlog >= 1000) OVER (ORDER BY minute_ts RANGE INTERVAL 4 MINUTE PRECEDING) = 5 AS alert
FROM minutes
