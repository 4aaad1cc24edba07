WITH events AS (
    SELECT ano, trim(COLUMNS(['id_escola', 'id_aluno']), ' '), event_ts FROM stream_dedup_events
),
pauses AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY id_escola ORDER BY event_ts) AS pause
    FROM events
    WHERE id_escola <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY id_escola ORDER BY event_ts) AS sitting FROM pauses
)
SELECT
    id_escola, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS events, count(DISTINCT (ano, id_aluno)) AS students
FROM numbered
GROUP BY id_escola, sitting
