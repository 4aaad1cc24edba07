WITH days AS (
    SELECT
        event_date, count(*) AS rows_before,
        timezone('UTC', max(max(_ingested_at)) OVER ())::DATE - event_date >= 365 AS expired
    FROM alunos_stream
    GROUP BY event_date
)
SELECT *, if(expired, 0, rows_before) AS rows_after FROM days
