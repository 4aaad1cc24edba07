WITH events AS (SELECT * REPLACE (trim(id_aluno, ' ') AS id_aluno) FROM alunos_stream)
SELECT
    ano, id_aluno, event_id, event_ts, _ingested_at, max(event_ts) OVER (PARTITION BY ano, id_aluno) AS newest_event_ts
FROM events
WHERE id_aluno <> ''
QUALIFY event_ts < newest_event_ts AND row_number() OVER (
    PARTITION BY ano, id_aluno ORDER BY _ingested_at DESC, _run_id DESC, event_ts DESC, event_id DESC
) = 1
