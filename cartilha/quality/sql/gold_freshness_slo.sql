WITH successes AS (
    SELECT * FROM stage_runs
    WHERE outcome = 'SUCCEEDED' AND ended_at IS NOT NULL AND if(
        stage = 'gold',
        task IN ('indicador_municipio', 'meta_resultado_municipio', 'evolucao_municipio', 'resumo_uf', 'monitoramento_stream'),
        task IN ('uf', 'municipio', 'meta_brasil', 'meta_uf', 'meta_municipio', 'alunos')
    )
),
sound_silver AS (
    SELECT * FROM successes AS run
    WHERE stage = 'silver' AND EXISTS (
        FROM successes AS input
        WHERE input.stage = 'bronze' AND input.site_id = run.site_id AND input.cycle_date = run.cycle_date
            AND input.task = run.task AND input.ended_at <= run.started_at
    )
),
products AS (
    SELECT site_id, cycle_date, task, min(ended_at) AS built_at, min(ended_at) FILTER (6 = (
        SELECT count(DISTINCT input.task) FROM sound_silver AS input
        WHERE input.site_id = run.site_id AND input.cycle_date = run.cycle_date AND input.ended_at <= run.started_at
    )) AS ready_at
    FROM successes AS run
    WHERE stage = 'gold'
    GROUP BY site_id, cycle_date, task
),
cycles AS (
    SELECT
        site_id, cycle_date,
        if(count(built_at) = 5, max(built_at), NULL) AS built_at, if(count(ready_at) = 5, max(ready_at), NULL) AS ready_at
    FROM (SELECT DISTINCT site_id, cycle_date FROM stage_runs)
    LEFT JOIN products USING (site_id, cycle_date)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN timezone('UTC', ready_at) <= cycle_date + INTERVAL 6 HOUR THEN 'in_time'
    WHEN ready_at IS NOT NULL THEN 'late'
    WHEN built_at IS NOT NULL THEN 'built_from_stale_input'
    ELSE 'not_built'
END AS standing
FROM cycles
