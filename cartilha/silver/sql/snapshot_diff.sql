WITH dated AS (
    SELECT *, timezone('UTC', _ingested_at)::DATE AS day FROM student_versions WHERE event_id IS NULL
),
days AS (
    SELECT ano, list(DISTINCT day ORDER BY day DESC)[2] AS old_date, max(day) AS new_date FROM dated GROUP BY ano
),
daily AS (
    SELECT *
    FROM dated JOIN days USING (ano)
    WHERE id_aluno <> '' AND old_date IS NOT NULL
    QUALIFY standing = min(standing) OVER (PARTITION BY ano, id_aluno, day)
)
SELECT
    ano, id_aluno, old_date, new_date,
    CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(
        ',',
        if(a.id_municipio IS DISTINCT FROM b.id_municipio, 'id_municipio', NULL),
        if(a.id_escola IS DISTINCT FROM b.id_escola, 'id_escola', NULL),
        if(a.caderno IS DISTINCT FROM b.caderno, 'caderno', NULL),
        if(a.serie IS DISTINCT FROM b.serie, 'serie', NULL),
        if(a.rede IS DISTINCT FROM b.rede, 'rede', NULL),
        if(a.presenca <> b.presenca, 'presenca', NULL),
        if(a.preenchimento_caderno <> b.preenchimento_caderno, 'preenchimento_caderno', NULL),
        if(a.alfabetizado <> b.alfabetizado, 'alfabetizado', NULL),
        if(a.proficiencia IS DISTINCT FROM b.proficiencia, 'proficiencia', NULL),
        if(a.peso_aluno IS DISTINCT FROM b.peso_aluno, 'peso_aluno', NULL)
    ) END AS changed_fields
FROM (SELECT * FROM daily WHERE day = old_date) AS a
FULL JOIN (SELECT * FROM daily WHERE day = new_date) AS b USING (ano, id_aluno, old_date, new_date)
WHERE changed_fields IS DISTINCT FROM ''
